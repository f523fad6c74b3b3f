"""Groups of similar documents against a comparison of all pairs, on texts that are made up here."""

import random

import numpy as np
import pytest

from patternworks.llm import shingle_join


def _texts():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "One", "one two", "a b c d", "a b c d e", "x " * 50]
    for _ in range(25):
        own = [rng.choice(words) for _ in range(rng.choice([5, 9, 14, 40, 120, 400]))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(own))
            for _ in range(max(1, len(own) // 60)):
                own[rng.randrange(len(own))] = rng.choice(words)
            own = own[rng.randint(0, 1):]
    return texts + texts[9:14]


def _components(texts, length, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize(("length", "percent", "crowd"), [(4, 85, 8), (4, 85, 0), (5, 80, 8)])
def test_groups_equal_brute_force(spark, monkeypatch, length, percent, crowd):
    monkeypatch.setattr(shingle_join, "CROWD", crowd)
    texts = _texts()
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, n int, first int").repartition(5)
    found = shingle_join.similar_documents(docs, shingle=length, percent=percent).collect()
    assert len(found) == len(texts)
    assert {r.doc: (r.n, r.component) for r in found} == _components(texts, length, percent)


def test_similar_sets_always_share_a_signature():
    rng, signatures = np.random.default_rng(2), shingle_join.Signatures(85)
    for size in [*range(6, 60), 200, 201, 3000]:
        for _ in range(5):
            a = rng.integers(0, 2**63, size).astype(np.uint64)
            gone = rng.integers(0, size * 15 // 100 + 1)
            new = rng.integers(0, max(1, (100 * (size - gone) - 85 * size) // 85 + 1))
            b = np.concatenate((a[gone:], rng.integers(0, 2**63, new).astype(np.uint64)))
            both = len(np.intersect1d(a, b))
            assert 100 * both >= 85 * (len(a) + len(b) - both)
            assert len(a) == len(b) == both or np.intersect1d(signatures.of(a), signatures.of(b)).size


def test_empty_table_and_rows_without_an_id(spark):
    schema = "doc_id long, text string"
    assert shingle_join.similar_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c"), (None, "d"), (4, "a b c"), (4, "a b c"), (None, None)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 1, 4), (None, 1, None), (4, 1, 4), (4, 1, 4), (None, 0, None)], key=str)


def test_outlines_never_part_similar_sets(spark):
    """Random sets around the limit: a pair left out has less than 80 percent of its union in common."""
    rng = random.Random(4)
    sets = [(i, [rng.choice(range(-9, 9)) * 2**55 + x for x in rng.sample(range(60), rng.randint(45, 58))]) for i in range(60)]
    sets += [(60 + i, [x for x in values if rng.random() < 0.9]) for i, values in sets]
    df = spark.createDataFrame(sets, "doc long, hashes array<long>")
    found = shingle_join.candidates(df.selectExpr("1 as signature", "doc", "doc as component"), df, 80)
    similar = {(a, b) for a, x in sets for b, y in sets if a < b and 100 * len({*x} & {*y}) >= 80 * len({*x} | {*y})}
    kept = set(map(tuple, found.select("a", "b").collect()))
    assert similar and similar <= kept and len(kept) < 120 * 119 / 4


def test_pairs_of_a_crowd_are_not_repeated_for_each_signature(spark):
    """Near copies that share 50 signatures make as many rows as those that share one."""
    rng = random.Random(5)
    df = spark.createDataFrame([(i, [x * 2**45 for x in rng.sample(range(210), 200)]) for i in range(30)], "doc long, hashes array<long>")
    found = []
    for signatures in (1, 50):
        rows = df.selectExpr(f"explode(sequence(1, {signatures})) as signature", "doc", "doc as component")
        found.append(sorted((r.a, r.b) for r in shingle_join.candidates(rows, df, 85).collect()))
    assert found[0] == found[1] and set(found[0]) == {(a, b) for a in range(30) for b in range(a + 1, 30)}
