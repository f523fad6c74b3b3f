"""Corpus operators against brute-force versions, on small texts that are made up here.

The table holds null and blank texts, repeated rows, near copies, shared passages, a null id and
columns whose names the operators use themselves.
"""

import random
import re

import numpy as np
import pytest
import xxhash

from patternworks.llm import decontamination, passage_dedup, quality, simhash, suffix_dedup

SCHEMA = "doc_id long, text string, doc string, start int, document string, source string"


def _texts():
    """Invented words, with passages that several texts share."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé漢") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    passage = [rng.choice(words) for _ in range(70)]
    texts = [None, "", " \n\t ", "one", "aaaa" * 60, "a b " * 80]
    for i in range(40):
        own = [rng.choice(words) for _ in range(rng.randint(0, 90))]
        at = rng.randint(0, len(own))
        shared = passage[rng.randint(0, 15):rng.randint(55, 70)] if i % 3 == 0 else []
        texts.append(" ".join(own[:at] + shared + own[at:]) + rng.choice(["", "\n", "  "]))
    return texts + texts[10:16]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "x", 1, "y", None if i % 5 == 0 else "host") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, TEXTS[12], "x", 1, "y", "host")], SCHEMA).repartition(5)


def _windows(items, length):
    return [tuple(items[i:i + length]) for i in range(len(items) - length + 1)]


def test_repeated_bytes_equal_brute_force(docs):
    seen, wanted = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            covered[at:at + 100] |= data[at:at + 100] in seen
            seen.add(data[at:at + 100])
        wanted[i] = bytes(np.frombuffer(data, np.uint8)[~covered])
    found = suffix_dedup.remove_repeats(docs).collect()
    assert {r.document.doc_id: bytes(r.kept) for r in found if r.document.doc_id is not None} == wanted
    assert [bytes(r.kept) for r in found if r.document.doc_id is None] == [TEXTS[12].encode()]


def test_crowded_minimizers_give_the_same_bytes(docs, monkeypatch):
    wanted = sorted((r.document.doc_id or -1, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect())
    judged = suffix_dedup.repeated_runs
    monkeypatch.setattr(suffix_dedup, "repeated_runs", lambda rows, within: judged(rows, within, crowd=1))
    assert sorted((r.document.doc_id or -1, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()) == wanted


def test_bucket_pointers_are_equal_for_equal_strings():
    data = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint8)
    pointers = suffix_dedup.bucket_pointers(data, 20)
    groups = {}
    for at in range(len(data) - 20):
        groups.setdefault(data[at:at + 20].tobytes(), set()).add(int(pointers[at]))
    assert all(len(x) == 1 for x in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_repeated_passages_equal_brute_force(docs):
    seen, wanted = set(), {}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        covered = [False] * len(words)
        for at, window in enumerate(_windows(words, 50)):
            if window in seen:
                covered[at:at + 50] = [True] * 50
        seen.update(_windows(words, 50))
        wanted[i] = [x for x, gone in zip(words, covered) if not gone]
    found = passage_dedup.remove_passages(docs).collect()
    assert {r.document.doc_id: (r.kept or "").split() for r in found if r.document.doc_id is not None} == wanted


def _fingerprint(text):
    words = (text or "").lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_brute_force(docs):
    found = {r.doc: r for r in simhash.near_duplicates(docs).collect() if r.doc is not None}
    assert {i: r.bits % 2**64 for i, r in found.items()} == {i: _fingerprint(x) for i, x in enumerate(TEXTS)}
    assert all(found[i].component == found[i - 36].component for i in range(len(TEXTS) - 6, len(TEXTS)))


@pytest.mark.parametrize("pairwise", [256, 2])
def test_links_reach_all_close_fingerprints(spark, monkeypatch, pairwise):
    """Also where a key is crowded and the fingerprints meet at points in between."""
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(150):
        values.append(rng.choice(values) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ (rng.random() < 0.3) << rng.randrange(64))
    values = list(dict.fromkeys(values))
    root = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    nodes = spark.createDataFrame([(i, x - 2**64 if x >= 2**63 else x) for i, x in enumerate(values)], "node long, bits long")
    found = {r.node: r.component for r in simhash.connected_components(simhash.links(nodes, 2)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == root


def test_contamination_finds_windows_and_cuts_them_out(spark, docs):
    tests = spark.createDataFrame([("t1", "The QUICK, brown fox; jumps over the lazy dog and runs away"), ("t2", "short item"), ("t3", None), (None, "one")], "item_id string, text string")
    rows = [(1, "Start. the quick brown FOX jumps over the lazy dog and runs! End."), (2, "a Short-item here"), (3, "quick brown fox"), (4, None)]
    found = decontamination.contamination(spark.createDataFrame(rows, "doc_id int, text string"), tests).orderBy("document.doc_id").collect()
    assert [(r.kept, r["items"]) for r in found] == [("Start. ! End.", ["t1"]), ("a  here", ["t2"]), ("quick brown fox", []), (None, [])]
    assert decontamination.contamination(docs, tests.limit(0)).where("size(hits) > 0").count() == 0


def test_quality_measures_and_frequent_lines(spark, docs):
    found = {r.document.doc_id: r for r in quality.judged(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = _windows(words, 3)
        repeated = {at + k for at, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    own = " ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60))
    # The lines of documents 1 to 5 differ in digits and letter case only.
    rows = [(i, f"{own.upper() if i % 2 else own} {i}", "h") for i in range(1, 6)]
    rows += [(6, f"{' '.join(reversed(own.split()))}\n{own}", "h"), (7, own, "other")]
    result = {r.document.doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id int, text string, source string"), min_documents=4).collect()}
    assert result[1].cleaned == rows[0][1] and result[1].kept  # the first one that has the line
    assert all(result[i].cleaned == "" and not result[i].kept for i in range(2, 6))
    assert result[6].cleaned == " ".join(reversed(own.split())) and result[6].kept  # exactly half is left
    assert result[7].cleaned == own and result[7].kept


@pytest.mark.parametrize("size", [100, 1000])
def test_lines_are_frequent_by_their_share_of_the_host(spark, size):
    """The verdict does not depend on how large the table is."""
    own = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(50))
    rows = [(i, own(i) + ("\nAll rights reserved" if i % 8 == 0 else ""), "h") for i in range(size)]
    found = quality.judged(spark.createDataFrame(rows, "doc_id int, text string, source string")).where("kept and cleaned like '%reserved'").collect()
    assert [r.document.doc_id for r in found] == [0]


def test_repeated_rows_lose_only_their_own_lines(spark):
    own = " ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60))
    common = "shared words " * 10
    rows = [(i, common, "h") for i in range(10)] + [(20, f"{own}\n{common}", "h")] * 3
    found = quality.judged(spark.createDataFrame(rows, "doc_id int, text string, source string")).where("document.doc_id = 20").collect()
    assert [(r.kept, r.cleaned) for r in found] == [(True, own)] * 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    tests = spark.createDataFrame([], "item_id string, text string")
    for result in (suffix_dedup.remove_repeats(none), passage_dedup.remove_passages(none), simhash.near_duplicates(none), decontamination.contamination(none, tests), quality.judged(none)):
        assert result.count() == 0
