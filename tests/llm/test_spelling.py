"""Spelling variants against a comparison of all words with each other, on words that are made up here."""

import random

import pytest

from patternworks.llm import spelling


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _words():
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(500)}
    words |= {"a" * n for n in range(1, 12)} | {"𝒳ab", "ab", "x" * 90, "x" * 91, "x" * 45 + "y" + "x" * 44}
    return {w: rng.choice([2, 3, 20, 30, 200, 300, 3000]) for w in sorted(words)}


@pytest.mark.parametrize("crowd", [4, 20_000])
def test_near_words_equal_brute_force(spark, crowd):
    words = _words()
    found = spelling.near_words(spark.createDataFrame([*words.items(), ("", 5)], "word string, n long").repartition(3), crowd).collect()
    wanted = sorted((a, b, words[b]) for a in words for b in words if _one_edit(a, b))
    assert sorted(map(tuple, found)) == wanted


def test_variants_follow_the_most_frequent_near_word(spark):
    words = _words()
    form = {}
    for word, n in words.items():
        near = [b for b in words if _one_edit(word, b)]
        best = min(near, key=lambda b: (-words[b], b), default=None)
        form[word] = (len(near), best if best and words[best] >= 10 * n else None)

    def root(word):
        return root(form[word][1]) if form[word][1] else word

    found = spelling.spelling_variants(spark.createDataFrame([*words.items()], "word string, n long")).collect()
    assert len(found) == len(words)
    for r in found:
        near, best = form[r.word]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (words[r.word], near, best, words.get(best), root(r.word))


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Garden-PARTIES garden", None, "", "gardens gardens " * 3, "Übermut Übermut übermut", "x" * 70_000, "x" * 70_000]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"gardens": 6, "Übermut": 2, "x" * 70_000: 2}


def test_no_words_give_no_rows(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(spelling.count_words(none)).collect() == []
