"""Groups the spelling variants of a corpus: words one edit apart, where one is far more frequent.

Two words one edit apart agree before and after some window that holds the edit. Words that share all
letters outside a window meet in one group, and only the letters inside it are compared. Each group
is scanned as a sorted list. The edit-matrix row of a shared prefix is computed once for the whole
range of words that have it, and a range is skipped as soon as its prefix is over one edit away.
A crowded group is dealt out again with windows half as wide, so no task holds more than a bounded
part of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patternworks.plans.common import materialize, scratch

#: Letters of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Distinct words that a task counts before it passes its counts on.
HELD = 200_000
#: A group of more words than this, or with a wider window, is dealt out again.
CROWD, WIDE = 20_000, 32
KEY = ["m", "prefix", "suffix"]


def lower_ascii(text: str) -> str:
    """The text with A-Z in lower case and all other letters as they are."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for the words of ``min_length`` or more letters that occur ``min_count`` times or more.

    A word is a maximal run of letters with A-Z in lower case. Repeated rows count each time; a null
    text has no words.
    """
    find = re.compile(f"{LETTERS}{{{min_length},}}").findall

    def flushed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(find(lower_ascii(text.as_py() or "")))
                if len(counts) > HELD:
                    yield flushed(counts)
                    counts.clear()
        yield flushed(counts)

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(tally, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def one_edit_pairs(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of words in sorted groups where one edit turns ``a`` into ``b``; ``b`` is as long as ``a`` or a letter shorter.

    ``codes`` holds the letters of all words, ``first`` marks where a group begins and ``longest``
    the words to look for. Of the edit matrix between a word and a prefix of d letters only two cells
    can lead to one edit: against the word's first d letters (``same``) and its first d + 1 (``cut``).
    """
    total = len(starts)
    shared, active, depth = np.where(first, -1, 0), np.flatnonzero(~first), 0
    while len(active):  # letters that each word shares with the one before it
        active = active[(lengths[active] > depth) & (lengths[active - 1] > depth)]
        active = active[codes[starts[active] + depth] == codes[starts[active - 1] + depth]]
        depth += 1
        shared[active] = depth
    begins = np.append(np.flatnonzero(first), total)
    word = np.flatnonzero(longest)
    group = np.searchsorted(begins, word, side="right") - 1
    low, high = begins[group], begins[group + 1]
    same, cut = np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
    padded, found, depth = np.append(codes, [0, 0]), [], 0
    while len(word):
        left = lengths[word] - depth
        ended = (lengths[low] == depth) & (((left == 0) & (same == 1)) | ((left == 1) & (cut == 1)))
        found.append((word[ended], low[ended], same[ended] == 0))
        bounds = np.append(np.flatnonzero(shared <= depth), total)  # where the next letter changes
        nodes = np.flatnonzero(lengths[bounds[:-1]] > depth)
        a, b = np.searchsorted(bounds[nodes], low), np.searchsorted(bounds[nodes], high)
        count = b - a
        each = np.repeat(np.arange(len(word)), count)
        node = nodes[np.arange(len(each)) + np.repeat(a - np.cumsum(count) + count, count)]
        word, left, low, high = word[each], left[each], bounds[node], bounds[node + 1]
        letter, at = codes[starts[low] + depth], starts[word] + depth
        same = same[each] + ((left < 1) | (padded[at] != letter))
        cut = np.minimum(cut[each] + ((left < 2) | (padded[at + 1] != letter)), same + 1)
        near = np.minimum(same, cut) <= 1
        word, low, high, same, cut = word[near], low[near], high[near], same[near].astype(np.int8), cut[near].astype(np.int8)
        depth += 1
    a, b, end = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return a, b, end.astype(bool)


def near_in_groups(rows: pa.Table) -> pa.Table:
    """For each word of the sorted groups with near words: their number, and the most frequent of them."""
    key = [rows.column(name).combine_chunks() for name in KEY]
    first = np.ones(len(rows), bool)
    for i, column in enumerate(key):
        differs = pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first[1:] = differs if i == 0 else first[1:] | differs
    middles, suffixes, n = rows.column("middle").to_pylist(), rows.column("suffix").to_pylist(), rows.column("n").to_numpy()
    lengths = np.fromiter(map(len, middles), np.int64, len(middles))
    starts = np.cumsum(lengths) - lengths
    codes = np.frombuffer("".join(middles).encode("utf-32-le"), np.uint32)
    a, b, at_end = one_edit_pairs(codes, starts, lengths, first, rows.column("longest").to_numpy(zero_copy_only=False))
    # "abb" and "ab" differ by either b. The last possible place decides, which may lie in another window.
    again = np.fromiter((bool(suffixes[i]) and middles[i][-1] == suffixes[i][0] for i in a[at_end].tolist()), bool, int(at_end.sum()))
    kept = np.ones(len(a), bool)
    kept[at_end] = ~again
    a, b = a[kept], b[kept]
    shorter = lengths[b] < lengths[a]
    a, b = np.concatenate((a, b[shorter])), np.concatenate((b, a[shorter]))
    words = pc.binary_join_element_wise(rows.column("prefix"), rows.column("middle"), rows.column("suffix"), "").combine_chunks()
    return pa.table({"word": words.take(pa.array(a)), "near": words.take(pa.array(b)), "near_n": pa.array(n[b])})


RESULT = "word string, near string, near_n long, m int, prefix string, middle string, suffix string, n long"


def scan_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of all whole groups in rows sorted by group; rows of crowded groups pass unchanged."""
    names = [part.split()[0] for part in RESULT.split(", ")]

    def filled(part: pa.Table) -> Iterator[pa.RecordBatch]:
        types = {"near_n": pa.int64(), "n": pa.int64(), "m": pa.int32()}
        columns = [part[name] if name in part.column_names else pa.nulls(len(part), types.get(name, pa.string())) for name in names]
        yield from pa.table([c.cast(types.get(name, pa.string())) for name, c in zip(names, columns)], names).to_batches()

    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        yield from filled(part.filter(part["crowded"]).select([*KEY, "middle", "n"]))
        part = part.filter(pc.invert(part["crowded"]))
        held = part if held is None else pa.concat_tables([held, part])
        if len(held):
            last = pc.equal(held["prefix"], held["prefix"][-1])
            for name in ("m", "suffix"):
                last = pc.and_(last, pc.equal(held[name], held[name][-1]))
            whole = len(held) - pc.sum(last).as_py()  # the last group may go on in the next batch
            if whole:
                yield from filled(near_in_groups(held.slice(0, whole)))
                held = held.slice(whole)
    if held is not None and len(held):
        yield from filled(near_in_groups(held))


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(word, near, near_n) for every two of the distinct ``words`` (word, n) that differ by exactly one edit, both ways round.

    An edit inserts, deletes or replaces one code point. Empty words are left out.
    """
    spark, folder, round_ = words.sparkSession, scratch(words.sparkSession, "near_words"), 0
    length = F.length("word")
    rows = words.where(length > 0).select(
        F.explode(F.array(length, length + 1)).alias("m"), F.lit("").alias("prefix"), F.col("word").alias("middle"), F.lit("").alias("suffix"), "n"
    )
    pairs = None
    while True:
        # Class m compares words of m letters with each other and with those of m - 1.
        a, b = F.length("prefix"), F.col("m") - F.length("suffix")
        half = F.floor((a + b) / 2).cast("int")
        cuts = F.when(b - a > 1, F.array(F.struct(a.alias("a"), half.alias("b")), F.struct(half.alias("a"), b.alias("b"))))
        windows = rows.select("m", F.concat("prefix", "middle", "suffix").alias("word"), "n", F.inline(F.coalesce(cuts, F.array(F.struct(a.alias("a"), b.alias("b"))))))
        behind = F.col("m") - F.col("b")
        split = windows.select(
            "m", F.expr("left(word, a)").alias("prefix"), F.expr("substring(word, a + 1, length(word) - a - m + b)").alias("middle"),
            F.when(behind > 0, F.expr("right(word, m - b)")).otherwise("").alias("suffix"), "n", (F.col("b") - F.col("a")).alias("width"),
        )
        group = Window.partitionBy(*KEY)
        longest = F.length("middle") == F.col("width")
        judged = split.repartition(*KEY).sortWithinPartitions(*KEY, "middle").select(
            "*", longest.alias("longest"), F.count("*").over(group).alias("size"), F.max(longest).over(group).alias("any")
        ).where("size > 1 and any")
        crowded = (F.col("width") > 1) & ((F.col("size") > crowd) | (F.col("width") > WIDE))
        found = judged.select(*KEY, "middle", "n", "longest", crowded.alias("crowded")).mapInArrow(scan_groups, RESULT)
        found = materialize(found, f"{folder}/{round_}")
        near = found.where("near is not null").select("word", "near", "near_n")
        pairs = near if pairs is None else pairs.union(near)
        rows = found.where("near is null").select("m", "prefix", "middle", "suffix", "n")
        if rows.isEmpty():
            return pairs
        round_ += 1


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends. There must be no circle.

    Each round doubles the number of steps followed.
    """
    folder, round_ = scratch(forms.sparkSession, "forms"), 0
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open"))
    while True:
        roots = materialize(roots, f"{folder}/{round_}")
        if roots.where("open").isEmpty():
            return roots.select("word", "root")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open"))
        round_ += 1


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each of the distinct ``words`` (word, n) with the form it is a variant of: (word, n, n_near, form, form_n, root).

    A word's form is the most frequent word one edit away (the first in code-point order on ties) if
    it is at least ``ratio`` times as frequent; otherwise null. ``root`` follows the forms to the last
    and is the word itself if it has none. ``n_near`` counts the words one edit away. No words give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could go round in a circle")
    words = materialize(words.select("word", "n"), f"{scratch(words.sparkSession, 'spelling')}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"),
    )
    judged = materialize(judged, f"{scratch(words.sparkSession, 'spelling')}/judged")
    roots = last_forms(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
