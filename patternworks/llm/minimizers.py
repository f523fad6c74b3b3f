"""Cuts texts into runs of windows that share a minimizer, vectorised with numpy.

Finding equal windows of a fixed length across a corpus needs every window start to be
compared, but shipping one row per start is far too much data. The *minimizer* of a window is
the position of its smallest hashed gram, so equal windows have equal minimizer grams at the
same offset. Consecutive window starts with the same minimizer form one *run*, about one per
half window length, and a window can only repeat in runs whose minimizer grams are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Odd multiplier of the polynomial hashes, and constants that mix their bits (splitmix64).
BASE = 0x9E3779B97F4A7C15
MIX_1, MIX_2 = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
#: Window starts handled at once, so that the arrays stay in the processor's cache.
BLOCK = 1 << 16
#: Low bits of a minimizer key that hold its place in the block.
PLACE = np.uint64((1 << 18) - 1)

#: A minimizer gram that more rows than this share is a crowded one.
CROWD = 20_000
#: Stands for a missing document id.
NO_ID = -(2**63)


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit values with their bits well spread."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(MIX_1)
    x ^= x >> np.uint64(27)
    x *= np.uint64(MIX_2)
    x ^= x >> np.uint64(31)
    return x


#: One random-looking 64-bit code for each byte value.
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` codes from each position on, by doubling the hashed length."""
    out, length, done, power, factor = None, 0, 1, codes, BASE
    while True:
        if gram & done:  # append the next `done` codes to the `length` codes hashed so far
            if out is None:
                out = power
            else:
                n = len(codes) - length - done + 1
                out = out[:n] * np.uint64(factor) + power[length:length + n]
            length += done
        if 2 * done > gram:
            return mixed(out)
        power = power[:-done] * np.uint64(factor) + power[done:]
        factor = factor * factor % 2**64
        done *= 2


def last_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each stretch of ``width`` hashes, the position of the smallest; the last one on ties."""
    keys, span = (hashes & ~PLACE) | (PLACE - np.arange(len(hashes), dtype=np.uint64)), 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[step:], keys[:-step])
        span += step
    return (PLACE - (keys & PLACE)).astype(np.int64)


def runs(codes: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of the texts whose codes (or plain bytes) lie between ``bounds``, as arrays (text, gram, content, first, last).

    ``gram`` is the hash of the shared minimizer gram, ``content`` a hash of all codes that the
    run's windows cover, and ``first`` and ``last`` are window starts within the text. Each start
    of a full window lies in exactly one run. Where a block ends, a run may be split in two.
    """
    bounds = bounds.astype(np.int64)
    full = bounds[1:] - bounds[:-1] >= window
    cuts = np.unique(np.concatenate((bounds[:-1][full], bounds[1:][full] - window + 1)))
    for begin in range(0, len(codes) - window + 1, BLOCK):
        part = codes[begin:begin + BLOCK + window - 1]
        if part.dtype == np.uint8:
            part = BYTE_CODES[part]
        hashes = gram_hashes(part, gram)
        at = last_minima(hashes, window - gram + 1)
        new = np.concatenate(([True], at[1:] != at[:-1]))
        low, high = np.searchsorted(cuts, (begin, begin + len(at)))
        new[cuts[low:high] - begin] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        text = np.searchsorted(bounds, first + begin, side="right") - 1
        kept = first + begin + window <= bounds[text + 1]
        text, first, last = text[kept], first[kept], last[kept]
        # Grams laid end to end cover the whole run, so they identify its content.
        end, content = last + window - gram, (last - first).astype(np.uint64)
        for step in range(0, 2 * window - gram, gram):
            content = mixed(content * np.uint64(BASE) + hashes[np.minimum(first + step, end)])
        yield text, hashes[at[first]], content, first + begin - bounds[text], last + begin - bounds[text]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after the other, and the offsets where each begins and ends."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def flat(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """A column of lists of structs as the row of each element and the elements' fields."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    elements = lists.flatten()
    return np.repeat(np.arange(len(lists)), sizes), [x.to_numpy(zero_copy_only=False) for x in elements.flatten()]


#: For each byte value, whether it can stand in a word: all but ASCII white space.
NOT_SPACE = np.array([x != 32 and not 9 <= x <= 13 for x in range(256)])


def word_spans(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in the texts' bytes; any other byte or a text's end ends a word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[1:], ends[0] = inside[:-1] & ~inside[1:], False
    # Where two texts touch, a word ends and the next may begin.
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[edges], ends[edges] = inside[edges], inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends)


_codes = np.arange(256)
#: ASCII capitals in lower case; the bytes that words are made of: digits, letters, all beyond ASCII.
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
LETTERS = (_codes >= 128) | ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 97) & (_codes <= 122))



def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, word starts and ends in them, and the word numbers where each text begins and ends."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, bounds, LETTERS)
    return data, starts, ends, np.searchsorted(starts, bounds)


def starts_of(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All window starts of runs that have ``count`` windows from ``first`` on, one run after the other."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


#: Powers of BASE and of its inverse modulo 2 ** 64, extended when a longer stretch needs them.
_powers = {x: np.ones(1, np.uint64) for x in (BASE, pow(BASE, -1, 2**64))}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        _powers[base] = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(2 * n, base, np.uint64))))
    return _powers[base][:n]


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word, the same for equal words, from sums over stretches of bytes."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK)))
        a, n = starts[i], int(ends[j - 1] - starts[i])
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data[a:a + n]] * powers(BASE, n))))
        out[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * powers(pow(BASE, -1, 2**64), n)[starts[i:j] - a]
        i = j
    return mixed(out)


def later(content: np.ndarray, doc: np.ndarray, first: np.ndarray, within: bool) -> np.ndarray:
    """Marks the rows whose content also stands in a row of a smaller doc or, if ``within``, earlier in the same one."""
    if not len(content):
        return np.zeros(0, bool)
    order = np.lexsort((first, doc, content))
    new = np.concatenate(([True], content[order][1:] != content[order][:-1]))
    source = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    out = np.empty(len(content), bool)
    out[order] = (doc[source] < doc[order]) | (within & (doc[source] == doc[order]) & (first[source] < first[order]))
    return out


def merged(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The maximal spans that the given spans of each text cover together, as arrays (text, start, end)."""
    order = np.lexsort((start, text))
    text, start, end = text[order].astype(np.int64), start[order].astype(np.int64), end[order].astype(np.int64)
    apart = text * (end.max(initial=0) + 1)  # keeps the texts' spans from touching
    reach = np.maximum.accumulate(end + apart)
    new = np.flatnonzero(np.concatenate(([True], (start + apart)[1:] > reach[:-1]))) if len(text) else np.zeros(0, np.int64)
    stop = np.append(new[1:], len(text))[:len(new)] - 1
    return text[new], start[new], reach[stop] - apart[stop]


def keyed(docs: DataFrame, id_col: str) -> DataFrame:
    """Each row whole, in the column ``document``, so that no input column can clash with others, and its id as ``doc``.

    A null id becomes a number that no document has: the column then holds no null, and every
    join with it can read the same shuffled rows.
    """
    return docs.select(F.struct("*").alias("document"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"))


def window_runs(docs: DataFrame, id_col: str, text_col: str, coded: Callable, window: int, gram: int, within: bool) -> DataFrame:
    """The runs of all texts, one row each: doc, gram, content, first, last, known.

    ``coded`` turns an Arrow text column into codes and bounds. ``known`` marks a run that the
    same batch of rows also holds earlier: in a document with a smaller id or, if ``within``,
    earlier in the same one. Such a run needs no comparison any more. It gets a gram of its
    own, which keeps a passage with very many copies from meeting in one task.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(runs(*coded(batch.column(1)), window, gram))
            if parts:
                text, grams, content, first, last = (np.concatenate(x) for x in zip(*parts))
                doc = batch.column(0).to_numpy(zero_copy_only=False)[text]
                known = later(content, doc, first, within)
                grams[known] = mixed(doc[known].astype(np.uint64) * np.uint64(BASE) + first[known].astype(np.uint64))
                columns = doc, grams.view(np.int64), content.view(np.int64), first.astype(np.int32), last.astype(np.int32), known
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc", "gram", "content", "first", "last", "known"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(found, "doc long, gram long, content long, first int, last int, known boolean")


def repeated_runs(rows: DataFrame, within: bool, crowd: int = CROWD) -> DataFrame:
    """Per doc, the runs that matter, as a list ``runs`` of (gram, first, last, covered, crowded).

    A run whose whole content also stands earlier is ``covered``. One that shares its minimizer
    gram with other contents may still hold some repeated windows; it is ``crowded`` if more
    than ``crowd`` rows share the gram. All other runs hold no repeated window and are left out.
    """
    place = F.struct("doc", "first") if within else F.col("doc")
    by_gram = Window.partitionBy("gram")
    judged = (
        rows.repartition("gram")
        .sortWithinPartitions("gram", "content")  # serves both windows
        .withColumn("covered", F.col("known") | (place > F.min(place).over(Window.partitionBy("gram", "content"))))
        .withColumn("mixed", F.min("content").over(by_gram) != F.max("content").over(by_gram))
        .withColumn("crowded", F.count("*").over(by_gram) > crowd)
    )
    kept = judged.where("covered or mixed").select("doc", F.struct("gram", "first", "last", "covered", "crowded").alias("run"))
    return kept.groupBy("doc").agg(F.collect_list("run").alias("runs"))
