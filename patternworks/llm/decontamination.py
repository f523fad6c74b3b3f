"""Finds and removes passages of test sets in training texts, with a broadcast set of word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternworks.llm.minimizers import flat, gram_hashes, merged, utf8, word_codes, words_of

#: Test text that one broadcast set is built from. Larger test sets are scanned for in several blocks.
BLOCK_BYTES = 32 << 20

class Windows:
    """The windows of a block of test items: their words, hashes, and the items that hold them."""

    def __init__(self, items: list[str], texts: list[str], length: int):
        data, starts, ends, bounds = words_of(pa.array(texts, pa.string()))
        text, found = data.tobytes(), {}
        for item, a, b in zip(items, bounds[:-1].tolist(), bounds[1:].tolist()):
            words = [text[i:j] for i, j in zip(starts[a:b].tolist(), ends[a:b].tolist())]
            for i in range(max(1, len(words) - length + 1) if words else 0):
                found.setdefault(tuple(words[i:i + length]), set()).add(item)
        self.by_size = {}
        for size in sorted({len(x) for x in found}):
            own = [x for x in found if len(x) == size]
            data, starts, ends, _ = words_of(pa.array([b" ".join(x).decode() for x in own], pa.string()))
            hashes = gram_hashes(word_codes(data, starts, ends), size)[::size]
            order = np.argsort(hashes)
            # A small table by the low bits tells most hashes apart from the set at once.
            table = np.zeros(1 << max(16, int(16 * len(own)).bit_length()), bool)
            table[hashes & np.uint64(len(table) - 1)] = True
            self.by_size[size] = hashes[order], table, [(b" ".join(own[i]), sorted(found[own[i]])) for i in order]

    def hits(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, list[str]]]:
        """Verified occurrences as (text, first word, end word, items)."""
        out = []
        codes = word_codes(data, starts, ends)
        for size, (hashes, table, windows) in self.by_size.items():
            if len(codes) < size:
                continue
            own = gram_hashes(codes, size)
            at = np.flatnonzero(table[own & np.uint64(len(table) - 1)])
            low, high = np.searchsorted(hashes, own[at]), np.searchsorted(hashes, own[at], side="right")
            at, low, high = (x[high > low] for x in (at, low, high))
            text = np.searchsorted(bounds, at, side="right") - 1
            for i, t, a, b in zip(at.tolist(), text.tolist(), low.tolist(), high.tolist()):
                if i + size <= bounds[t + 1]:
                    words = b" ".join([data[x:y].tobytes() for x, y in zip(starts[i:i + size], ends[i:i + size])])
                    out += [(t, i - bounds[t], i - bounds[t] + size, items) for window, items in windows[a:b] if window == words]
        return out


def contamination(docs: DataFrame, tests: DataFrame, text_col: str = "text", item_col: str = "item_id", test_col: str = "text", length: int = 10) -> DataFrame:
    """Each document with the test windows found in it, and its text without them.

    A window is ``length`` consecutive words of a test item, or all words of a shorter one; letter
    case and everything but digits and letters are ignored. Returns one row per input row:
    ``document`` (the row as it was), ``words`` (how many), ``hits`` (maximal spans of words inside
    windows), ``items`` (sorted ids of the items found) and ``kept`` (the text with each span cut
    out from its first to its last word). A null text stays null and has no words; test items
    without an id or text are left out; repeated rows each get their own result.
    """
    tests = tests.select(F.col(item_col).cast("string").alias("item"), F.col(test_col).cast("string").alias("text")).dropna()
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    result = docs.select(F.struct("*").alias("document"), F.lit(0).alias("words"), F.array().cast("array<struct<start:int,end:int>>").alias("hits"), F.array().cast("array<string>").alias("items"), F.lit("").alias("kept"))
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        windows = docs.sparkSession.sparkContext.broadcast(Windows([r.item for r in rows], [r.text for r in rows], length))
        result = _scan(result, windows, text_col)
    return result


def _scan(result: DataFrame, windows, text_col: str) -> DataFrame:
    """Adds one block's windows to the hits and items found so far, and cuts the hits out."""
    schema = result.schema
    for field in schema:
        field.nullable = True

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("document").field(text_col).cast(pa.string())
            data, starts, ends, bounds = words_of(texts)
            found = windows.value.hits(data, starts, ends, bounds)
            row, (start, end) = flat(batch.column("hits"))
            new = np.array([x[:3] for x in found], np.int64).reshape(-1, 3)
            row, start, end = merged(np.append(row, new[:, 0]), np.append(start, new[:, 1]), np.append(end, new[:, 2]))
            items = [set(x) for x in batch.column("items").to_pylist()]
            for text, _, _, own in found:
                items[text].update(own)
            kept, at, offsets = texts.to_pylist(), np.searchsorted(row, np.arange(len(bounds))).astype(np.int32), utf8(texts)[1]
            for i in np.unique(row).tolist():
                own = slice(at[i], at[i + 1])
                edges = np.column_stack((starts[bounds[i] + start[own]], ends[bounds[i] + end[own] - 1])).ravel() - offsets[i]
                raw = kept[i].encode()
                kept[i] = b"".join(raw[a:b] for a, b in zip([0, *edges[1::2].tolist()], [*edges[::2].tolist(), len(raw)])).decode()
            spans = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["start", "end"])
            columns = [batch.column("document"), pa.array(np.diff(bounds).astype(np.int32)), pa.ListArray.from_arrays(pa.array(at), spans), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["document", "words", "hits", "items", "kept"])

    return result.mapInArrow(scan, schema)
