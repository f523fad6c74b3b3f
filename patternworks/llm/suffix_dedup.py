"""Removes byte strings that repeat within a corpus, by suffix sorting with bucket-pointer refinement.

1. Every text is cut into runs of windows that share a minimizer (see ``minimizers``). A run that
   stands earlier as a whole is settled by comparing hashes.
2. Runs that share only their minimizer are cut out of the texts and brought together. There the
   suffixes are sorted: an initial bucket holds the suffixes with the same first 8 bytes. Each
   pass then sorts the members of a bucket by the buckets of their suffixes further on, so the
   refined pointers of one pass double the depth that the next one compares.
3. The spans found are merged for each document and removed from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternworks.llm.minimizers import BASE, flat, keyed, later, merged, mixed, repeated_runs, starts_of, utf8, window_runs

#: Bytes of text whose suffixes are sorted at once, unless one group of runs is larger.
SORTED_BYTES = 4 << 20


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """For each position, the place of its bucket in the suffix array: equal for equal strings of ``depth`` >= 8 bytes.

    Positions less than ``depth`` from the end are compared as if zero bytes followed.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    grams = np.zeros(len(data), np.uint64)
    for i in range(8):
        grams = grams << np.uint64(8) | padded[i:i + len(data)]
    members = np.argsort(grams)
    new = np.concatenate(([True], grams[members][1:] != grams[members][:-1]))
    pointers = np.zeros(len(data) + depth, np.int64)
    pointers[members] = np.flatnonzero(new)[np.cumsum(new) - 1]
    reached = 8
    while reached < depth:
        ahead = min(reached, depth - reached)
        alone = new & np.append(new[1:], True)
        members = members[~alone]  # in the order of their buckets
        if not len(members):
            break
        old = pointers[members]
        keys = old << 32 | pointers[members + ahead]
        order = np.argsort(keys)
        members, keys, old = members[order], keys[order], old[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        begins = np.concatenate(([True], old[1:] != old[:-1]))
        places = np.arange(len(members))
        pointers[members] = old + places[new][np.cumsum(new) - 1] - places[begins][np.cumsum(begins) - 1]
        reached += ahead
    return pointers[:len(data)]


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int = 100, gram: int = 32) -> DataFrame:
    """Spans (doc, start, end) of bytes covered by strings of ``length`` bytes that start earlier.

    Earlier means in a document with a smaller id, or before in the same document. The spans of
    a document may overlap.
    """
    rows = window_runs(docs, id_col, text_col, utf8, length, gram, within=True)
    marked = keyed(docs, id_col).join(repeated_runs(rows, within=True), "doc")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("document").field(text_col).cast(pa.string()))
            text, doc = data.tobytes(), batch.column("doc").to_numpy()
            row, (gram, first, last, covered, crowded) = flat(batch.column("runs"))
            end = last + length
            inside = end <= np.diff(bounds)[row]
            settled = [(row[covered], first[covered], end[covered])]

            plain = ~covered & ~crowded & inside
            begin = bounds[row[plain]]
            yield _pieces(gram[plain], doc[row[plain]], first[plain], end[plain], text, begin)

            # Windows of crowded runs travel singly, keyed by their own content.
            crowded = ~covered & crowded & inside
            count = last[crowded] - first[crowded] + 1
            single, start = np.repeat(row[crowded], count), starts_of(first[crowded], count)
            keys = np.array([xxhash.xxh64_intdigest(text[i:i + length]) for i in (bounds[single] + start).tolist()], np.uint64).view(np.int64)
            known = later(keys, doc[single], start, within=True)
            settled.append((single[known], start[known], start[known] + length))
            single, start, keys = single[~known], start[~known], keys[~known]
            yield _pieces(keys, doc[single], start, start + length, text, bounds[single])

            row, start, end = merged(*(np.concatenate(x) for x in zip(*settled)))
            yield _pieces(mixed(doc[row].astype(np.uint64) * np.uint64(BASE)).view(np.int64), doc[row], start, end)

    pieces = marked.mapInArrow(cut_out, "key long, doc long, start int, end int, data binary")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            spans = batch.filter(batch.column("data").is_null())
            yield _spans(spans["doc"].to_numpy(), spans["start"].to_numpy(), spans["end"].to_numpy())
            batch = batch.filter(batch.column("data").is_valid())
            # The rows come sorted by key: what stands before the last key's rows is complete.
            keys = batch["key"].to_numpy()
            if waiting and len(keys) and sum(x.nbytes for x in waiting) > SORTED_BYTES:
                cut = int(np.searchsorted(keys, waiting[-1]["key"][len(waiting[-1]) - 1].as_py(), side="right"))
                if cut < len(keys):
                    yield _later_windows([*waiting, batch.slice(0, cut)], length)
                    waiting, batch = [], batch.slice(cut)
            if len(batch):
                waiting.append(batch)
        if waiting:
            yield _later_windows(waiting, length)

    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(settle, "doc long, start int, end int")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Each document without the bytes that strings of ``length`` bytes repeat from earlier ones.

    Returns one row per input row: ``document`` (the row as it was), ``kept`` (the remaining bytes;
    they may cut a character in two) and ``removed`` (the maximal spans taken out, as byte offsets).
    The earliest copy of a string always stays. A null text is empty. Rows without an id have no
    place in the order, so they stay whole and no other row is compared with them. Rows with the
    same id count as one document: what repeats in one of them is removed from all.
    """
    spans = repeated_spans(docs, id_col, text_col, length).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = keyed(docs, id_col).join(spans, "doc", "left").select("document", "spans")
    schema = rows.select("document", F.lit(b"").alias("kept"), F.col("spans").alias("removed")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("document").field(text_col).cast(pa.string()))
            row, (start, end) = flat(batch.column("spans"))
            row, start, end = merged(row, start, np.minimum(end, np.diff(bounds)[row]))
            text, kept, at = data.tobytes(), [], np.searchsorted(row, np.arange(len(bounds))).tolist()
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                edges = [a, *(np.column_stack((start, end))[at[i]:at[i + 1]].ravel() + a).tolist(), b]
                kept.append(b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2])))
            removed = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["start", "end"]))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(kept, pa.binary()), removed], ["document", "kept", "removed"])

    return rows.mapInArrow(cut, schema)


def _pieces(key: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray, text: bytes = b"", begin: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows for the comparison: with their bytes, or without them if ``begin`` is not given and the span is settled."""
    data = [None] * len(doc) if begin is None else [text[i:j] for i, j in zip((begin + start).tolist(), (begin + end).tolist())]
    columns = [pa.array(key), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(data, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc", "start", "end", "data"])


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc", "start", "end"])


def _later_windows(batches: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    """Merged spans of the windows, among the pieces of text given, that also start earlier."""
    table = pa.Table.from_batches(batches).combine_chunks()
    doc, first, end = (table[x].to_numpy() for x in ("doc", "start", "end"))
    size = end - first
    data = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8)
    count = size - length + 1
    piece = np.repeat(np.arange(len(size)), count)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    pointers = bucket_pointers(data, length)[np.repeat(np.cumsum(size) - size, count) + inner]
    start = first[piece] + inner
    hit = later(pointers, doc[piece], start, within=True)
    order, row = np.unique(doc[piece][hit], return_inverse=True)
    row, start, end = merged(row, start[hit], start[hit] + length)
    return _spans(order[row], start, end)
