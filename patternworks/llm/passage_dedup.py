"""Removes passages that repeat across documents, by compacting a de Bruijn graph of their words.

In the graph each window of ``length`` words is an edge from its first to its last ``length - 1``
words, and a document is a walk along edges. A passage that several documents share is a path
that they all take.

1. The edges of every walk are compacted into paths without branches: runs of windows that share
   a minimizer (see ``minimizers``). A path that another document takes as a whole is found by its
   hash.
2. Paths that share only their minimizer branch somewhere. These are opened into single edges, and
   a join brings each edge together with its source, the first document that has it.
3. The source's coordinates tell whether an edge repeats an earlier document or only its own. The
   edges and paths that pass are compacted once more, into the longest spans of each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternworks.llm.minimizers import BASE, flat, gram_hashes, keyed, later, merged, mixed, repeated_runs, starts_of, utf8, window_runs, word_codes, word_spans


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code of each word of the texts, and the word numbers at which each text begins and ends."""
    data, bounds = utf8(texts)
    starts, ends = word_spans(data, bounds)
    return word_codes(data, starts, ends), np.searchsorted(starts, bounds)


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int = 50, gram: int = 8) -> DataFrame:
    """Spans (doc, start, end), in words, of passages of ``length`` words that a document with a smaller id holds too."""
    paths = window_runs(docs, id_col, text_col, coded_words, length, gram, within=False)
    marked = keyed(docs, id_col).join(repeated_runs(paths, within=False), "doc")

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, bounds = coded_words(batch.column("document").field(text_col).cast(pa.string()))
            doc = batch.column("doc").to_numpy()
            row, (_, first, last, covered, _) = flat(batch.column("runs"))
            branching = ~covered & (last + length <= np.diff(bounds)[row])
            count = last[branching] - first[branching] + 1
            one, start = np.repeat(row[branching], count), starts_of(first[branching], count)
            hashes = gram_hashes(codes, length) if len(one) else np.zeros(0, np.uint64)
            edge = hashes[bounds[one] + start]
            known = later(edge, doc[one], start, within=False)
            row, begin, end = merged(np.append(row[covered], one[known]), np.append(first[covered], start[known]), np.append(last[covered], start[known]) + length)
            own = mixed(doc[row].astype(np.uint64) * np.uint64(BASE) + begin.astype(np.uint64))
            columns = (
                np.append(own, edge[~known]).view(np.int64),
                np.append(doc[row], doc[one[~known]]),
                np.append(begin, start[~known]).astype(np.int32),
                np.append(end, start[~known] + length).astype(np.int32),
                np.arange(len(row) + (~known).sum()) < len(row),
            )
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["edge", "doc", "start", "end", "repeated"])

    # Both sides of the join read the same shuffled edges.
    edges = marked.mapInArrow(opened, "edge long, doc long, start int, end int, repeated boolean").repartition("edge")
    sources = edges.groupBy("edge").agg(F.min(F.struct("doc", "start", "end", "repeated")).alias("source"))
    return edges.join(sources, "edge").where("repeated or doc > source.doc").select("doc", "start", "end")


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Each document without the passages of ``length`` or more words that an earlier document holds too.

    Returns one row per input row: ``document`` (the row as it was), ``kept`` (the remaining words,
    joined by one space; a text that loses nothing stays as it is), ``words`` (how many there were)
    and ``removed`` (the maximal spans taken out, as word numbers). The document with the smallest
    id keeps the passage, and repeats within one document stay. A null text stays null and has no
    words. Rows without an id have no place in the order, so they stay whole and no other row is
    compared with them. Rows with the same id count as one document.
    """
    spans = repeated_spans(docs, id_col, text_col, length).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = keyed(docs, id_col).join(spans, "doc", "left").select("document", "spans")
    schema = rows.select("document", F.lit("").alias("kept"), F.lit(0).alias("words"), F.col("spans").alias("removed")).schema
    for field in schema:
        field.nullable = True

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("document").field(text_col).cast(pa.string())
            data, bounds = utf8(texts)
            starts, ends = word_spans(data, bounds)
            words = np.searchsorted(starts, bounds)
            row, (start, end) = flat(batch.column("spans"))
            row, start, end = merged(row, start, np.minimum(end, np.diff(words)[row]))
            at = np.searchsorted(row, np.arange(len(bounds)))
            kept = texts.to_pylist()
            for i in np.unique(row).tolist():
                stays = np.ones(words[i + 1] - words[i], bool)
                for a, b in zip(start[at[i]:at[i + 1]].tolist(), end[at[i]:at[i + 1]].tolist()):
                    stays[a:b] = False
                text, own = data[bounds[i]:bounds[i + 1]].tobytes(), slice(words[i], words[i + 1])
                left = zip((starts[own][stays] - bounds[i]).tolist(), (ends[own][stays] - bounds[i]).tolist())
                kept[i] = b" ".join([text[a:b] for a, b in left]).decode()
            removed = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["start", "end"]))
            columns = [batch.column("document"), pa.array(kept, pa.string()), pa.array(np.diff(words).astype(np.int32)), removed]
            yield pa.RecordBatch.from_arrays(columns, ["document", "kept", "words", "removed"])

    return rows.mapInArrow(cut, schema)
