"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Fingerprints of 64 bits that differ in at most ``distance`` bits are linked. The bits are cut into
``BOXES`` segments on a ring. If two fingerprints are that close, then from some segment on the
differences of every chain of consecutive segments stay within the chain's share of the distance.
The shortest chains have a share below one bit, so there the fingerprints agree: those bits are the
key that brings candidates together. Each longer chain is checked against its budget before the
full Hamming distance is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternworks.llm.components import connected_components
from patternworks.llm.minimizers import utf8
from patternworks.plans.common import materialize, scratch

BOXES = 7
#: Groups of candidates up to this size are compared pair by pair.
PAIRWISE = 256
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the XXH64 hashes of all word shingles of a text, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = [0, *(ends[:max(0, len(words) - shingle)] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, ends[min(shingle, len(words)) - 1:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 12):
        part = hashes[i:i + (1 << 12)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(doc, bits) for every row; the fingerprint's 64 bits as a signed number."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            text, at = data.tobytes(), bounds.tolist()
            bits = np.array([fingerprint(text[a:b], shingle) for a, b in zip(at, at[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc", "bits"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(scan, "doc long, bits long")


def chain_masks(distance: int) -> list[list[tuple[int, int]]]:
    """For each segment, the (mask, budget) of the chains of 1, 2, ... segments that begin there."""
    edges = [round(64 * i / BOXES) for i in range(BOXES + 1)]
    box = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [[(sum(box[(i + k) % BOXES] for k in range(n)), n * distance // BOXES) for n in range(1, BOXES + 1)] for i in range(BOXES)]


def linked_stars(values: np.ndarray, nodes: np.ndarray, chains: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join each node to the smallest one it reaches within a group of candidates."""
    differ = values[:, None] ^ values[None, :]
    close = np.ones(differ.shape, bool)
    for mask, budget in chains:  # the last chain is the whole ring: the full Hamming check
        close[close] = np.bitwise_count(differ[close] & np.uint64(mask)) <= budget
    root, before = nodes, None
    while before is None or (root != before).any():
        before, root = root, np.where(close, root[None, :], np.iinfo(np.int64).max).min(axis=1)
    return nodes[root != nodes], root[root != nodes]


def links(fingerprint_nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints (node, bits), enough to connect all that are close."""
    rings = chain_masks(distance)
    # The longest chain without a difference is the key; the longer ones are checked for each pair.
    agree = [[mask for mask, budget in chains if budget == 0][-1] for chains in rings]
    signed = [m - 2**64 if m >= 2**63 else m for m in agree]
    keys = fingerprint_nodes.select(
        F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("box", "key"), "node", "bits"
    )
    sizes = keys.groupBy("box", "key").count().where("count > 1")
    grouped = keys.join(sizes, ["box", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for box, group in zip(batch.column("box").to_pylist(), batch.column("group")):
                nodes, bits = (x.to_numpy() for x in group.values.flatten())
                found.append(linked_stars(bits.view(np.uint64), nodes, rings[box]))
            a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    small = grouped.where(F.col("count") <= PAIRWISE).groupBy("box", "key").agg(F.collect_list(F.struct("node", "bits")).alias("group"))
    pairs = small.select("box", "group").mapInArrow(compare, "a long, b long")
    # A crowded key would need a number of pairs that grows with its square. Its fingerprints meet at
    # points in between instead: two are within 2r bits exactly if some point is within r bits of both.
    crowded = grouped.where(F.col("count") > PAIRWISE).select("node", "bits").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(2**63)).cast("long") for i in range(64)))
    for _ in range(distance // 2):
        crowded = crowded.select("node", F.explode(F.transform(flips, lambda flip: F.col("bits").bitwiseXOR(flip))).alias("bits")).distinct()
    met = crowded.groupBy("bits").agg(F.min("node").alias("b"), F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    return pairs.union(met.select(F.explode("nodes").alias("a"), "b").where("a <> b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """The fingerprint and group of every document: (doc, bits, component).

    ``component`` is the smallest id that a chain of links reaches from the document; its own if it
    has no near copy. ``distance`` must be even. A null or blank text has the fingerprint zero and
    is linked like any other. Rows without an id get a group but never name one; repeated rows fall
    into one group.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    spark = docs.sparkSession
    folder = scratch(spark, "simhash")
    marked = materialize(fingerprints(docs, id_col, text_col, shingle), f"{folder}/fingerprints")
    nodes = marked.groupBy("bits").agg(F.min("doc").alias("node"))
    groups = connected_components(links(nodes.where("node is not null"), distance))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    return marked.join(named, "bits").select("doc", "bits", "component")
