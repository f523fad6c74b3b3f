"""Groups documents whose sets of word shingles are similar, by PartEnum signatures.

Two sets with a Jaccard similarity of ``percent`` or more have nearly equal sizes and differ in few
shingles: in at most k, which follows from their sizes. All shingles are dealt over k / 2 + 1 parts of
two cells each. In some part the two sets then differ in at most one shingle, so one of its cells
agrees. Each set gets a signature for every subset of one cell in each part, and similar sets share one.
The sets themselves decide whether documents that share a signature are linked.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patternworks.llm.components import connected_components
from patternworks.llm.minimizers import BASE, mixed, utf8
from patternworks.plans.common import materialize, scratch

#: Times that shingles are dealt anew for a set that left too many cells empty.
DEALS = 8
#: 64-bit words of a set's outline, which tells most dissimilar sets apart before they are read.
WORDS = 8
#: Pairs still to compare, per row, from which on whole groups are first compared with one member.
CROWD = 8


def shingles(text: bytes, length: int) -> np.ndarray:
    """The sorted distinct XXH64 hashes of a text's word shingles, ASCII letters in lower case.

    A text with fewer words is one shingle; without words the set is empty.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = [0, *(ends[:max(0, len(words) - length)] + 1).tolist()]
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(first, ends[min(length, len(words)) - 1:].tolist())], np.uint64))


class Signatures:
    """The signatures of sets for one similarity, in percent."""

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [0, 1]  # the largest size in each band

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Signatures of one set. A set in a band of sizes can only be similar to sets of that band and the two beside it."""
        while self.tops[-2] < len(hashes):
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // self.percent))
        band = bisect_left(self.tops, len(hashes))
        return np.concatenate([self.in_band(hashes, i) for i in (band, band + 1)])

    def in_band(self, hashes: np.ndarray, band: int) -> np.ndarray:
        most = 2 * self.tops[band] * (100 - self.percent) // (100 + self.percent)  # shingles that only one of two sets has
        if not most:
            return np.zeros(0, np.uint64)  # only equal sets are similar
        parts = most // 2 + 1
        cells, found = 2 * (parts + parts // 20), []
        for deal in range(DEALS):
            codes = mixed(hashes + np.uint64(deal * BASE % 2**64))
            at, sums = (codes % np.uint64(cells)).astype(np.int64), np.zeros(cells, np.uint64)
            np.add.at(sums, at, codes)
            names = np.arange(1, cells + 1, dtype=np.uint64) + np.uint64((band * DEALS + deal) << 40)
            signatures, empty = mixed(sums + mixed(names)), np.bincount(at, minlength=cells) == 0
            # An empty cell says nothing, but many sets have it. Similar sets agree in all cells but those that
            # `most` can spoil. Only if all of those may be empty, the sets have to meet in another deal.
            found.append(signatures if deal == DEALS - 1 else signatures[~empty])
            if empty.sum() < cells - most:
                break
        return np.concatenate(found)


def sets_of(docs: DataFrame, length: int) -> DataFrame:
    """(doc, n, a, b) for each row of (doc, text): the size of its set and 128 bits that tell different sets apart."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for hashes in each_set(batch.column(1), length):
                found.append((len(hashes), mixed(hashes + np.uint64(BASE)).sum(), mixed(hashes ^ np.uint64(BASE)).sum()))
            n, a, b = np.array(found, np.uint64).reshape(-1, 3).T.copy().view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n, a, b))], ["doc", "n", "a", "b"])

    return docs.mapInArrow(scan, "doc long, n long, a long, b long")


def each_set(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    data, bounds = utf8(texts)
    data, at = data.tobytes(), bounds.tolist()
    return (shingles(data[a:b], length) for a, b in zip(at, at[1:]))


def listed(docs: DataFrame, length: int, name: str, values) -> DataFrame:
    """(doc, ``name``) with what ``values`` makes of each row's set, as a list."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, hashes in zip(batch.column(0), each_set(batch.column(1), length)):
                found = values(hashes).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()], pa.int64()), lists], ["doc", name])

    return docs.mapInArrow(scan, f"doc long, {name} array<long>")


def outlines(sets: DataFrame) -> DataFrame:
    """(doc, n, w0, w1, ...): each set's size, and for each of many cells whether it holds an odd number of shingles.

    Every cell in which two outlines differ stands for a shingle, at least, that only one of the sets has.
    """
    names, cells = [f"w{i}" for i in range(WORDS)], 64 * WORDS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.diff(batch.column(1).offsets.to_numpy())
            at = batch.column(1).flatten().to_numpy().view(np.uint64) % np.uint64(cells)
            odd = np.bincount(np.repeat(np.arange(len(n)), n) * cells + at.astype(np.int64), minlength=len(n) * cells) & 1
            words = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, WORDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *map(pa.array, words.T.copy())], ["doc", "n", *names])

    return sets.mapInArrow(scan, "doc long, n long, " + ", ".join(f"{x} long" for x in names))


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Each set's rarest shingles: rows of (doc, component, n, shingle, place, before) from (doc, component, hashes).

    ``place`` counts the set's shingles that are rarer, and ``before`` is the next rarer one that other
    sets have too. Sets that are similar differ in too few shingles to have all of these for themselves.
    """
    # Ids may repeat, so each row has a number of its own.
    rows = sets.withColumn("row", F.monotonically_increasing_id())
    rows = rows.select("row", "doc", "component", F.size("hashes").cast("long").alias("n"), F.explode("hashes").alias("shingle"))
    shared = rows.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    one = Window.partitionBy("row")
    order = one.orderBy("sets", "shingle")
    place = F.col("n") - F.count("*").over(one) + F.row_number().over(order) - 1
    placed = shared.withColumns({"place": place, "before": F.lag("shingle").over(order)})
    return placed.where(percent * F.col("place") <= (100 - percent) * F.col("n")).drop("row", "sets")


def candidates(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, apart) of ``rows`` (doc, component) in different components whose sizes, rarest shingles and outlines allow similar sets.

    ``apart`` counts the cells in which their outlines differ.

    At the rarest shingle that two sets have in common, all rarer ones belong to one of them only. The join
    itself weighs these and the outlines, so that the other pairs of a large group never become rows. Nor do
    most repeats of a pair, as no row is made where the two also agree in the shingle before.
    """
    full = rarest(rows.select("doc", "component").distinct().join(sets, "doc"), percent).join(outlines(sets).drop("n"), "doc")
    x, y = full.alias("x"), full.alias("y")
    apart = sum(F.bit_count(F.col(f"x.w{i}").bitwiseXOR(F.col(f"y.w{i}"))) for i in range(WORDS)).cast("long")
    sizes = F.col("x.n") + F.col("y.n")
    allowed = (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & ((100 + percent) * F.greatest(F.col("x.place") + F.col("y.place"), apart) <= (100 - percent) * sizes)
    new = (F.col("x.doc") < F.col("y.doc")) & (F.col("x.component") != F.col("y.component"))
    first = F.coalesce(F.col("x.before") != F.col("y.before"), F.lit(True))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & new & allowed & first).select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"), apart.alias("apart"))


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets are similar."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right")).cast("long")
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def hubs(links: DataFrame) -> DataFrame:
    """(doc, component): for each linked document one that it is surely connected with, mostly the same for a whole group.

    ``links`` (a, b) lead from documents to the centres that they were compared with.
    """
    first = links.groupBy(F.col("a").alias("doc")).agg(F.min(F.struct(F.xxhash64("b", F.lit(0)), F.col("b").alias("doc")))["doc"].alias("hub"))
    onward = first.select(F.col("doc").alias("hub"), F.col("hub").alias("next"))
    return first.join(onward, "hub", "left").select("doc", F.coalesce("next", "hub").alias("component"))


def groups(shared: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """(node, component) of the documents linked to others; ``shared`` (signature, doc) holds who may be similar.

    First each document is compared with one other only: of those that its signatures' documents agree
    on as their centre, the first in a random order. That connects large groups of near copies with no
    more comparisons than documents, and what is connected needs no more of them. While many other pairs
    are left, this is done again with other centres. Once few are left, or a round settles less than half
    of them, all are compared: by their rarest shingles and outlines first, and by their sets where those allow it.
    """
    by_signature, links, before, round_ = Window.partitionBy("signature"), None, None, 0
    rows = shared.withColumn("component", F.col("doc"))
    while True:
        last = False
        if round_:
            split = F.min("component").over(by_signature) != F.max("component").over(by_signature)
            rows = materialize(rows.withColumn("split", split).where("split").drop("split"), f"{folder}/open{round_}")
            sizes = rows.groupBy("signature", "component").count().groupBy("signature").agg(F.sum("count").alias("n"), F.sum(F.col("count") ** 2).alias("same"))
            n, pairs_left = sizes.agg(F.sum("n"), F.sum(F.col("n") ** 2 - F.col("same")) / 2).first()
            if not n:
                return connected_components(links)
            last, before = pairs_left <= CROWD * n or before is not None and 2 * pairs_left > before, pairs_left
        if last:
            pairs = materialize(candidates(rows, sets, percent).groupBy("a", "b").agg(F.min("apart").alias("apart")), f"{folder}/pairs")
            total, docs = pairs.agg(F.count("*"), F.count_distinct("a")).first()
            if total > CROWD * docs:
                # The closest pair of each document connects most of what is similar.
                closest = pairs.groupBy("a").agg(F.min(F.struct("apart", "b"))["b"].alias("b"))
                links = links.union(materialize(similar(closest, sets, percent), f"{folder}/closest"))
                known = connected_components(links)
                pairs = pairs.join(known.toDF("a", "x"), "a", "left").join(known.toDF("b", "y"), "b", "left").where("x is null or y is null or x <> y")
        else:
            centre = F.min(F.struct(F.xxhash64("doc", F.lit(round_)), "doc", "component")).over(by_signature)
            pairs = rows.withColumn("centre", centre).where("component <> centre.component")
            pairs = pairs.groupBy(F.col("doc").alias("a"), "centre").count().groupBy("a").agg(F.min(F.struct(-F.col("count"), "centre"))["centre"]["doc"].alias("b"))
        found = materialize(similar(pairs.select("a", "b").distinct(), sets, percent), f"{folder}/links{round_}")
        links = found if links is None else links.union(found)
        if last:
            return connected_components(links)
        connected = connected_components(links).withColumnRenamed("node", "doc") if round_ else hubs(found)
        # A centre without a hub of its own stands for itself.
        rows = rows.select("signature", "doc").join(connected, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        rows, round_ = rows.select("signature", "doc", "component"), round_ + 1


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The set size and group of every document: (doc, n, component).

    ``component`` is the smallest id that a chain of links reaches from the document, its own if it has
    none. Documents are linked if their shingle sets have ``percent`` of their union in common, at
    least. Null and blank texts have an empty set and are linked with nothing. Rows without an id are
    kept but link no others; their component is that of equal texts, or null. Repeated rows
    fall into one group. Only one document of those with equal sets is compared.
    """
    spark = docs.sparkSession
    folder = scratch(spark, "shingle_join")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    marked = materialize(sets_of(texts, shingle), f"{folder}/marked")
    same = marked.where("n > 0").groupBy("n", "a", "b").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    same = materialize(same.where("first is not null"), f"{folder}/same")

    signatures = Signatures(percent)
    ones = texts.join(same.select(F.col("first").alias("doc")), "doc", "left_semi")
    signed = listed(ones, shingle, "signatures", signatures.of).select("doc", F.explode("signatures").alias("signature"))
    by_signature = Window.partitionBy("signature")
    shared = signed.withColumn("more", F.min("doc").over(by_signature) != F.max("doc").over(by_signature)).where("more")
    shared = materialize(shared.select("signature", "doc"), f"{folder}/shared")
    compared = texts.join(shared.select("doc").distinct(), "doc", "left_semi")
    sets = materialize(listed(compared, shingle, "hashes", lambda hashes: hashes), f"{folder}/sets")

    found = groups(shared, sets, percent, folder).withColumnRenamed("node", "first")
    first = marked.join(same.where("copies > 1").drop("copies"), ["n", "a", "b"], "left").withColumn("first", F.coalesce("first", "doc"))
    return first.join(found, "first", "left").select("doc", "n", F.coalesce("component", "first").alias("component"))
