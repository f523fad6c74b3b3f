"""Rejects documents that are too short or repetitive, or that consist of lines their host repeats.

All rules are column expressions and joins of Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are separated by ASCII white space.
SPACES = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: how many ``words`` lie in a window of three words that the text holds at least twice.

    Each step is a column of its own, since lambdas look into it at many places.
    """
    words, last = F.col("words"), F.size("words") - 3
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    df = df.withColumn("windows", F.when(last >= 0, windows))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    twice = F.filter("placed", lambda x, k: (F.get("placed", k - 1)["h"] == x["h"]) | (F.get("placed", k + 1)["h"] == x["h"]))
    at = F.sort_array(F.transform(twice, lambda x: x["i"]))
    # Each window adds the words that the one before it didn't reach.
    count = F.aggregate(
        at,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + 3 - F.greatest(s["end"] - i, F.lit(0))).alias("n"), (i + 3).alias("end")),
        lambda s: s["n"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(count, F.lit(0)).cast("long"))


def line_key(host: Column, line: Column) -> Column:
    """Hash of a line of one host, without regard to letter case, digits and the width of spaces."""
    return F.xxhash64(host, F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " ")))


def frequent_lines(lines: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """``line`` and its ``first`` document, for lines that many documents of their host have.

    ``lines`` holds ``doc``, ``host`` and the array ``keys`` of the document's lines.
    """
    pairs = lines.select("doc", "host", F.explode(F.array_distinct("keys")).alias("line")).distinct()
    counted = pairs.groupBy("line").agg(F.count("doc").alias("n"), F.min("doc").alias("first"), F.min("host").alias("host"))
    hosts = lines.groupBy("host").agg(F.count_distinct("doc").alias("documents"))
    many = counted.where(F.col("n") >= min_documents).join(hosts, "host")
    return many.where(F.col("n") > max_share * F.col("documents")).select("line", "first")


def judged(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_share: float = 0.01,
    min_documents: int = 10,
    max_removed: float = 0.5,
) -> DataFrame:
    """Each document with its measures, its text without frequent lines, and whether to keep it.

    A line is frequent if over ``max_share`` of its host's documents have it, and ``min_documents`` at
    least. The one with the smallest id keeps it, the others lose it. A document is depleted, and not
    kept, if the lines it loses hold over ``max_removed`` of its characters. One with
    fewer than 50 words, or with over half of them in repeated windows, fails before that. Returns
    ``document`` (the row as it was), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``cleaned`` (the text that is left).

    A null text is empty and fails. Documents without a host count as one host's. Rows without an
    id are judged by the base rules only; rows with the same id lose the lines found in any of them.
    """
    text, host = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col(host_col).cast("string")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    keys = F.transform(lines, lambda x: line_key(host, x))
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.xxhash64(host).alias("host"), keys.alias("keys"))
    frequent = frequent_lines(named, max_share, min_documents)
    own = named.select("doc", F.explode(F.array_distinct("keys")).alias("line"))
    removed = own.join(frequent, "line").where("doc != first").groupBy("doc").agg(F.collect_set("line").alias("frequent"))

    words = F.filter(F.split(text, SPACES), lambda x: x != "")
    split = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("doc"), text.alias("text"), host.alias("host"), words.alias("words"), lines.alias("lines"))
    base = with_repeated_words(split).select(
        "document", "doc", "text", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.coalesce(F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + F.length(x)), F.lit(0)).alias("chars"),
        F.transform("lines", lambda x: F.struct(line_key(F.col("host"), x).alias("line"), F.length(x).alias("chars"))).alias("sized"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Each row loses its own lines only, also where several rows have the same id.
    gone = F.filter("sized", lambda x: F.array_contains("frequent", x["line"]))
    lost = F.coalesce(F.aggregate(gone, F.lit(0).cast("long"), lambda n, x: n + x["chars"]), F.lit(0))
    depleted = lost > max_removed * F.col("chars")
    left = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("frequent", line_key(F.col("host"), x)))
    return base.join(removed, "doc", "left").select(
        "document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("cleaned"),
    )
