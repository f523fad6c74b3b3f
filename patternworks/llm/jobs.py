"""Jobs over the corpus tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations``.

Each job takes a session and the folder that holds the tables, applies one operator to its whole
table and returns one row per document, page or rendering.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.llm import chat, decontamination, html_text, passage_dedup, pieces, quality, shingle_join, simhash, suffix_dedup, token_counts, toxicity, whitening


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes removed because a string of 100 bytes around them starts earlier."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeats(docs).select(
        "document.doc_id",
        F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.aggregate("removed", F.lit(0), lambda n, x: n + x["end"] - x["start"]), F.lit(0)).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words removed because a passage of 50 words around them stands in an earlier document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0), lambda n, x: n + x["end"] - x["start"])
    text = F.coalesce("kept", F.lit(""))
    # A text that lost nothing still has its own white space.
    spaced = F.trim(F.regexp_replace(text, r"[ \t-\r]+", " "))
    return passage_dedup.remove_passages(docs).select(
        "document.doc_id",
        F.col("words").cast("long").alias("n_words"),
        removed.cast("long").alias("n_removed"),
        F.sha2(F.when(F.size("removed") > 0, text).otherwise(spaced).cast("binary"), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its group of near copies."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, distance=2)
    return groups.select(F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct 4-word shingles and the smallest id in its group of documents that share 85% of them."""
    groups = shingle_join.similar_documents(table(spark, data_dir, "documents"), shingle=4, percent=85)
    return groups.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words inside 10-word windows of benchmark items, and the items they come from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0), lambda n, x: n + x["end"] - x["start"]).cast("long")
    return found.select(
        "document.doc_id",
        F.col("words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learnt from the labels of two thirds of the ids."""
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit(docs, labels.where(~held_out))
    scores = toxicity.scored(docs, model).select("document.doc_id", "score")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json"))
    return counted.select(
        "document.doc_id",
        F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("tokens").alias("n_tokens"),
        (F.col("tokens") > 2048).alias("over_limit"),
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("document.doc_id", "ids", F.size("ids").alias("n_ids"), "parity", "round_trip")


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once from each participant's point of view, with loss masks."""
    return chat.rotate(table(spark, data_dir, "conversations"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measures and whether it stays once lines that its source repeats are gone."""
    return quality.judged(table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract(table(spark, data_dir, "pages"))
    return found.select("document.page_id", "document.url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding in its first 32 principal components, each scaled to variance one.

    The entries are first put on a grid of 1/64. ``deviation`` is the squared distance from the
    mean, times the squared number of rows, so that it is a whole number.
    """
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    vectors = whitening.complete(table(spark, data_dir, "embeddings"), "embedding").select("vec_id", grid.alias("vector"))
    model = whitening.fit(vectors, components=32)
    found = whitening.whiten(vectors, model)
    sums, n = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>"), F.lit(model.n).cast("long")
    deviation = F.aggregate(F.zip_with("row.vector", sums, lambda x, s: n * x - s), F.lit(0).cast("long"), lambda total, x: total + x * x)
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    rows = found.select("row.vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(whitening.identity_error(found, model)).alias("identity_error"),
    )
