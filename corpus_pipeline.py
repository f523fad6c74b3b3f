"""Turns the raw ``documents`` table into token ids for training, in five stages.

Each stage works on all rows that the one before it kept. Its result is written to the shared work
folder and read again, so a lost executor or a failed stage costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patternworks.llm import decontamination, passage_dedup, pieces, simhash, toxicity
from patternworks.llm.jobs import table, tokenizer_path
from patternworks.plans.common import materialize, scratch


def with_text(found: DataFrame, text: Column) -> DataFrame:
    """The documents' own columns with a new text and its length."""
    return found.select(F.col("document").withField("text", text).withField("n_chars", F.length(text).cast("long")).alias("document")).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose chance of being toxic is 0.7 or more, as learnt from ``labels``."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return toxicity.scored(docs, model).where("score < 0.7").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id.

    Of rows that repeat both its id and text one stays. Documents without an id all stay.
    """
    groups = simhash.near_duplicates(docs, shingle=3, distance=2)
    first = groups.where("doc = component").select(F.col("doc").alias("doc_id")).distinct()
    named = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").select(docs.columns)
    return named.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of 50 or more words out of all documents but the first that has them."""
    return with_text(passage_dedup.remove_passages(docs), F.col("kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes words that lie in 10-word windows of ``benchmark`` items out of the texts."""
    return with_text(decontamination.contamination(docs, table(spark, sf_dir, "benchmark")), F.col("kept"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    encoded = pieces.encode(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("document.doc_id", "document.lang", "document.source", "ids", F.size("ids").alias("n_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    folder, docs = scratch(spark, "corpus"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
