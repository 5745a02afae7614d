"""From raw documents to training tokens.

Each stage is a function of ``(spark, docs, root)``: it takes the documents its
predecessor kept and returns a DataFrame. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treadmark.llm import (byte_bpe, decontamination, personal_data, quality_rules,
                           shingle_join)
from treadmark.llm.common import read_corpus, settled


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    forest = quality_rules.fit_forest(docs, read_corpus(spark, root, "labels"))
    return docs.where(quality_rules.verdict(docs["text"], forest)["kept"])


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return shingle_join.one_of_each(docs, shingle_join.near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    benchmark = read_corpus(spark, root, "benchmark")
    return decontamination.without_passages(
        docs, decontamination.contaminated_passages(docs, benchmark))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    text = personal_data.redacted(docs["text"], personal_data.trained_field())
    masked = docs.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return byte_bpe.token_ids(docs, byte_bpe.read_rank_file())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``. Each result is
    written to shared storage before the next stage reads it."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
