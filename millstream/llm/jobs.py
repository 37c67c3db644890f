"""Ready-to-run training-data jobs over a folder of tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm import (
    embedding_dedup, exact_dedup, line_dedup, mixing, near_dedup, packing, pii, repeated_passages, token_counts, toxicity, whitening,
)
from millstream.llm.tables import table


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays for its text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that small sources gain weight, in random order."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score from a model fitted on the labelled documents."""
    return toxicity.toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group and the document that stays for it."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data(table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens under a unigram vocabulary."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    return embedding_dedup.linked_embeddings(table(spark, tables_dir, "embeddings"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur elsewhere."""
    return repeated_passages.repeated_passages(table(spark, tables_dir, "documents"))


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's numbers of lines and of dropped lines, and the digest of the lines that stay."""
    kept = line_dedup.without_repeated_lines(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding on the four strongest components, one row for each of them."""
    whitened = whitening.whiten_embeddings(table(spark, tables_dir, "embeddings"))
    parts = whitened.withColumn("_part", F.explode(F.arrays_zip(F.sequence(F.lit(1), F.size("whitened")), "whitened", "explained")))
    return parts.select(
        "vec_id", F.col("_part")["0"].alias("component"), "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("_part.whitened").alias("whitened"), F.col("_part.explained").alias("explained"), "identity_error",
    )
