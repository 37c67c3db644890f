"""Topics as DataFrames: from a Kafka broker, or from topic data landed as Parquet.

Both give the same columns: kafka_partition, kafka_offset, kafka_ts, key
(UTF-8 text) and value (bytes). Starting position and the per-trigger cap are
parameters; note that a brand-new Kafka consumer group of the original
collector started at the latest offset, while these readers default to the
earliest so that a first run sees the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.schemas import TOPIC_SCHEMA


def _normalise(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key"),
        F.col("value"),
    )


def kafka_stream(
    spark: SparkSession,
    bootstrap: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A subscribed topic as a stream; needs the Spark Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _normalise(reader.load())


def kafka_batch(spark: SparkSession, bootstrap: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", "latest")
    )
    return _normalise(reader.load())


def landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """Topic data landed as Parquet, read as a table."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def landed_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic data landed as Parquet, read as a stream of new files (earliest first)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def with_text_key(messages: DataFrame) -> DataFrame:
    """The key bytes decoded as UTF-8 text; NULL stays NULL."""
    return messages.withColumn("key", F.col("key").cast("string"))
