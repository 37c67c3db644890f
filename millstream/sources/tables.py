"""Readers for stored tables: raw readings, classified readings, summaries, topics.

Every reader passes a fixed schema and reads from the table root, so Spark
prunes partitions from the filters of the query instead of from path
wildcards, and a file sink's commit log decides which files belong to the
table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millstream.schemas import (
    CLASSIFIED_SCHEMA,
    POLL_RESPONSE_SCHEMA,
    RAW_SCHEMA,
    SUMMARY_SCHEMA,
    TOPIC_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    """Location of a named table under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _is_missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: StructType) -> DataFrame:
    """What `read` gives, or an empty table where its path does not exist.

    Only a missing path is forgiven. A corrupt file, a permission problem or a
    schema clash still fails the job, so a scheduler's retry can fire.
    """
    try:
        df = read()
        df.schema  # resolves the relation, which lists the path
        return df
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def tolerant_scan(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table that may not exist yet: a missing path is an empty table."""
    return or_empty(spark, lambda: spark.read.schema(schema).format(fmt).load(path), schema)


def read_by_hour(reader: DataFrameReader, path: str) -> DataFrame:
    """A table partitioned by minute, its folders listed by one job.

    From the root, Spark starts a job of its own for the minutes of every hour.
    """
    return reader.option("basePath", path).parquet(f"{path}/year=*/month=*/day=*/hour=*")


def read_raw_readings(spark: SparkSession, path: str) -> DataFrame:
    """The landed raw table: readings plus wall-clock minute partition values."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_classified(spark: SparkSession, path: str) -> DataFrame:
    """The classified table, partitioned by status and UTC hour; empty until the first write."""
    return tolerant_scan(spark, path, CLASSIFIED_SCHEMA)


def classified_hour_scan(
    spark: SparkSession, path: str, year: int, month: str, day: str, hour: str, status: str | None = None
) -> DataFrame:
    """One UTC hour of the stored classified table (one status, or all), read from the table root.

    The filters are on partition columns, so Spark lists and reads only the
    matching status and hour folders, and the sink's commit log decides which
    files belong to the table.
    """
    rows = read_classified(spark, path).where(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day) & (F.col("hour") == hour)
    )
    return rows.where(F.col("status") == status) if status else rows


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The hourly summary table; empty until the first hour is written.

    A row without a device only marks an hour that a rerun found empty.
    """
    return tolerant_scan(spark, path, SUMMARY_SCHEMA).where("DeviceId is not null")


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A topic landed as Parquet: partition, offset, broker time, key bytes and value bytes."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_poll_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POLL_RESPONSE_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("line_id", "file_name", "line_no", "line")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one row per line, every character kept."""
    return spark.read.option("lineSep", "\n").text(path)
