"""Readers for the JSON files other jobs hand over: the batch snapshot and the summary export.

The batch snapshot is a JSON array of readings (or JSON Lines, as
`write_batch_snapshot` writes it); the summary export is one JSON object keyed
by device id (or JSON Lines with a `device` field, as `write_summary_export`
writes it). Both read with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

SNAPSHOT_SCHEMA = StructType([
    StructField("DeviceId", LongType()),
    StructField("sensor1", DoubleType()),
    StructField("sensor2", DoubleType()),
    StructField("sensor3", DoubleType()),
    StructField("motor1", LongType()),
    StructField("motor2", LongType()),
    StructField("motor3", LongType()),
    StructField("sensor_avg", DoubleType()),
    StructField("motor_total", LongType()),
    StructField("isFail", BooleanType()),
    StructField("time", StringType()),
])
SUMMARY_EXPORT_SCHEMA = StructType([
    StructField("device", StringType()),
    StructField("total_count", LongType()),
    StructField("error_count", LongType()),
    StructField("error_rate", DoubleType()),
])
_SUMMARY_MAP = "map<string, struct<total_count: bigint, error_count: bigint, error_rate: double>>"


def read_batch_snapshot(spark: SparkSession, path: str, array_file: bool = False) -> DataFrame:
    """Snapshot rows; `array_file` reads files holding one JSON array each."""
    reader = spark.read.schema(SNAPSHOT_SCHEMA)
    if array_file:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def read_summary_export(spark: SparkSession, path: str, keyed_object: bool = False) -> DataFrame:
    """Summary export rows (device, total_count, error_count, error_rate).

    `keyed_object` reads files that each hold one JSON object mapping device id
    to its figures.
    """
    if not keyed_object:
        return spark.read.schema(SUMMARY_EXPORT_SCHEMA).json(path)
    whole = spark.read.text(path, wholetext=True)
    entries = whole.select(F.explode(F.from_json(F.col("value"), _SUMMARY_MAP)).alias("device", "f"))
    return entries.select("device", "f.total_count", "f.error_count", "f.error_rate")
