"""Writers for the partitioned tables.

Before a partitioned write the rows are rebalanced on the partition columns:
a small partition is written by one task as one file, and a partition that is
too large for one task is split between several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.operators.hours import HourKey
from millstream.schemas import CLASSIFIED_COLUMNS, CLASSIFIED_PARTITIONS, HOUR_COLUMNS, MINUTE_COLUMNS
from millstream.storage import fresh_dir


def _clustered(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_raw(landed: DataFrame, path: str, mode: str = "append", compression: str = "snappy") -> None:
    """Accepted readings as Parquet under year/month/day/hour/minute of their written time."""
    (
        _clustered(landed, MINUTE_COLUMNS)
        .write.mode(mode)
        .option("compression", compression)
        .partitionBy(*MINUTE_COLUMNS)
        .parquet(path)
    )


def write_classified(classified: DataFrame, path: str, mode: str = "append", keep: Sequence[str] = ()) -> None:
    """Classified readings, with the columns in `keep`, under status/year/month/day/hour, so status filters prune files."""
    (
        _clustered(classified.select(*keep, *CLASSIFIED_COLUMNS), CLASSIFIED_PARTITIONS)
        .write.mode(mode)
        .partitionBy(*CLASSIFIED_PARTITIONS)
        .parquet(path)
    )


def overwrite_summary_hours(summary: DataFrame, path: str, hours: list[HourKey] | None = None) -> None:
    """Replace exactly the hours present in `summary` or listed in `hours`; every other hour is untouched.

    Dynamic partition overwrite makes a rerun of an hour idempotent and lets a
    backfill of many hours run as one job. It replaces only hours that have
    rows, so a listed hour without any gets one row without a device, which
    the summary reader leaves out.
    """
    if hours:
        spark = summary.sparkSession
        staged = fresh_dir(spark, "summary-hours")
        summary.write.parquet(staged)
        summary = spark.read.schema(summary.schema).parquet(staged)
        listed = spark.createDataFrame([tuple(key.parts().values()) for key in hours], "year int, month string, day string, hour string")
        emptied = listed.join(summary.select(*HOUR_COLUMNS).distinct(), HOUR_COLUMNS, "left_anti")
        summary = summary.unionByName(emptied, allowMissingColumns=True)
    (
        _clustered(summary, HOUR_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*HOUR_COLUMNS)
        .parquet(path)
    )
