"""File exports read by other tools: JSON snapshots and plain-text outputs.

Every export is written by the executors as JSON Lines or text part files;
nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.operators.gauges import METRIC_HELP, METRIC_PREFIX
from millstream.schemas import HOUR_COLUMNS, SNAPSHOT_COLUMNS


def write_batch_snapshot(batch: DataFrame, path: str) -> bool:
    """Replace the snapshot at `path` with this batch's rows ordered by time; an empty batch changes nothing."""
    if batch.isEmpty():
        return False
    rows = batch.select(*SNAPSHOT_COLUMNS).orderBy("time", "DeviceId")
    rows.write.mode("overwrite").json(path)
    return True


def summary_export_rows(summary: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One record per device: counts, the error rate rounded half to even at 2 places, and `more` columns as they are."""
    return summary.select(
        F.col("DeviceId").cast("string").alias("device"),
        "total_count",
        "error_count",
        F.bround(F.col("error_rate"), 2).alias("error_rate"),
        *more,
    )


def write_summary_export(summary: DataFrame, path: str) -> None:
    summary_export_rows(summary).write.mode("overwrite").json(path)


def write_hour_exports(summary: DataFrame, path: str) -> None:
    """The export records of many hours, one folder for each; folders of other hours stay as they are."""
    records = summary_export_rows(summary, HOUR_COLUMNS)
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*HOUR_COLUMNS).json(path)


def _write_joined(items: DataFrame, path: str, opening: str, closing: str) -> None:
    """One text file: the opening, all `item`s with commas between them, the closing.

    A single file has a single writer; it streams the rows and sorts them on
    disk where they are many, and all work before it stays distributed.
    """
    spark = items.sparkSession
    ends = spark.createDataFrame([(0, opening), (2, closing)], "_part int, item string")
    lines = items.select(F.lit(1).alias("_part"), "item").unionByName(ends).repartition(1).sortWithinPartitions("_part")
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    comma = F.when((F.col("_part") == 1) & (F.col("_place") > 1), F.lit(",")).otherwise(F.lit(""))
    placed.select(F.concat(comma, "item")).write.mode("overwrite").text(path)


def write_json_array(rows: DataFrame, path: str) -> None:
    """All rows as the elements of one JSON array in one file; NULL fields are left out."""
    _write_joined(rows.select(F.to_json(F.struct("*")).alias("item")), path, "[", "]")


def write_json_object(rows: DataFrame, key: str, path: str) -> None:
    """One JSON object in one file that maps each row's `key`, which is text, to its other columns."""
    others = F.struct(*[c for c in rows.columns if c != key])
    name = F.regexp_replace(F.to_json(F.array(key)), r"^\[|\]$", "")
    _write_joined(rows.select(F.concat(name, F.lit(":"), F.to_json(others)).alias("item")), path, "{", "}")


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Text part files, one line per row, as a word-count job's output folder holds them."""
    lines.select(column).write.mode("overwrite").text(path)


def exposition_text(lines: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Gauge lines with # HELP and # TYPE headers, ordered so each metric's block is contiguous.

    The help texts are a constant table of one row per metric family, joined
    on the full metric name.
    """
    spark = lines.sparkSession
    help_rows = spark.createDataFrame(
        [(prefix + family, text) for family, text in METRIC_HELP.items()], "metric string, help string"
    )
    families = lines.select("metric").distinct()
    headers = families.join(F.broadcast(help_rows), "metric", "left").select(
        "metric",
        F.lit(0).alias("_part"),
        F.concat_ws(
            "\n",
            F.concat(F.lit("# HELP "), F.col("metric"), F.lit(" "), F.coalesce(F.col("help"), F.col("metric"))),
            F.concat(F.lit("# TYPE "), F.col("metric"), F.lit(" gauge")),
        ).alias("line"),
        F.lit("").alias("device"),
    )
    body = lines.select("metric", F.lit(1).alias("_part"), "line", "device")
    return headers.unionByName(body)


def write_exposition(lines: DataFrame, path: str, prefix: str = METRIC_PREFIX) -> None:
    """Scrape text: each metric's headers followed by its gauge lines, metrics range-partitioned."""
    text = exposition_text(lines, prefix)
    (
        text.repartitionByRange("metric")
        .sortWithinPartitions("metric", "_part", "device")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
