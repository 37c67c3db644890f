"""Gauges from the two JSON files that other jobs hand over.

One file is a JSON array of an hour's readings, the other one JSON object that
maps each device to its hourly figures. A file that is missing leaves out only
its own gauges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import gauges, quality, summary
from millstream.operators.gauges import GAUGE_FIELDS, GAUGE_METRIC_NAMES, METRIC_PREFIX, SUMMARY_METRIC_NAMES
from millstream.operators.quality import CLASSIFIED_READINGS_SQL
from millstream.plans.hourly import SUMMARY_JSON_EXPORT_SQL
from millstream.schemas import SNAPSHOT_COLUMNS
from millstream.sinks.exports import summary_export_rows, write_json_array, write_json_object
from millstream.sources.snapshots import SNAPSHOT_SCHEMA, SUMMARY_EXPORT_SCHEMA, read_batch_snapshot, read_summary_export
from millstream.sources.tables import or_empty


def write_handover(classified: DataFrame, readings_path: str, figures_path: str) -> None:
    """Writes classified readings as one JSON array and their figures per device as one keyed object."""
    write_json_array(classified.select(*SNAPSHOT_COLUMNS), readings_path)
    write_json_object(summary_export_rows(summary.hourly_error_summary(classified)), "device", figures_path)


def handover_gauges(spark: SparkSession, readings_path: str, figures_path: str, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Gauge rows (metric, device, value) from both files.

    Of each field the latest reading that has it counts, by its time, then the
    greater value. Readings without a device give no gauge.
    """
    readings = or_empty(spark, lambda: read_batch_snapshot(spark, readings_path, array_file=True), SNAPSHOT_SCHEMA)
    timed = quality.with_event_time(readings).withColumn("collected_at", F.lit(None).cast("string"))
    measured = gauges.gauge_rows(gauges.latest_gauges(timed), prefix)
    figures = or_empty(spark, lambda: read_summary_export(spark, figures_path, keyed_object=True), SUMMARY_EXPORT_SCHEMA)
    named = figures.select("device", *[F.col(c).cast("double").alias(prefix + name) for c, name in SUMMARY_METRIC_NAMES.items()])
    summarised = named.unpivot("device", [prefix + name for name in SUMMARY_METRIC_NAMES.values()], "metric", "value")
    return measured.unionByName(summarised.where(F.col("value").isNotNull()))


# --- reference SQL (DuckDB, over a view `raw_readings`) for the hour 2025-07-10 12:00 UTC ---

_HOUR = f"""SELECT * FROM ({CLASSIFIED_READINGS_SQL}) AS c
WHERE DeviceId IS NOT NULL AND year = 2025 AND month = '07' AND day = '10' AND hour = '12'"""


def _latest_sql(field: str) -> str:
    value = f"CAST({field} AS INTEGER)" if field == "isFail" else field
    return f"""SELECT '{METRIC_PREFIX}{GAUGE_METRIC_NAMES[field]}' AS metric, CAST(DeviceId AS VARCHAR) AS device,
  CAST(max({{'t': "timestamp", 'v': {value}}}).v AS DOUBLE) AS value
FROM ({_HOUR}) AS h WHERE {field} IS NOT NULL GROUP BY DeviceId"""


HANDOVER_GAUGES_SQL = "\nUNION ALL\n".join(
    [_latest_sql(field) for field in GAUGE_FIELDS]
    + [f"SELECT '{METRIC_PREFIX}{name}', device, CAST({column} AS DOUBLE) FROM ({SUMMARY_JSON_EXPORT_SQL}) AS s" for column, name in SUMMARY_METRIC_NAMES.items()]
)
