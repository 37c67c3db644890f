"""Per-device gauges: latest measure values and the latest hourly summary, in long form.

"Latest" is decided by event time, then the collector stamp, then the greater
value, per field, so a late or partial reading never overwrites a newer known
value. Each field's choice is one max over a struct, which Spark aggregates
partially before the shuffle; a device that sends a third of all readings
still sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.numbers import scrape_value_text
from millstream.operators.quality import CLASSIFIED_READINGS_SQL
from millstream.operators.summary import HOURLY_ERROR_SUMMARY_SQL, error_rate, hour_index
from millstream.rules import STATUS_ALERT
from millstream.schemas import HOUR_COLUMNS

# Prefix of every published metric name (fms_sensor1, fms_error_rate_summary, ...), as the
# scrapers and dashboards that read the gauges expect it.
METRIC_PREFIX = "fms_"

GAUGE_FIELDS = ["sensor1", "sensor2", "sensor3", "motor1", "motor2", "motor3", "isFail", "sensor_avg", "motor_total"]
# Metric names of the reading gauges (without prefix) and of the summary gauges.
GAUGE_METRIC_NAMES = {
    "sensor1": "sensor1", "sensor2": "sensor2", "sensor3": "sensor3",
    "motor1": "motor1", "motor2": "motor2", "motor3": "motor3",
    "isFail": "is_fail", "sensor_avg": "sensor_avg", "motor_total": "motor_total",
}
SUMMARY_METRIC_NAMES = {
    "error_rate": "error_rate_summary",
    "error_count": "error_count_summary",
    "total_count": "total_count_summary",
}
# Help text of each metric family for the exposition headers.
METRIC_HELP = {
    "sensor1": "Last known temperature", "sensor2": "Last known humidity", "sensor3": "Last known pressure",
    "motor1": "Last known speed of the first motor in RPM", "motor2": "Last known speed of the second motor in RPM",
    "motor3": "Last known speed of the third motor in RPM", "is_fail": "1 while the machine reports a failure",
    "sensor_avg": "Mean of the three sensors in the last reading", "motor_total": "Sum of the three motor speeds in the last reading",
    "error_rate_summary": "Percent of readings that were alerts in the last summarised hour",
    "error_count_summary": "Alert readings in the last summarised hour",
    "total_count_summary": "Readings in the last summarised hour",
}


def _latest_struct(field: str) -> Column:
    """The (time, collector stamp, value) struct of the latest row where `field` is not NULL."""
    ordered = F.when(
        F.col(field).isNotNull(),
        F.struct(F.col("timestamp").alias("t"), F.col("collected_at").alias("c"), F.col(field).alias("v")),
    )
    return F.max(ordered)


def _latest(field: str) -> Column:
    """Value of `field` in the latest row where it is not NULL."""
    return _latest_struct(field).getField("v").alias(field)


def latest_gauges(classified: DataFrame) -> DataFrame:
    """One row per device with the latest known value of every gauge field."""
    keyed = classified.where(F.col("DeviceId").isNotNull() & F.col("timestamp").isNotNull())
    return keyed.groupBy("DeviceId").agg(*[_latest(f) for f in GAUGE_FIELDS])


def latest_summary_gauges(summaries: DataFrame) -> DataFrame:
    """Each device's summary row from the latest hour in which it has one."""
    hour_key = F.struct(*[F.col(c) for c in HOUR_COLUMNS])
    row = F.struct(*[F.col(c) for c in HOUR_COLUMNS + ["total_count", "error_count", "error_rate"]])
    picked = summaries.groupBy("DeviceId").agg(F.max_by(row, hour_key).alias("_r"))
    return picked.select("DeviceId", "_r.*")


def device_hour_rollup(classified: DataFrame) -> DataFrame:
    """Per device and UTC hour: reading and ALERT counts plus each field's latest-value struct.

    One scan and one shuffle feed both gauge families: `latest_from_rollup`
    collapses the hours per device (a max of maxima is the overall max), and
    the counts are the hourly summary.
    """
    keyed = classified.where(F.col("DeviceId").isNotNull() & F.col("timestamp").isNotNull())
    return keyed.groupBy("DeviceId", hour_index(F.col("timestamp")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("status") == STATUS_ALERT).alias("error_count"),
        *[_latest_struct(f).alias(f"_m_{f}") for f in GAUGE_FIELDS],
    )


def latest_from_rollup(rollup: DataFrame) -> DataFrame:
    """Per device, in one aggregation: the latest gauge fields and the latest hour's summary (`_s`)."""
    row = F.struct(
        F.col("_hour"), F.col("total_count"), F.col("error_count"),
        error_rate(F.col("error_count"), F.col("total_count")).alias("error_rate"),
    )
    return rollup.groupBy("DeviceId").agg(
        *[F.max(f"_m_{f}").getField("v").alias(f) for f in GAUGE_FIELDS],
        F.max_by(row, F.col("_hour")).alias("_s"),
    )


def all_gauge_rows(per_device: DataFrame, prefix: str = "") -> DataFrame:
    """Reading and summary gauges of `latest_from_rollup` rows, unpivoted in one pass."""
    values = per_device.select(
        F.col("DeviceId").cast("string").alias("device"),
        *[
            (F.col(f).cast("int") if f == "isFail" else F.col(f)).cast("double").alias(GAUGE_METRIC_NAMES[f])
            for f in GAUGE_FIELDS
        ],
        F.bround(F.col("_s.error_rate"), 2).alias("error_rate_summary"),
        F.col("_s.error_count").cast("double").alias("error_count_summary"),
        F.col("_s.total_count").cast("double").alias("total_count_summary"),
    )
    names = list(GAUGE_METRIC_NAMES.values()) + list(SUMMARY_METRIC_NAMES.values())
    long = values.unpivot("device", names, "metric", "value")
    return long.where(F.col("value").isNotNull()).select(
        F.concat(F.lit(prefix), F.col("metric")).alias("metric"), "device", "value"
    )


def gauge_rows(latest: DataFrame, prefix: str = "") -> DataFrame:
    """Long form (metric, device, value) of the reading gauges; NULLs give no row, NaN stays."""
    values = latest.select(
        F.col("DeviceId").cast("string").alias("device"),
        *[
            (F.col(f).cast("int") if f == "isFail" else F.col(f)).cast("double").alias(GAUGE_METRIC_NAMES[f])
            for f in GAUGE_FIELDS
        ],
    )
    long = values.unpivot("device", list(GAUGE_METRIC_NAMES.values()), "metric", "value")
    return long.where(F.col("value").isNotNull()).select(
        F.concat(F.lit(prefix), F.col("metric")).alias("metric"), "device", "value"
    )


def exposition_lines(gauges: DataFrame) -> DataFrame:
    """name{device="D"} value, one line per gauge."""
    line = F.concat(
        F.col("metric"), F.lit('{device="'), F.col("device"), F.lit('"} '), scrape_value_text(F.col("value"))
    )
    return gauges.select("metric", "device", line.alias("line"))


# --- reference SQL (DuckDB, over a view `raw_readings`) -------------------------------


def _latest_sql(field: str) -> str:
    return (
        f"max({{'t': \"timestamp\", 'c': collected_at, 'v': {field}}}) "
        f"FILTER (WHERE {field} IS NOT NULL).v AS {field}"
    )


LATEST_GAUGES_SQL = f"""SELECT DeviceId, {', '.join(_latest_sql(f) for f in GAUGE_FIELDS)}
FROM ({CLASSIFIED_READINGS_SQL}) AS c
WHERE DeviceId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY DeviceId"""

LATEST_SUMMARY_GAUGES_SQL = f"""SELECT DeviceId, r.year, r.month, r.day, r.hour, r.total_count, r.error_count, r.error_rate
FROM (SELECT DeviceId, arg_max({{'year': year, 'month': month, 'day': day, 'hour': hour,
        'total_count': total_count, 'error_count': error_count, 'error_rate': error_rate}},
        {{'year': year, 'month': month, 'day': day, 'hour': hour}}) AS r
      FROM ({HOURLY_ERROR_SUMMARY_SQL}) AS s GROUP BY DeviceId) AS t"""

GAUGE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{GAUGE_METRIC_NAMES[f]}' AS metric, CAST(DeviceId AS VARCHAR) AS device,
  CAST({'CAST(' + f + ' AS INTEGER)' if f == 'isFail' else f} AS DOUBLE) AS value
FROM ({LATEST_GAUGES_SQL}) AS g WHERE {f} IS NOT NULL"""
    for f in GAUGE_FIELDS
)

# Summary gauges round the rate half to even at two places, on the exact ratio.
EXPORT_GAUGES_SQL = f"""SELECT '{METRIC_PREFIX}' || metric AS metric, device, value FROM ({GAUGE_ROWS_SQL}) AS r
UNION ALL
SELECT '{METRIC_PREFIX}' || m.metric, CAST(s.DeviceId AS VARCHAR), m.value
FROM (SELECT *, (error_count * 10000) // total_count AS q, (error_count * 10000) % total_count AS rem
      FROM ({LATEST_SUMMARY_GAUGES_SQL}) AS x) AS s,
LATERAL (VALUES
  ('error_rate_summary',
   CAST(CASE WHEN 2 * s.rem > s.total_count OR (2 * s.rem = s.total_count AND s.q % 2 = 1)
             THEN s.q + 1 ELSE s.q END AS DOUBLE) / 100.0),
  ('error_count_summary', CAST(s.error_count AS DOUBLE)),
  ('total_count_summary', CAST(s.total_count AS DOUBLE))) AS m(metric, value)"""

GAUGE_EXPOSITION_SQL = f"""SELECT metric, device,
  metric || '{{device="' || device || '"}} ' ||
    CASE WHEN isnan(value) THEN 'NaN' WHEN value = 'Infinity'::DOUBLE THEN '+Inf'
         WHEN value = '-Infinity'::DOUBLE THEN '-Inf' ELSE CAST(value AS VARCHAR) END AS line
FROM ({EXPORT_GAUGES_SQL}) AS g"""
