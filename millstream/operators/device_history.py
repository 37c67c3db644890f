"""What happened to each device over time: status changes, daily health, hourly measure statistics, data faults.

Comparing a reading with its neighbours in time needs order within a device,
and one device may send a third of all readings. So rows are ordered within
device-hours only; each hour is then condensed to one row, and only those rows
are ordered per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.time import parse_event_time
from millstream.operators import quality
from millstream.operators.gauges import GAUGE_FIELDS, GAUGE_METRIC_NAMES
from millstream.operators.quality import CLASSIFIED_READINGS_SQL, CLASSIFIED_READINGS_STRICT_SQL, EVENT_TIME_SQL
from millstream.operators.summary import hour_index, with_hour_columns
from millstream.rules import DEFAULT_RULES, STATUS_ALERT, STATUS_CHECK, QualityRules
from millstream.schemas import HOUR_COLUMNS, READING_COLUMNS


def _hour_before(column: str) -> Column:
    """The column in the device's hour before, among its hours with readings."""
    return F.lag(column).over(Window.partitionBy("DeviceId").orderBy("_hour"))


def _by_hour(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("DeviceId").isNotNull()).withColumn("_hour", hour_index(F.col("timestamp")))


def status_changes(classified: DataFrame) -> DataFrame:
    """Each change of a device's status between readings that follow one another.

    Readings are ordered by event time, then collector stamp, then status, so
    copies of a reading add nothing. Readings without a device or time are left out.
    """
    reading = F.struct("timestamp", "collected_at", "status")
    rows = _by_hour(classified.where(F.col("timestamp").isNotNull())).select("DeviceId", "_hour", reading.alias("now"))
    within = rows.withColumn("before", F.lag("now").over(Window.partitionBy("DeviceId", "_hour").orderBy("now")))
    hours = rows.groupBy("DeviceId", "_hour").agg(F.min("now").alias("now"), F.max("now").alias("last"))
    between = hours.withColumn("before", _hour_before("last"))
    pairs = within.select("DeviceId", "before", "now").unionByName(between.select("DeviceId", "before", "now"))
    return pairs.where(F.col("before.status") != F.col("now.status")).select(
        "DeviceId",
        F.col("before.timestamp").alias("previous_at"), F.col("now.timestamp").alias("changed_at"),
        F.col("before.status").alias("from_status"), F.col("now.status").alias("to_status"),
    )


def device_health_daily(classified: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, ALERT and CHECK counts, share of failures, longest silence in seconds.

    A silence counts on the day it ends. Readings without a time form a row
    whose day and silence are NULL.
    """
    at = F.unix_micros("timestamp")
    rows = _by_hour(classified).select("DeviceId", "_hour", "status", "isFail", at.alias("at"))
    gap = F.col("at") - F.lag("at").over(Window.partitionBy("DeviceId", "_hour").orderBy("at"))
    hours = rows.withColumn("gap", gap).groupBy("DeviceId", "_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("status") == STATUS_ALERT).alias("alerts"),
        F.count_if(F.col("status") == STATUS_CHECK).alias("checks"),
        F.count_if("isFail").alias("fails"),
        F.max("gap").alias("gap"), F.min("at").alias("first"), F.max("at").alias("last"),
    )
    before = F.col("first") - _hour_before("last")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("_hour") / 24).cast("int"))
    return hours.withColumn("gap", F.greatest("gap", before)).groupBy("DeviceId", day.alias("day")).agg(
        F.sum("readings").alias("readings"), F.sum("alerts").alias("alert_count"), F.sum("checks").alias("check_count"),
        (F.sum("fails") / F.sum("readings")).alias("fail_share"),
        F.floor(F.max("gap") / 1_000_000).alias("longest_silence_s"),
    )


def hourly_measure_stats(classified: DataFrame) -> DataFrame:
    """Count, minimum, mean and maximum of every measure per device and UTC hour; NULL and NaN are left out."""

    def stats(field: str) -> Column:
        value = (F.col(field).cast("int") if field == "isFail" else F.col(field)).cast("double")
        value = F.when(~F.isnan(value), value)
        return F.struct(
            F.lit(GAUGE_METRIC_NAMES[field]).alias("metric"), F.count(value).alias("n"),
            F.min(value).alias("min_value"), F.avg(value).alias("mean_value"), F.max(value).alias("max_value"),
        )

    timed = _by_hour(classified.where(F.col("timestamp").isNotNull()))
    hours = timed.groupBy("DeviceId", "_hour").agg(F.array(*map(stats, GAUGE_FIELDS)).alias("stats"))
    rows = with_hour_columns(hours.select("DeviceId", "_hour", F.inline("stats"))).where("n > 0")
    return rows.select("DeviceId", *HOUR_COLUMNS, "metric", "n", "min_value", "mean_value", "max_value")


def rule_change_impact(readings: DataFrame, old: QualityRules, new: QualityRules) -> DataFrame:
    """How many readings of each device have which status under the old and the new rules."""
    kept = readings.select(*READING_COLUMNS, F.struct(*READING_COLUMNS).alias("_as_read"))
    labelled = quality.classify(kept, old).select("_as_read.*", F.col("status").alias("old_status"))
    both = quality.classify(labelled, new).withColumnRenamed("status", "new_status")
    return both.groupBy("DeviceId", "old_status", "new_status").agg(F.count(F.lit(1)).alias("n"))


def _fault_counts(timed: DataFrame, rules: QualityRules) -> DataFrame:
    """Faults that a reading shows by itself."""
    measures = [*rules.sensor_ranges, *rules.motor_ranges]
    faults = {f"missing_{name}": F.col(name).isNull() for name in ["DeviceId", "isFail", *(m[0] for m in measures)]}
    faults["bad_time"] = F.col("timestamp").isNull()
    faults["bad_DeviceId"] = ~F.col("DeviceId").between(*rules.device_range)
    faults |= {f"range_{name}": ~F.col(name).between(low, high) for name, low, high in measures}
    counts = timed.groupBy("DeviceId").agg(*[F.count_if(fault).alias(name) for name, fault in faults.items()])
    return counts.unpivot("DeviceId", list(faults), "issue", "n")


def _repeats(readings: DataFrame) -> DataFrame:
    """Copies beyond the first of readings equal in every column."""
    copies = readings.groupBy(*READING_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("more"))
    return copies.groupBy("DeviceId").agg(F.sum("more").alias("n")).select("DeviceId", F.lit("duplicate").alias("issue"), "n")


def _reversals(timed: DataFrame) -> DataFrame:
    """Readings that were collected after a later reading of their device."""
    rows = _by_hour(timed.where(F.col("timestamp").isNotNull())).select(
        "DeviceId", "_hour", "collected_at", F.unix_micros("timestamp").alias("at")
    )
    later = Window.partitionBy("DeviceId", "_hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_hours = Window.partitionBy("DeviceId").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("DeviceId", "_hour").agg(F.min("collected_at").alias("least"))
    hours = hours.select("DeviceId", "_hour", F.min("least").over(later_hours).alias("in_later_hours"))
    compared = rows.withColumn("in_hour", F.min("collected_at").over(later)).join(hours, ["DeviceId", "_hour"])
    found = F.count_if(F.least("in_hour", "in_later_hours") < F.col("collected_at"))
    return compared.groupBy("DeviceId").agg(found.alias("n")).select("DeviceId", F.lit("time_reversal").alias("issue"), "n")


def data_quality_report(readings: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Per device and issue, the readings that are incomplete, out of range, repeated or out of order.

    Readings are judged as they came, before defaults. A missing device id is a
    group of its own; issues that do not occur give no row.
    """
    readings = readings.select(*READING_COLUMNS)
    timed = readings.withColumn("timestamp", parse_event_time(F.col("time"), rules))
    return _fault_counts(timed, rules).unionByName(_repeats(readings)).unionByName(_reversals(timed)).where("n > 0")


# --- reference SQL (DuckDB, over a view `raw_readings`) -------------------------------

STATUS_CHANGES_SQL = f"""SELECT DeviceId, previous_at, "timestamp" AS changed_at, from_status, status AS to_status
FROM (SELECT *, lag("timestamp") OVER w AS previous_at, lag(status) OVER w AS from_status
      FROM ({CLASSIFIED_READINGS_SQL}) AS c WHERE DeviceId IS NOT NULL AND "timestamp" IS NOT NULL
      WINDOW w AS (PARTITION BY DeviceId ORDER BY "timestamp", collected_at NULLS FIRST, status)) AS p
WHERE from_status <> status"""

DEVICE_HEALTH_DAILY_SQL = f"""SELECT DeviceId, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
  count(*) FILTER (WHERE status = 'ALERT') AS alert_count, count(*) FILTER (WHERE status = 'CHECK') AS check_count,
  count(*) FILTER (WHERE isFail) / count(*) AS fail_share,
  max(date_diff('microsecond', before, "timestamp") // 1000000) AS longest_silence_s
FROM (SELECT *, lag("timestamp") OVER (PARTITION BY DeviceId ORDER BY "timestamp" NULLS FIRST) AS before
      FROM ({CLASSIFIED_READINGS_SQL}) AS c WHERE DeviceId IS NOT NULL) AS p
GROUP BY ALL"""

HOURLY_MEASURE_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT DeviceId, year, month, day, hour, '{GAUGE_METRIC_NAMES[f]}' AS metric, count(*) AS n,
  min(v) AS min_value, avg(v) AS mean_value, max(v) AS max_value
FROM (SELECT *, CAST({f} AS DOUBLE) AS v FROM ({CLASSIFIED_READINGS_SQL}) AS c) AS m
WHERE DeviceId IS NOT NULL AND "timestamp" IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) GROUP BY ALL"""
    for f in GAUGE_FIELDS
)

# Labels depend on a reading's columns only, so equal readings can be matched by them.
_LABELS = "time, DeviceId, sensor1, sensor2, sensor3, motor1, motor2, motor3, isFail, collected_at, status"
RULE_CHANGE_IMPACT_SQL = f"""SELECT o.DeviceId, o.status AS old_status, s.status AS new_status, sum(o.n)::BIGINT AS n
FROM (SELECT {_LABELS}, count(*) AS n FROM ({CLASSIFIED_READINGS_SQL}) AS c GROUP BY ALL) AS o
JOIN (SELECT DISTINCT {_LABELS} FROM ({CLASSIFIED_READINGS_STRICT_SQL}) AS c) AS s
  ON {' AND '.join(f'o.{c} IS NOT DISTINCT FROM s.{c}' for c in READING_COLUMNS)}
GROUP BY ALL"""

_RANGES = [*DEFAULT_RULES.sensor_ranges, *DEFAULT_RULES.motor_ranges]
_FAULTS_SQL = {
    **{f"missing_{c}": f"{c} IS NULL" for c in ["DeviceId", "isFail", *(r[0] for r in _RANGES)]},
    "bad_time": "ts IS NULL",
    "bad_DeviceId": "DeviceId NOT BETWEEN 1 AND 100",
    **{f"range_{c}": f"{c} NOT BETWEEN {low} AND {high}" for c, low, high in _RANGES},
    "time_reversal": "EXISTS (SELECT 1 FROM r AS b WHERE b.DeviceId = a.DeviceId AND b.ts > a.ts AND b.collected_at < a.collected_at)",
}
DATA_QUALITY_REPORT_SQL = f"""WITH r AS (SELECT *, {EVENT_TIME_SQL} AS ts FROM raw_readings)
{' UNION ALL '.join(f"SELECT DeviceId, '{name}' AS issue, count(*) AS n FROM r AS a WHERE {fault} GROUP BY DeviceId" for name, fault in _FAULTS_SQL.items())}
UNION ALL SELECT DeviceId, 'duplicate', CAST(sum(k - 1) AS BIGINT)
FROM (SELECT {', '.join(READING_COLUMNS)}, count(*) AS k FROM raw_readings GROUP BY ALL) AS d GROUP BY DeviceId HAVING sum(k - 1) > 0"""
