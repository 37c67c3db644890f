"""Aggregations over classified readings: error counts, hourly error rates, status counts.

All of them are single hash aggregations of built-in counters, so Spark runs
a partial aggregate before the shuffle. A device that sends a third of all
readings therefore sends at most one partial row per task across the network,
whatever its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.time import hour_fields, session_zone
from millstream.operators.quality import CLASSIFIED_READINGS_SQL, CLASSIFIED_READINGS_STRICT_SQL
from millstream.rules import STATUS_ALERT, STATUSES
from millstream.schemas import HOUR_COLUMNS, SUMMARY_COLUMNS


def hour_index(ts: Column) -> Column:
    """Whole UTC hours since the epoch: a compact grouping key for event hours."""
    return F.floor(F.unix_seconds(ts) / 3600)


def with_hour_columns(df: DataFrame, index_col: str = "_hour") -> DataFrame:
    """Replace an hour index column with year (int) and two-digit month, day and hour in UTC.

    Grouping by the index and naming the hour afterwards formats each hour once
    per group instead of once per reading.
    """
    start = F.timestamp_seconds(F.col(index_col) * 3600)
    fields = hour_fields(start, "UTC", session_zone(df.sparkSession))
    return df.withColumns(fields).drop(index_col)


def summary_input(classified: DataFrame) -> DataFrame:
    """DeviceId and status of every classified reading that has a device id."""
    return classified.where(F.col("DeviceId").isNotNull()).select("DeviceId", "status")


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("status") == STATUS_ALERT).alias("error_count"),
    ]


def error_rate(error_count: Column, total_count: Column) -> Column:
    """Percentage of ALERT readings, unrounded."""
    return F.lit(100.0) * error_count / total_count


def device_error_counts(classified: DataFrame) -> DataFrame:
    """Per device over the whole input: all readings and ALERT readings; CHECK counts in the total only."""
    return summary_input(classified).groupBy("DeviceId").agg(*_counts())


def hourly_error_summary(classified: DataFrame) -> DataFrame:
    """Per device and UTC hour: readings, ALERT readings and the error rate in percent.

    Rows without a device id or an event time belong to no device-hour. The
    grouping covers every hour at once, so one job serves a single hour, a
    backfill range or the whole history.
    """
    keyed = classified.where(F.col("DeviceId").isNotNull() & F.col("timestamp").isNotNull())
    counts = keyed.groupBy("DeviceId", hour_index(F.col("timestamp")).alias("_hour")).agg(*_counts())
    return with_hour_columns(counts).withColumn(
        "error_rate", error_rate(F.col("error_count"), F.col("total_count"))
    ).select(*SUMMARY_COLUMNS)


def status_counts_by_hour(classified: DataFrame) -> DataFrame:
    """For every UTC hour holding a reading, one row per status with its count, zeros included."""
    timed = classified.where(F.col("timestamp").isNotNull())
    wide = timed.groupBy(hour_index(F.col("timestamp")).alias("_hour")).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES]
    )
    return with_hour_columns(wide).unpivot(HOUR_COLUMNS, list(STATUSES), "status", "n")


def status_partition_counts(classified: DataFrame) -> DataFrame:
    """Rows per (status, UTC hour) partition of the classified table; unparsed times form one NULL-hour partition."""
    return classified.groupBy("status", *HOUR_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def status_counts(classified: DataFrame) -> DataFrame:
    """Exactly one row per status with its count, and ok = n > 0."""
    wide = classified.agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    long = wide.unpivot([], list(STATUSES), "status", "n")
    return long.withColumn("ok", F.col("n") > 0)


def status_samples(classified: DataFrame, rows: int = 20) -> DataFrame:
    """Up to `rows` readings of each status, earliest minute first, as an operator check shows them.

    A per-status top-k: the window keeps only `rows` rows per status in each
    task before the final pick, so a status with millions of rows costs no more
    than one with twenty.
    """
    order = Window.partitionBy("status").orderBy(*[F.col(c) for c in HOUR_COLUMNS + ["minute", "time", "DeviceId"]])
    ranked = classified.withColumn("_n", F.row_number().over(order))
    return ranked.where(F.col("_n") <= rows).drop("_n")


def with_lateness(classified: DataFrame, collector_offset: str = "+09:00", grace_minutes: int = 10) -> DataFrame:
    """Classified readings with a device and a time, and `late`: whether their hour's scheduled summary missed them.

    The summary of an hour runs `grace_minutes` after the hour ends. A reading is
    late when its collector stamp, a wall clock at `collector_offset`, falls after
    that moment; a stamp that does not parse is never late.
    """
    stamp = F.col("collected_at")
    shaped = stamp.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$")
    collected = F.when(shaped, F.try_to_timestamp(F.concat(stamp, F.lit(collector_offset))))
    hour_start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600)
    deadline = hour_start + F.expr(f"INTERVAL {60 + grace_minutes} MINUTES")
    keyed = classified.where(F.col("DeviceId").isNotNull() & F.col("timestamp").isNotNull())
    return keyed.withColumn("late", F.coalesce(collected > deadline, F.lit(False)))


def late_summary_rows(classified: DataFrame, collector_offset: str = "+09:00", grace_minutes: int = 10) -> DataFrame:
    """Device-hours whose scheduled summary ran before some of their readings were collected."""
    flagged = with_lateness(classified, collector_offset, grace_minutes)
    counts = flagged.groupBy("DeviceId", hour_index(F.col("timestamp")).alias("_hour")).agg(
        F.count_if(F.col("late")).alias("late_rows"),
        F.count(F.lit(1)).alias("total_count"),
    )
    return with_hour_columns(counts.where(F.col("late_rows") > 0))


# --- reference SQL (DuckDB, over a view `raw_readings`) -------------------------------

def hourly_summary_sql(classified_sql: str, where: str = "TRUE") -> str:
    return f"""SELECT DeviceId, year, month, day, hour,
  CAST(count(*) AS BIGINT) AS total_count,
  CAST(count_if(status = 'ALERT') AS BIGINT) AS error_count,
  CAST(100.0 AS DOUBLE) * count_if(status = 'ALERT') / count(*) AS error_rate
FROM ({classified_sql}) AS c
WHERE DeviceId IS NOT NULL AND "timestamp" IS NOT NULL AND ({where})
GROUP BY DeviceId, year, month, day, hour"""


SUMMARY_INPUT_SQL = f"""SELECT DeviceId, status FROM ({CLASSIFIED_READINGS_SQL}) AS c WHERE DeviceId IS NOT NULL"""

DEVICE_ERROR_COUNTS_SQL = f"""SELECT DeviceId, CAST(count(*) AS BIGINT) AS total_count,
  CAST(count_if(status = 'ALERT') AS BIGINT) AS error_count
FROM ({CLASSIFIED_READINGS_SQL}) AS c WHERE DeviceId IS NOT NULL GROUP BY DeviceId"""

HOURLY_ERROR_SUMMARY_SQL = hourly_summary_sql(CLASSIFIED_READINGS_SQL)
HOURLY_ERROR_SUMMARY_STRICT_SQL = hourly_summary_sql(CLASSIFIED_READINGS_STRICT_SQL)

STATUS_COUNTS_BY_HOUR_SQL = f"""WITH c AS ({CLASSIFIED_READINGS_SQL}),
hours AS (SELECT DISTINCT year, month, day, hour FROM c WHERE "timestamp" IS NOT NULL),
statuses AS (SELECT * FROM (VALUES ('NORMAL'), ('ALERT'), ('CHECK')) AS s(status))
SELECT h.year, h.month, h.day, h.hour, s.status,
  CAST((SELECT count(*) FROM c WHERE c.year = h.year AND c.month = h.month AND c.day = h.day
        AND c.hour = h.hour AND c.status = s.status) AS BIGINT) AS n
FROM hours AS h CROSS JOIN statuses AS s"""

STATUS_PARTITION_COUNTS_SQL = f"""SELECT status, year, month, day, hour, CAST(count(*) AS BIGINT) AS rows
FROM ({CLASSIFIED_READINGS_SQL}) AS c GROUP BY status, year, month, day, hour"""

LATE_READINGS_SQL = f"""SELECT *, COALESCE(
      CASE WHEN regexp_full_match(collected_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
           THEN TRY_CAST(collected_at AS TIMESTAMP) - INTERVAL 9 HOUR END
        > date_trunc('hour', "timestamp") + INTERVAL 70 MINUTE, false) AS late
  FROM ({CLASSIFIED_READINGS_SQL}) AS c
  WHERE DeviceId IS NOT NULL AND "timestamp" IS NOT NULL"""

SUMMARY_RERUN_HOURS_SQL = f"""SELECT DeviceId, year, month, day, hour,
  CAST(count_if(late) AS BIGINT) AS late_rows, CAST(count(*) AS BIGINT) AS total_count
FROM ({LATE_READINGS_SQL}) AS t
GROUP BY DeviceId, year, month, day, hour
HAVING count_if(late) > 0"""

RERUN_LATE_HOURS_SQL = f"""SELECT n.DeviceId, n.year, n.month, n.day, n.hour,
  n.total_count - COALESCE(l.late_rows, 0) AS first_total_count, n.error_count - COALESCE(l.late_errors, 0) AS first_error_count,
  n.total_count, n.error_count, n.error_rate
FROM ({HOURLY_ERROR_SUMMARY_SQL}) AS n
SEMI JOIN ({SUMMARY_RERUN_HOURS_SQL}) AS h USING (year, month, day, hour)
LEFT JOIN (SELECT DeviceId, year, month, day, hour, count(*) AS late_rows, count(*) FILTER (WHERE status = 'ALERT') AS late_errors
           FROM ({LATE_READINGS_SQL}) AS t WHERE late GROUP BY ALL) AS l USING (DeviceId, year, month, day, hour)"""
