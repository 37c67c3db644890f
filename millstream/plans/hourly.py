"""The scheduled hourly summary and its companions.

`hourly_summary_job` is what the scheduler runs at minute 10 of every hour:
it validates the hour key, reads that UTC hour's partitions of the classified
table, counts each device's readings and alerts, replaces that hour's partition
of the summary table (dynamic overwrite, so reruns are idempotent) and exports
one JSON record per device. A missing classified table is an empty hour; any
other read or write error fails the run so the scheduler can retry it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import quality, summary
from millstream.operators.quality import CLASSIFIED_READINGS_SQL
from millstream.operators.summary import hourly_summary_sql
from millstream.operators.hours import HourKey, parse_hour_key, previous_hour, select_hours
from millstream.rules import DEFAULT_RULES, QualityRules
from millstream.schemas import HOUR_COLUMNS, RAW_SCHEMA, SUMMARY_COLUMNS
from millstream.sinks.exports import write_hour_exports, write_summary_export
from millstream.sinks.tables import overwrite_summary_hours
from millstream.sources.tables import read_classified, read_summary, tolerant_scan


def resolve_hour(
    hour: str | HourKey | None = None, trigger: datetime | None = None, zone: str = "Asia/Seoul",
    compact_only: bool = False,
) -> HourKey:
    """An explicit key, else the hour before the trigger time (now by default) in `zone`."""
    if isinstance(hour, HourKey):
        return hour
    if hour is not None:
        return parse_hour_key(hour, compact_only)
    return previous_hour(trigger or datetime.now(timezone.utc), zone)


def classified_hours(raw: DataFrame, keys: list[HourKey], rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Classified readings of the UTC hours `keys`, as their parsed times say.

    The raw table's own partitions follow whatever wall clock a reading was
    written with, so they cannot tell which readings belong to an hour.
    """
    return select_hours(quality.classify(raw, rules), keys)


def hour_summary(raw: DataFrame, keys: list[HourKey], rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    return summary.hourly_error_summary(classified_hours(raw, keys, rules))


def stored_hours_summary(spark: SparkSession, classified_path: str, keys: list[HourKey]) -> DataFrame:
    """Error rates per device in the given hours, from their partitions of the classified table only."""
    return summary.hourly_error_summary(select_hours(read_classified(spark, classified_path), keys))


@dataclass(frozen=True)
class SummaryTargets:
    table: str
    export: str | None = None


def hourly_summary_job(
    spark: SparkSession, classified_path: str, targets: SummaryTargets, hour: str | HourKey | None = None
) -> DataFrame:
    """Summarise one hour into the summary table and the JSON export; returns the hour's rows.

    The scheduler passes a ten-digit key; anything else fails before any read.
    """
    key = resolve_hour(hour, compact_only=True)
    overwrite_summary_hours(stored_hours_summary(spark, classified_path, [key]), targets.table, [key])
    stored = select_hours(read_summary(spark, targets.table), [key]).select(*SUMMARY_COLUMNS)
    if targets.export:
        write_summary_export(stored, targets.export)
    return stored


def backfill_hours(
    spark: SparkSession, classified_path: str, table: str, hours: list[str]
) -> list[HourKey]:
    """Run many hours as one job: every listed hour is recomputed and replaces its own partition.

    Keys are validated first, repeats collapse, and hours outside the list are
    never touched.
    """
    keys = sorted({parse_hour_key(h) for h in hours})
    overwrite_summary_hours(stored_hours_summary(spark, classified_path, keys), table, keys)
    return keys


def rerun_late_hours(
    spark: SparkSession, raw_path: str, targets: SummaryTargets, before: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise again every hour that gained readings after its scheduled run, and compare.

    The rows that the summary table held for these hours are kept at `before`.
    Then the hours' partitions and export folders are replaced; other hours are
    not touched. Returns each device-hour's stored and former counts.
    """
    classified = quality.classify(tolerant_scan(spark, raw_path, RAW_SCHEMA), rules)
    late = summary.late_summary_rows(classified).select(*HOUR_COLUMNS).distinct()
    late.write.parquet(f"{before}/hours")
    late = spark.read.schema(late.schema).parquet(f"{before}/hours")
    read_summary(spark, targets.table).join(late, HOUR_COLUMNS, "left_semi").write.parquet(f"{before}/summary")
    overwrite_summary_hours(summary.hourly_error_summary(classified).join(late, HOUR_COLUMNS, "left_semi"), targets.table)
    stored = read_summary(spark, targets.table).join(late, HOUR_COLUMNS, "left_semi")
    if targets.export:
        write_hour_exports(stored, targets.export)
    former = read_summary(spark, f"{before}/summary").select(
        "DeviceId", *HOUR_COLUMNS, F.col("total_count").alias("first_total_count"), F.col("error_count").alias("first_error_count")
    )
    compared = stored.join(former, ["DeviceId", *HOUR_COLUMNS], "left").fillna(0, ["first_total_count", "first_error_count"])
    return compared.select(
        "DeviceId", *HOUR_COLUMNS, "first_total_count", "first_error_count", "total_count", "error_count", "error_rate"
    )


def summary_hour_rows(spark: SparkSession, table: str, hour: str | HourKey) -> DataFrame:
    """One stored hour read from the table root by partition filter, without its partition columns."""
    stored = select_hours(read_summary(spark, table), [resolve_hour(hour)])
    return stored.select("DeviceId", "total_count", "error_count", "error_rate")


# --- reference SQL (DuckDB, over a view `raw_readings`) for the default hour 2025-07-10 12:00 UTC ---

_IN_HOUR = "year = 2025 AND month = '07' AND day = '10' AND hour = '12'"
_OVERWRITTEN_HOURS = (
    "(year, month, day, hour) IN ((2025, '07', '10', '12'), (2025, '07', '03', '00'), "
    "(2025, '07', '14', '23'), (2025, '07', '01', '06'))"
)

SELECT_HOUR_SQL = f"""SELECT time, DeviceId, collected_at, status, year, month, day, hour
FROM ({CLASSIFIED_READINGS_SQL}) AS c WHERE {_IN_HOUR}"""

STATUS_HOUR_CHECK_SQL = f"""SELECT s.status, CAST(count(c.status) AS BIGINT) AS n, count(c.status) > 0 AS ok
FROM (VALUES ('NORMAL'), ('ALERT'), ('CHECK')) AS s(status)
LEFT JOIN (SELECT status FROM ({CLASSIFIED_READINGS_SQL}) AS x WHERE {_IN_HOUR}) AS c ON c.status = s.status
GROUP BY s.status"""

HOURLY_SUMMARY_JOB_SQL = hourly_summary_sql(CLASSIFIED_READINGS_SQL, _IN_HOUR)

SUMMARY_HOUR_SCAN_SQL = f"""SELECT DeviceId, total_count, error_count, error_rate FROM ({HOURLY_SUMMARY_JOB_SQL}) AS s"""

SUMMARY_OVERWRITE_SQL = hourly_summary_sql(CLASSIFIED_READINGS_SQL, _OVERWRITTEN_HOURS)

# Half-to-even rounding at two places, done on the exact ratio so ties are real ties.
SUMMARY_JSON_EXPORT_SQL = f"""SELECT CAST(DeviceId AS VARCHAR) AS device, total_count, error_count,
  CAST(CASE WHEN 2 * r > total_count OR (2 * r = total_count AND q % 2 = 1) THEN q + 1 ELSE q END AS DOUBLE)
    / 100.0 AS error_rate
FROM (SELECT *, (error_count * 10000) // total_count AS q, (error_count * 10000) % total_count AS r
      FROM ({HOURLY_SUMMARY_JOB_SQL}) AS s) AS t"""
