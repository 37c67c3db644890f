"""Reading quality: defaults, event time, derived metrics, validity flags, status.

Each step is a DataFrame -> DataFrame function over reading columns, usable on
a batch table or a streaming DataFrame. The composition `classify` produces
the classified reading: the ten reading columns with defaults applied, the
parsed timestamp, sensor_avg, motor_total, processed_at, the UTC partition
values, nine validity flags and status.

Status follows three-valued logic on purpose. With the lenient policy a NULL
device id or sensor gives a NULL flag, and `when` falls through a NULL
condition, so such a reading can still be NORMAL; a false flag elsewhere still
wins. Rewriting the rule as "NORMAL when every flag is true" would change the
answer for those rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions.time import hour_fields, parse_event_time, session_zone
from millstream.rules import (
    DEFAULT_RULES,
    STATUS_ALERT,
    STATUS_CHECK,
    STATUS_NORMAL,
    QualityRules,
)

FLAG_COLUMNS = [
    "valid_device", "valid_time", "valid_isFail",
    "valid_s1", "valid_s2", "valid_s3", "valid_m1", "valid_m2", "valid_m3",
]


def fill_defaults(readings: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """NULL motors become the motor default and NULL isFail the fail default; sensors stay NULL."""
    return readings.fillna(rules.defaults)


def with_event_time(readings: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Adds `timestamp`, the strictly parsed event time, NULL when `time` does not parse."""
    return readings.withColumn("timestamp", parse_event_time(F.col("time"), rules))


def sensor_avg(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Mean of the sensors, added left to right; NULL if any is NULL, NaN if any is NaN."""
    total = reduce(lambda a, b: a + b, [F.col(name) for name, _, _ in rules.sensor_ranges])
    return total / float(len(rules.sensor_ranges))


def motor_total(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Sum of the motors; an overflowing sum is NULL instead of an error."""
    return reduce(F.try_add, [F.col(name) for name, _, _ in rules.motor_ranges])


def derive_metrics(readings: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Adds sensor_avg and motor_total; expects motors after fill_defaults."""
    return readings.withColumns({"sensor_avg": sensor_avg(rules), "motor_total": motor_total(rules)})


def with_time_partitions(
    readings: DataFrame, zone: str | None = None, rules: QualityRules = DEFAULT_RULES,
    ts_col: str = "timestamp",
) -> DataFrame:
    """year (int) and two-digit month, day, hour, minute of the event time in `zone`.

    A NULL timestamp gives real NULLs, never the text 'null'.
    """
    spark = readings.sparkSession
    fields = hour_fields(F.col(ts_col), zone or rules.zone, session_zone(spark), with_minute=True)
    return readings.withColumns(fields)


def key_flags(rules: QualityRules = DEFAULT_RULES) -> dict[str, Column]:
    low, high = rules.device_range
    return {
        "valid_device": F.col("DeviceId").between(low, high),
        "valid_time": F.col("timestamp").isNotNull(),
        "valid_isFail": F.col("isFail").isin(True, False),
    }


def range_flags(rules: QualityRules = DEFAULT_RULES) -> dict[str, Column]:
    """One inclusive range flag per measure; NaN is out of range and NULL stays NULL."""
    flags = {}
    for i, (name, low, high) in enumerate(rules.sensor_ranges, start=1):
        flags[f"valid_s{i}"] = F.col(name).between(low, high)
    for i, (name, low, high) in enumerate(rules.motor_ranges, start=1):
        flags[f"valid_m{i}"] = F.col(name).between(low, high)
    return flags


def with_validity(readings: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    return readings.withColumns({**key_flags(rules), **range_flags(rules)})


def _all(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, flags)


def status_expr(rules: QualityRules = DEFAULT_RULES) -> Column:
    """First match wins: a false key flag gives CHECK, then isFail or a false range flag gives ALERT."""
    key_ok = _all([F.col(c) for c in ("valid_device", "valid_time", "valid_isFail")])
    range_ok = _all([F.col(c) for c in FLAG_COLUMNS[3:]])
    chain = F.when(~key_ok, STATUS_CHECK)
    if rules.null_policy == "strict":
        missing = [F.col("DeviceId").isNull()] + [F.col(n).isNull() for n, _, _ in rules.sensor_ranges]
        chain = chain.when(reduce(lambda a, b: a | b, missing), STATUS_CHECK)
    return (
        chain.when(F.col("isFail"), STATUS_ALERT)
        .when(~range_ok, STATUS_ALERT)
        .otherwise(STATUS_NORMAL)
    )


def classify(
    readings: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    processed_at: Column | None = None,
    keep_flags: bool = False,
) -> DataFrame:
    """Full classification of reading rows: defaults, event time, metrics, partitions, flags, status.

    Extra input columns pass through untouched. `processed_at` defaults to the
    time of the query (one value per query or micro-batch).
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    spark = readings.sparkSession
    filled = fill_defaults(readings, rules)
    ts = parse_event_time(F.col("time"), rules)
    staged = filled.withColumn("timestamp", ts)
    parts = hour_fields(F.col("timestamp"), rules.zone, session_zone(spark), with_minute=True)
    staged = staged.withColumns({
        "sensor_avg": sensor_avg(rules),
        "motor_total": motor_total(rules),
        "processed_at": stamp,
        **parts,
        **key_flags(rules),
        **range_flags(rules),
    })
    out = staged.withColumn("status", status_expr(rules))
    if not keep_flags:
        out = out.drop(*FLAG_COLUMNS)
    return out


# --- reference SQL (DuckDB, over a view `raw_readings`) -------------------------------
# These statements say what the transforms above compute, independently of Spark,
# so tests can compare the two. Offsets beyond 18 hours or 59 minutes are invalid
# zone offsets and leave the time unparsed.

EVENT_TIME_SQL = r"""CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}(\d{2})?)')
      AND (substr(time, 20, 1) = 'Z' OR (CAST(substr(time, 21, 2) AS INTEGER) <= 18
           AND COALESCE(TRY_CAST(NULLIF(substr(time, 23, 2), '') AS INTEGER), 0) <= 59))
 THEN try_strptime(substr(time, 1, 19), '%Y-%m-%dT%H:%M:%S')
      - CASE WHEN substr(time, 20, 1) = 'Z' THEN INTERVAL 0 MINUTE
             ELSE to_minutes(CAST((CASE WHEN substr(time, 20, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(time, 21, 2) AS INTEGER) * 60
                     + COALESCE(TRY_CAST(NULLIF(substr(time, 23, 2), '') AS INTEGER), 0)) AS BIGINT)) END
END"""


def classified_readings_sql(strict: bool = False, source: str = "raw_readings") -> str:
    strict_rule = (
        "WHEN DeviceId IS NULL OR sensor1 IS NULL OR sensor2 IS NULL OR sensor3 IS NULL THEN 'CHECK'"
        if strict else ""
    )
    return f"""SELECT time, DeviceId, sensor1, sensor2, sensor3, motor1, motor2, motor3, isFail, collected_at,
  ts AS "timestamp",
  (sensor1 + sensor2 + sensor3) / CAST(3.0 AS DOUBLE) AS sensor_avg,
  motor1 + motor2 + motor3 AS motor_total,
  CAST(year(ts) AS INTEGER) AS year,
  lpad(CAST(month(ts) AS VARCHAR), 2, '0') AS month,
  lpad(CAST(day(ts) AS VARCHAR), 2, '0') AS day,
  lpad(CAST(hour(ts) AS VARCHAR), 2, '0') AS hour,
  lpad(CAST(minute(ts) AS VARCHAR), 2, '0') AS minute,
  DeviceId BETWEEN 1 AND 100 AS valid_device,
  ts IS NOT NULL AS valid_time,
  isFail IN (true, false) AS valid_isFail,
  sensor1 BETWEEN 0 AND 100 AS valid_s1,
  sensor2 BETWEEN 0 AND 100 AS valid_s2,
  sensor3 BETWEEN 0 AND 150 AS valid_s3,
  motor1 BETWEEN 0 AND 2000 AS valid_m1,
  motor2 BETWEEN 0 AND 1500 AS valid_m2,
  motor3 BETWEEN 0 AND 1800 AS valid_m3,
  CASE WHEN NOT (DeviceId BETWEEN 1 AND 100 AND ts IS NOT NULL AND isFail IN (true, false)) THEN 'CHECK'
       {strict_rule}
       WHEN isFail THEN 'ALERT'
       WHEN NOT (sensor1 BETWEEN 0 AND 100 AND sensor2 BETWEEN 0 AND 100 AND sensor3 BETWEEN 0 AND 150
                 AND motor1 BETWEEN 0 AND 2000 AND motor2 BETWEEN 0 AND 1500 AND motor3 BETWEEN 0 AND 1800)
         THEN 'ALERT'
       ELSE 'NORMAL' END AS status
FROM (
  SELECT time, DeviceId, sensor1, sensor2, sensor3,
    COALESCE(motor1, 0) AS motor1, COALESCE(motor2, 0) AS motor2, COALESCE(motor3, 0) AS motor3,
    COALESCE(isFail, false) AS isFail, collected_at,
    {EVENT_TIME_SQL} AS ts
  FROM {source}) AS filled"""


CLASSIFIED_READINGS_SQL = classified_readings_sql(strict=False)
CLASSIFIED_READINGS_STRICT_SQL = classified_readings_sql(strict=True)

FILL_DEFAULTS_SQL = """SELECT time, DeviceId, sensor1, sensor2, sensor3,
  COALESCE(motor1, 0) AS motor1, COALESCE(motor2, 0) AS motor2, COALESCE(motor3, 0) AS motor3,
  COALESCE(isFail, false) AS isFail, collected_at
FROM raw_readings"""

PARSE_EVENT_TIME_SQL = f"""SELECT time, "timestamp" FROM ({CLASSIFIED_READINGS_SQL}) AS c"""

DERIVE_METRICS_SQL = f"""SELECT time, DeviceId, collected_at, sensor_avg, motor_total FROM ({CLASSIFIED_READINGS_SQL}) AS c"""

TIME_PARTITIONS_SQL = f"""SELECT time, year, month, day, hour, minute FROM ({CLASSIFIED_READINGS_SQL}) AS c"""

KEY_VALIDITY_SQL = f"""SELECT time, DeviceId, collected_at, valid_device, valid_time, valid_isFail
FROM ({CLASSIFIED_READINGS_SQL}) AS c"""

RANGE_VALIDITY_SQL = f"""SELECT time, DeviceId, collected_at, valid_s1, valid_s2, valid_s3, valid_m1, valid_m2, valid_m3
FROM ({CLASSIFIED_READINGS_SQL}) AS c"""

CLASSIFY_STATUS_SQL = f"""SELECT time, DeviceId, collected_at, status FROM ({CLASSIFIED_READINGS_SQL}) AS c"""

CLASSIFY_STATUS_STRICT_SQL = f"""SELECT time, DeviceId, collected_at, status FROM ({CLASSIFIED_READINGS_STRICT_SQL}) AS c"""

ALERT_READINGS_SQL = f"""SELECT time, DeviceId, collected_at, status FROM ({CLASSIFIED_READINGS_SQL}) AS c
WHERE status = 'ALERT'"""

RAW_READINGS_SQL = """SELECT time, DeviceId, sensor1, sensor2, sensor3, motor1, motor2, motor3, isFail, collected_at
FROM raw_readings"""
