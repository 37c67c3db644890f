"""Sensor and alert topic messages: decoding, the ingest gate, landing and encoding.

The ingest gate is an ordered chain of column checks. The first failing check
names the message's reject reason; a message that passes every check is
landed. No message can stop the job: bad bytes, bad JSON and bad values all
become a reason on a quarantined row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions import json as J
from millstream.functions.time import is_iso_datetime, written_minute_fields, written_second
from millstream.operators.quality import classified_readings_sql
from millstream.operators.summary import hourly_summary_sql
from millstream.schemas import ALERT_FIELDS, MINUTE_COLUMNS, MOTORS, READING_COLUMNS, SENSORS

INTEGER_FIELDS = ["DeviceId"] + MOTORS
DOUBLE_FIELDS = SENSORS


GATED_FIELDS = ["time", "DeviceId"] + SENSORS + MOTORS + ["isFail", "collected_at"]


def stored(rows: DataFrame, keep: list[str] | None = None, **columns: Column) -> DataFrame:
    """All columns, or those in `keep`, and new ones that are computed once a row, whatever later steps filter on or derive from them.

    They come out of a one-row generator. Spark would otherwise copy their
    expressions into every filter that uses them.
    """
    return rows.select(*(keep or ["*"]), F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def decode_messages(messages: DataFrame, fields: list[str] = GATED_FIELDS) -> DataFrame:
    """Adds `_obj`, the named fields of the value's JSON object as a struct of variants.

    It is NULL unless the value is UTF-8 text of exactly one object. Each value is parsed once.
    """
    text = messages.withColumn("_text", J.utf8_text(F.col("value")))
    read = stored(text, _read=J.read_fields(F.col("_text"), fields))
    return read.withColumn("_obj", J.whole_fields(F.col("_text"), F.col("_read"))).drop("_text", "_read")


def decode_maps(messages: DataFrame) -> DataFrame:
    """Adds `_obj`, the value's JSON object with all its fields as map<string, variant>."""
    text = messages.withColumn("_text", J.utf8_text(F.col("value")))
    return stored(text, _obj=J.decode_object(F.col("_text"))).drop("_text")


def with_object_summary(decoded: DataFrame) -> DataFrame:
    """is_object and the object's top-level keys in order of appearance."""
    is_object = F.col("_obj").isNotNull()
    return decoded.withColumns({
        "is_object": is_object,
        "keys": F.when(is_object, J.object_keys(F.col("_obj"))),
    })


def has_required_fields(obj: Column) -> Column:
    return obj["time"].isNotNull() & obj["DeviceId"].isNotNull()


def time_text(obj: Column) -> Column:
    return J.as_string(obj["time"])


def _staged_fields(decoded: DataFrame) -> DataFrame:
    """Each gated field's variant (`_v_<f>`) and JSON type (`_t_<f>`) as columns of their own.

    Computing them once, in their own projection, keeps every later
    expression small enough for whole-stage code generation.
    """
    obj = F.col("_obj")
    values = decoded.withColumns({f"_v_{f}": obj[f] for f in GATED_FIELDS})
    return values.withColumns({f"_t_{f}": J.json_type(F.col(f"_v_{f}")) for f in GATED_FIELDS})


def _typed(staged: DataFrame) -> DataFrame:
    """Coerced device id, sensors and motors, the time string, the failure flag and the collector stamp."""
    def v(f):
        return F.col(f"_v_{f}")

    def t(f):
        return F.col(f"_t_{f}")

    cols = {f"_c_{n}": J.coerce_long(v(n), t(n)) for n in INTEGER_FIELDS}
    cols.update({f"_c_{n}": J.coerce_double(v(n), t(n)) for n in DOUBLE_FIELDS})
    cols["_c_time"] = J.as_string(v("time"), t("time"))
    cols["_c_isFail"] = J.as_boolean(v("isFail"), t("isFail"))
    cols["_c_collected_at"] = J.as_string(v("collected_at"), t("collected_at"))
    return staged.withColumns(cols)


def _reason(optional: Sequence[str] = ()) -> Column:
    """The first failing check of a message with coerced fields, or NULL.

    An `optional` number may be missing or JSON null, but not of another kind.
    """
    obj = F.col("_obj")
    chain = F.when(obj.isNull(), F.lit("malformed_json")).when(
        ~has_required_fields(obj), F.lit("missing_field")
    ).when(~is_iso_datetime(F.col("_c_time")), F.lit("bad_time"))
    for name in ["DeviceId"] + SENSORS + MOTORS:
        bad = F.col(f"_c_{name}").isNull()
        if name in optional:
            bad = bad & F.coalesce(F.col(f"_t_{name}") != "VOID", F.lit(False))
        chain = chain.when(bad, F.lit(f"bad_{name}"))
    fail_type = F.col("_t_isFail")
    bad_fail = F.col("_v_isFail").isNotNull() & (fail_type != "VOID") & (fail_type != "BOOLEAN")
    return chain.when(bad_fail, F.lit("bad_isFail"))


def coerced(decoded: DataFrame) -> DataFrame:
    """Decoded messages with `_c_<field>` columns holding the coerced values."""
    return _typed(_staged_fields(decoded))


def gate(messages: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Messages with their reject_reason (NULL means accepted) and coerced `_c_` fields, each worked out once.

    Numbers named in `optional` may be missing.
    """
    values = [F.col(f"_c_{name}") for name in READING_COLUMNS]
    return stored(coerced(decode_messages(messages)), messages.columns, reject_reason=_reason(optional), values=F.struct(*values)).select(
        *messages.columns, "reject_reason", "values.*"
    )


def landed_rows(gated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted messages as raw readings with the columns in `keep`, partitioned by the wall-clock minute written in their time."""
    accepted = gated.where(F.col("reject_reason").isNull())
    typed = accepted.select(
        "kafka_partition", "kafka_offset", *keep, *[F.col(f"_c_{n}").alias(n) for n in READING_COLUMNS]
    )
    parts = written_minute_fields(F.col("time"))
    return typed.withColumns(parts).select(
        "kafka_partition", "kafka_offset", *keep, *READING_COLUMNS, *MINUTE_COLUMNS
    )


def quarantined_rows(gated: DataFrame) -> DataFrame:
    """Rejected messages with their raw bytes, decoded key and reason, for inspection and replay."""
    return gated.where(F.col("reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        F.col("key").cast("string").alias("key"), "value", "reject_reason",
    )


def reject_report(gated: DataFrame) -> DataFrame:
    """Messages per outcome: 'accepted' or a reject reason."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return gated.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


def second_buckets(gated: DataFrame) -> DataFrame:
    """Accepted messages per event second written in their time string, as files are batched on landing."""
    accepted = gated.where(F.col("reject_reason").isNull())
    second = written_second(F.col("_c_time"))
    return accepted.groupBy(second.alias("second")).agg(F.count(F.lit(1)).alias("n"))


def raw_partition_counts(landed: DataFrame) -> DataFrame:
    return landed.groupBy(*MINUTE_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def encode_reading(readings: DataFrame) -> DataFrame:
    """Keyed message per reading: key is the device id as text, value the ten fields as JSON with nulls kept."""
    value = F.to_json(F.struct(*READING_COLUMNS), {"ignoreNullFields": "false"})
    return readings.select(F.col("DeviceId").cast("string").alias("key"), value.alias("value"))


def encode_alert(classified_alerts: DataFrame, event_time: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed JSON of an ALERT reading; NULL fields are left out, event_time is the processing time."""
    stamp = event_time if event_time is not None else F.current_timestamp()
    value = F.to_json(
        F.struct(*[F.col(c) for c in ALERT_FIELDS], stamp.alias("event_time")),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"},
    )
    return classified_alerts.select(F.col("DeviceId").cast("string").alias("key"), value.alias("value"), *keep)


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Typed alert rows; an absent field or one of another JSON type is NULL."""
    decoded = decode_messages(messages, [*ALERT_FIELDS, "event_time"]).where(F.col("_obj").isNotNull())
    obj = F.col("_obj")

    def integer(name):
        return F.when(J.json_type(obj[name]) == "BIGINT", F.try_variant_get(obj[name], "$", "bigint")).alias(name)

    def number(name):
        return F.when(J.is_json_number(obj[name]), F.try_variant_get(obj[name], "$", "double")).alias(name)

    event_text = J.as_string(obj["event_time"])
    return decoded.select(
        "kafka_partition", "kafka_offset",
        integer("DeviceId"), *[number(s) for s in SENSORS], *[integer(m) for m in MOTORS],
        J.as_boolean(obj["isFail"]).alias("isFail"),
        J.as_string(obj["time"]).alias("time"),
        F.try_to_timestamp(event_text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")).alias("event_time"),
    )


# --- reference SQL (DuckDB, over views `sensor_messages` and `alert_messages`) ----------
# Values are JSON objects when DuckDB's parser accepts them after bare NaN and Infinity
# tokens are masked, the same masking the key listing uses.

_MASKED = """regexp_replace(try(decode(value)), '([:\\[,]\\s*)(-?Infinity|NaN)(\\s*[,}\\]])', '\\1 0\\3', 'g')"""
_IS_OBJECT = f"""COALESCE(CASE WHEN json_valid({_MASKED}) THEN json_type({_MASKED}) = 'OBJECT' END, false)"""

SENSOR_TOPIC_SOURCE_SQL = """SELECT kafka_partition, kafka_offset, kafka_ts, decode(key) AS key, value FROM sensor_messages"""

REQUIRE_FIELDS_SQL = f"""SELECT kafka_partition, kafka_offset FROM sensor_messages
WHERE {_IS_OBJECT} AND json_exists({_MASKED}, '$.time') AND json_exists({_MASKED}, '$.DeviceId')"""



def _iso_ok(t: str) -> str:
    return (
        f"COALESCE(regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d"
        f"(\\.\\d{{1,6}})?(Z|[+-]([01]\\d|2[0-3]):?[0-5]\\d)?') AND substr({t}, 1, 4) <> '0000' "
        f"AND try_strptime(substr({t}, 1, 10), '%Y-%m-%d') IS NOT NULL, false)"
    )


ISO_TIME_FILTER_SQL = f"""SELECT kafka_partition, kafka_offset, t AS time FROM (
  SELECT kafka_partition, kafka_offset,
    CASE WHEN {_IS_OBJECT} AND json_type({_MASKED}, '$.time') = 'VARCHAR'
         THEN json_extract_string({_MASKED}, '$.time') END AS t
  FROM sensor_messages) AS m
WHERE {_iso_ok('t')}"""

DECODE_ALERT_MESSAGES_SQL = f"""SELECT kafka_partition, kafka_offset,
  CASE WHEN json_type(v, '$.DeviceId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.DeviceId') AS BIGINT) END AS DeviceId,
  CASE WHEN json_type(v, '$.sensor1') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.sensor1') AS DOUBLE) END AS sensor1,
  CASE WHEN json_type(v, '$.sensor2') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.sensor2') AS DOUBLE) END AS sensor2,
  CASE WHEN json_type(v, '$.sensor3') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.sensor3') AS DOUBLE) END AS sensor3,
  CASE WHEN json_type(v, '$.motor1') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.motor1') AS BIGINT) END AS motor1,
  CASE WHEN json_type(v, '$.motor2') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.motor2') AS BIGINT) END AS motor2,
  CASE WHEN json_type(v, '$.motor3') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(v, '$.motor3') AS BIGINT) END AS motor3,
  CASE WHEN json_type(v, '$.isFail') = 'BOOLEAN' THEN CAST(json_extract(v, '$.isFail') AS BOOLEAN) END AS isFail,
  CASE WHEN json_type(v, '$.time') = 'VARCHAR' THEN json_extract_string(v, '$.time') END AS time,
  CASE WHEN json_type(v, '$.event_time') = 'VARCHAR'
       THEN try_strptime(json_extract_string(v, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time
FROM (SELECT kafka_partition, kafka_offset, CASE WHEN {_IS_OBJECT} THEN {_MASKED} END AS v
      FROM alert_messages) AS a
WHERE v IS NOT NULL"""


def _strip(s: str) -> str:
    """ASCII white space removed from both ends (RE2 reads the escapes)."""
    return f"regexp_replace({s}, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')"


def _long_sql(f: str) -> str:
    """Integer coercion of field `f` of JSON text `v`, as the gate defines it."""
    t, s = f"json_type(v, '$.{f}')", f"json_extract_string(v, '$.{f}')"
    d = f"TRY_CAST({s} AS DOUBLE)"
    return f"""CASE {t}
    WHEN 'BIGINT' THEN TRY_CAST({s} AS BIGINT)
    WHEN 'UBIGINT' THEN TRY_CAST({s} AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN isfinite({d}) AND abs(trunc({d})) < 9.2e18 THEN CAST(trunc({d}) AS BIGINT) END
    WHEN 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '[ \\t\\n\\r\\f]*[+-]?[0-9]+[ \\t\\n\\r\\f]*')
                             THEN TRY_CAST({_strip(s)} AS BIGINT) END
  END"""


def _double_sql(f: str) -> str:
    """Double coercion of field `f` of JSON text `v`, as the gate defines it."""
    t, s = f"json_type(v, '$.{f}')", f"json_extract_string(v, '$.{f}')"
    return f"""CASE
    WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({s} AS DOUBLE)
    WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1.0 ELSE 0.0 END
    WHEN {t} = 'VARCHAR' AND regexp_full_match(lower({s}),
         '[ \\t\\n\\r\\f]*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)[ \\t\\n\\r\\f]*')
      THEN TRY_CAST({_strip(s)} AS DOUBLE)
  END"""


_LONG_FIELDS = ["DeviceId", "motor1", "motor2", "motor3"]
_DOUBLE_FIELDS = ["sensor1", "sensor2", "sensor3"]

GATED_MESSAGES_SQL = f"""SELECT kafka_partition, kafka_offset, kafka_ts, key, value,
  CASE WHEN NOT is_object THEN 'malformed_json'
       WHEN NOT (json_exists(v, '$.time') AND json_exists(v, '$.DeviceId')) THEN 'missing_field'
       WHEN NOT {_iso_ok('time')} THEN 'bad_time'
       WHEN DeviceId IS NULL THEN 'bad_DeviceId'
       WHEN sensor1 IS NULL THEN 'bad_sensor1'
       WHEN sensor2 IS NULL THEN 'bad_sensor2'
       WHEN sensor3 IS NULL THEN 'bad_sensor3'
       WHEN motor1 IS NULL THEN 'bad_motor1'
       WHEN motor2 IS NULL THEN 'bad_motor2'
       WHEN motor3 IS NULL THEN 'bad_motor3'
       WHEN json_exists(v, '$.isFail') AND json_type(v, '$.isFail') NOT IN ('NULL', 'BOOLEAN') THEN 'bad_isFail'
  END AS reject_reason,
  time, DeviceId, sensor1, sensor2, sensor3, motor1, motor2, motor3, isFail, collected_at
FROM (
  SELECT *,
    {', '.join(f'{_long_sql(f)} AS {f}' for f in _LONG_FIELDS)},
    {', '.join(f'{_double_sql(f)} AS {f}' for f in _DOUBLE_FIELDS)},
    CASE WHEN json_type(v, '$.time') = 'VARCHAR' THEN json_extract_string(v, '$.time') END AS time,
    CASE WHEN json_type(v, '$.isFail') = 'BOOLEAN' THEN json_extract_string(v, '$.isFail') = 'true' END AS isFail,
    CASE WHEN json_type(v, '$.collected_at') = 'VARCHAR' THEN json_extract_string(v, '$.collected_at') END
      AS collected_at
  FROM (SELECT *, v IS NOT NULL AS is_object FROM (
          SELECT *, CASE WHEN COALESCE(json_valid(try(decode(value))), false)
                           AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS v
          FROM sensor_messages) AS d) AS o) AS g"""

INGEST_GATE_DECISIONS_SQL = f"SELECT kafka_partition, kafka_offset, reject_reason FROM ({GATED_MESSAGES_SQL}) AS g"

INGEST_REJECT_REPORT_SQL = f"""SELECT COALESCE(reject_reason, 'accepted') AS outcome, CAST(count(*) AS BIGINT) AS messages
FROM ({GATED_MESSAGES_SQL}) AS g GROUP BY 1"""

QUARANTINE_TABLE_SQL = f"""SELECT kafka_partition, kafka_offset, kafka_ts, decode(key) AS key, value, reject_reason
FROM ({GATED_MESSAGES_SQL}) AS g WHERE reject_reason IS NOT NULL"""

COERCE_TYPES_SQL = f"""SELECT kafka_partition, kafka_offset, DeviceId, sensor1, sensor2, sensor3, motor1, motor2, motor3
FROM ({GATED_MESSAGES_SQL}) AS g WHERE reject_reason IS DISTINCT FROM 'malformed_json'"""

LANDED_READINGS_SQL = f"""SELECT kafka_partition, kafka_offset, time, DeviceId, sensor1, sensor2, sensor3,
  motor1, motor2, motor3, isFail, collected_at,
  CAST(substr(time, 1, 4) AS INTEGER) AS year, substr(time, 6, 2) AS month, substr(time, 9, 2) AS day,
  substr(time, 12, 2) AS hour, substr(time, 15, 2) AS minute
FROM ({GATED_MESSAGES_SQL}) AS g WHERE reject_reason IS NULL"""

SECOND_BUCKETS_SQL = f"""SELECT substr(time, 1, 4) || substr(time, 6, 2) || substr(time, 9, 2) || substr(time, 12, 2)
    || substr(time, 15, 2) || substr(time, 18, 2) AS second, CAST(count(*) AS BIGINT) AS n
FROM ({LANDED_READINGS_SQL}) AS l GROUP BY 1"""

RAW_PARTITION_COUNTS_SQL = f"""SELECT year, month, day, hour, minute, CAST(count(*) AS BIGINT) AS rows
FROM ({LANDED_READINGS_SQL}) AS l GROUP BY year, month, day, hour, minute"""

END_TO_END_HOURLY_SUMMARY_SQL = hourly_summary_sql(classified_readings_sql(source=f"({LANDED_READINGS_SQL}) AS landed"))

DECODE_SENSOR_MESSAGES_SQL = """SELECT kafka_partition, kafka_offset, v IS NOT NULL AS is_object,
  CASE WHEN v IS NOT NULL THEN json_keys(v) END AS keys
FROM (SELECT kafka_partition, kafka_offset,
        CASE WHEN COALESCE(json_valid(try(decode(value))), false) AND json_type(try(decode(value))) = 'OBJECT'
             THEN try(decode(value)) END AS v
      FROM sensor_messages) AS d"""

ENCODE_READING_SQL = """SELECT CAST(DeviceId AS VARCHAR) AS key,
  to_json({'time': time, 'DeviceId': DeviceId, 'sensor1': sensor1, 'sensor2': sensor2, 'sensor3': sensor3,
           'motor1': motor1, 'motor2': motor2, 'motor3': motor3, 'isFail': isFail,
           'collected_at': collected_at}) AS value
FROM raw_readings"""

# A merge patch onto an empty object drops null members, as the alert encoder leaves NULL fields out.
# event_time is the processing time of the run; values compare by decoded fields without it.
PUBLISH_ALERT_STREAM_SQL = f"""SELECT CAST(DeviceId AS VARCHAR) AS key,
  json_merge_patch('{{}}', to_json({{'DeviceId': DeviceId, 'sensor1': sensor1, 'sensor2': sensor2,
    'sensor3': sensor3, 'motor1': motor1, 'motor2': motor2, 'motor3': motor3, 'isFail': isFail, 'time': time,
    'event_time': '1970-01-01T00:00:00.000Z'}})) AS value
FROM ({classified_readings_sql()}) AS c WHERE status = 'ALERT'"""
