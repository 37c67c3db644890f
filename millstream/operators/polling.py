"""Device polling rounds: first good response per device, failures, and keyed readings.

A round asks every device once and retries a failed device up to three
times. An attempt is good when the API answered 200 with a JSON object; an
HTML error page with status 200 is not good. All per-(round, device) logic is
one grouped aggregation over at most three attempts per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.functions import json as J
from millstream.functions.time import session_zone, wall_clock

PAIR = ["round_id", "device_id"]


def with_success(responses: DataFrame) -> DataFrame:
    """Adds _obj (the body's JSON object) and success (status 200 and a JSON object body)."""
    obj = J.decode_object(F.col("body"))
    return responses.withColumn("_obj", obj).withColumn(
        "success", F.coalesce((F.col("status_code") == 200) & obj.isNotNull(), F.lit(False))
    )


def first_success(responses: DataFrame) -> DataFrame:
    """Per (round, device) with a good attempt: the first good attempt, its request time and body."""
    good = with_success(responses).where(F.col("success"))
    picked = good.groupBy(*PAIR).agg(
        F.min_by(F.struct("attempt", "requested_at", "body"), F.col("attempt")).alias("_a")
    )
    return picked.select(*PAIR, "_a.attempt", "_a.requested_at", "_a.body")


def poll_failures(responses: DataFrame) -> DataFrame:
    """Per (round, device) without a good attempt: attempts made and how the last one failed."""
    flagged = with_success(responses)
    last = F.struct(
        F.col("status_code").alias("last_status"),
        F.coalesce(F.col("body").startswith("<"), F.lit(False)).alias("last_body_is_html"),
    )
    per_pair = flagged.groupBy(*PAIR).agg(
        F.max(F.col("success").cast("int")).alias("_ok"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(last, F.col("attempt")).alias("_last"),
    )
    return per_pair.where(F.col("_ok") == 0).select(*PAIR, "attempts", "_last.last_status", "_last.last_body_is_html")


def collector_clock(session_tz: str, zone: str = "Asia/Seoul") -> Column:
    """The collector's local wall clock as ISO text without zone, to the microsecond."""
    return F.date_format(wall_clock(F.current_timestamp(), zone, session_tz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def with_collected_at(body: Column, stamp: Column) -> Column:
    """The JSON object text `body` with a collected_at field appended as the last field."""
    trimmed = F.regexp_replace(body, r"\s+$", "")
    inner = F.regexp_replace(trimmed, r"\}$", "")
    empty = inner.rlike(r"^\s*\{\s*$")
    field = F.concat(F.lit('"collected_at": "'), stamp, F.lit('"'))
    return F.concat(inner, F.when(empty, F.lit("")).otherwise(F.lit(", ")), field, F.lit("}"))


def readings_to_publish(responses: DataFrame, clock: Column | None = None) -> DataFrame:
    """Per good (round, device): key is the body's DeviceId as text, value the body plus collected_at."""
    stamp = clock if clock is not None else collector_clock(session_zone(responses.sparkSession))
    good = with_success(responses).where(F.col("success"))
    picked = good.groupBy(*PAIR).agg(
        F.min_by(F.struct("attempt", "body"), F.col("attempt")).alias("_a")
    ).select(*PAIR, "_a.attempt", "_a.body")
    obj = J.decode_object(F.col("body"))
    keyed = picked.withColumn("_obj", obj).where(J.has_field(F.col("_obj"), "DeviceId"))
    return keyed.select(
        *PAIR, "attempt",
        J.json_text_of_key(J.field(F.col("_obj"), "DeviceId")).alias("key"),
        with_collected_at(F.col("body"), stamp).alias("value"),
    )


# --- reference SQL (DuckDB, over a view `poll_responses`) ------------------------------

_GOOD = (
    "COALESCE(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"
)

HTTP_POLL_SOURCE_SQL = f"""SELECT round_id, device_id, attempt, requested_at, body FROM poll_responses
WHERE {_GOOD}
QUALIFY row_number() OVER (PARTITION BY round_id, device_id ORDER BY attempt) = 1"""

POLL_FAILURES_SQL = f"""SELECT round_id, device_id, CAST(count(*) AS INTEGER) AS attempts,
  arg_max({{'s': status_code, 'h': COALESCE(starts_with(body, '<'), false)}}, attempt).s AS last_status,
  arg_max({{'s': status_code, 'h': COALESCE(starts_with(body, '<'), false)}}, attempt).h AS last_body_is_html
FROM poll_responses
GROUP BY round_id, device_id
HAVING NOT bool_or({_GOOD})"""

# The collector stamp is the clock of the run; values compare by decoded fields without it.
POLL_DEVICES_TO_TOPIC_SQL = f"""SELECT round_id, device_id, attempt,
  CASE json_type(body, '$.DeviceId')
    WHEN 'VARCHAR' THEN json_extract_string(body, '$.DeviceId')
    WHEN 'BIGINT' THEN json_extract_string(body, '$.DeviceId')
    WHEN 'UBIGINT' THEN json_extract_string(body, '$.DeviceId')
    WHEN 'DOUBLE' THEN CAST(TRY_CAST(json_extract_string(body, '$.DeviceId') AS DOUBLE) AS VARCHAR)
    WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(body, '$.DeviceId') = 'true' THEN 'True' ELSE 'False' END
    WHEN 'NULL' THEN 'None' END AS key,
  regexp_replace(body, '\\}}\\s*$', ', "collected_at": "1970-01-01T00:00:00.000000"}}') AS value
FROM poll_responses
WHERE {_GOOD} AND json_exists(body, '$.DeviceId')
QUALIFY row_number() OVER (PARTITION BY round_id, device_id ORDER BY attempt) = 1"""
