"""Column expressions for event times, wall clocks and hour keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never raise under ANSI mode: a string that does not parse
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millstream.rules import DEFAULT_RULES, QualityRules

# Shape of an ISO 8601 date-time as the ingest gate accepts it: a date, 'T' or
# one space, a time with an optional fraction of 1 to 6 digits, and an optional
# zone of Z, +HH:MM or +HHMM. Hours, minutes and seconds are range-checked here,
# the day of the month by a date parse.
ISO_DATETIME_SHAPE = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d{1,6})?"
    r"(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)?\z"
)


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def parse_event_time(time: Column, rules: QualityRules = DEFAULT_RULES) -> Column:
    """Strict event time parse: yyyy-MM-dd'T'HH:mm:ss plus Z, +HH or +HHMM.

    The shape check comes first so that forms the pattern parser might bend
    (fractions, colon offsets, spaces) give NULL rather than a guess.
    """
    return F.when(
        time.rlike(rules.time_shape),
        F.try_to_timestamp(time, F.lit(rules.time_pattern)),
    )


def wall_clock(ts: Column, zone: str, session_tz: str) -> Column:
    """Shift an instant so that Spark's field functions show its wall clock in `zone`.

    Field functions such as hour() and date_format() read timestamps in the
    session zone; this moves the instant so they read `zone` instead.
    """
    if zone == session_tz:
        return ts
    return F.from_utc_timestamp(F.to_utc_timestamp(ts, session_tz), zone)


def two_digit(field: Column) -> Column:
    return F.lpad(field.cast("string"), 2, "0")


def hour_fields(ts: Column, zone: str, session_tz: str, with_minute: bool = False) -> dict[str, Column]:
    """year (int) and two-digit month, day, hour (and minute) of ts in `zone`; NULL when ts is."""
    local = wall_clock(ts, zone, session_tz)
    out = {
        "year": F.year(local),
        "month": two_digit(F.month(local)),
        "day": two_digit(F.dayofmonth(local)),
        "hour": two_digit(F.hour(local)),
    }
    if with_minute:
        out["minute"] = two_digit(F.minute(local))
    return out


def written_minute_fields(time: Column) -> dict[str, Column]:
    """Partition values read from the digits written in a time string, with no zone conversion."""
    return {
        "year": F.substring(time, 1, 4).cast("int"),
        "month": F.substring(time, 6, 2),
        "day": F.substring(time, 9, 2),
        "hour": F.substring(time, 12, 2),
        "minute": F.substring(time, 15, 2),
    }


def written_second(time: Column) -> Column:
    """The 14 digits YYYYMMDDHHMMSS written in a time string; the fraction and zone are dropped."""
    return F.concat(
        F.substring(time, 1, 4), F.substring(time, 6, 2), F.substring(time, 9, 2),
        F.substring(time, 12, 2), F.substring(time, 15, 2), F.substring(time, 18, 2),
    )


def is_iso_datetime(time: Column) -> Column:
    """True when `time` is an ISO 8601 date-time the ingest gate accepts and names a real instant."""
    date_ok = F.try_to_date(F.substring(time, 1, 10), "yyyy-MM-dd").isNotNull()
    year_ok = F.substring(time, 1, 4) != "0000"
    return F.coalesce(time.rlike(ISO_DATETIME_SHAPE) & year_ok & date_ok, F.lit(False))
