"""Values within their allowed range but far from what the same device showed just before.

A baseline is a window that slides over time. Its sums need no pass over the
window for each value: every value is added once when it enters and taken off
once when it leaves. Sums run within stretches of two windows, which also get
the values of the window before them, so no task needs a device's whole
history. Readings are shuffled as they are; what the sums need of them is
worked out after that.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.time import parse_event_time
from millstream.operators.quality import EVENT_TIME_SQL
from millstream.rules import DEFAULT_RULES, QualityRules

# Sums are kept in whole ten-millionths, so that taking a value off again leaves no rounding error.
_SCALE = 10_000_000
# Differences this small come from rounding to that scale.
_ROUNDING = 5e-7


def _in_range(name: str, low: float, high: float) -> Column:
    """The measure as a double, NULL where it is missing, NaN or outside its range."""
    value = F.col(name).cast("double")
    return F.when(value.between(low, high), value).alias(name)


def _start(at: Column, length: int) -> Column:
    """Where the stretch that holds an instant starts."""
    return at - F.pmod(at, F.lit(length))


def unusual_readings(
    readings: DataFrame, window: timedelta = timedelta(hours=24), factor: float = 3.0, least: int = 10, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Values further from the mean of the window before them than `factor` times its standard deviation.

    The window holds the device's values of the same measure from `window`
    before the value's time up to, but not at, that time; repeated readings count
    each time. It must hold at least `least` values, and two for a deviation.
    Values that are NULL, NaN or out of range neither count nor are judged, and
    readings without a device or event time are left out.
    """
    ranges = [*rules.sensor_ranges, *rules.motor_ranges]
    measures = [name for name, _, _ in ranges]
    length = int(window.total_seconds() * 1_000_000)
    timed = readings.withColumn("timestamp", parse_event_time(F.col("time"))).where("DeviceId is not null and timestamp is not null")
    values = timed.select("DeviceId", F.unix_micros("timestamp").alias("ts"), *[_in_range(*r) for r in ranges])

    # Every stretch that a value is judged in or may count in gets the reading once.
    at = F.col("ts")
    stretches = F.array_distinct(F.array(_start(at, 2 * length), _start(at + length, 2 * length)))
    dealt = values.select("*", F.explode(stretches).alias("stretch")).repartition("DeviceId", "stretch")

    # A value is judged at its own time, enters after that and leaves when the window has passed it.
    events = F.array(*[F.struct((at + after).alias("at"), F.lit(sign).alias("sign")) for after, sign in [(0, 0), (1, 1), (length + 1, -1)]])
    moved = dealt.select("*", F.inline(events)).where((F.col("sign") != 0) | (F.col("stretch") == _start(at, 2 * length)))
    # Sorted before the wide columns of the sums are added.
    moved = moved.sortWithinPartitions("DeviceId", "stretch", "at")
    so_far = Window.partitionBy("DeviceId", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def running(name: str) -> Column:
        whole = F.round(F.col(name) * _SCALE).cast("decimal(12,0)")
        n = F.sum(F.when(F.col(name).isNotNull(), F.col("sign"))).over(so_far)
        total = F.sum(whole * F.col("sign")).over(so_far)
        squares = F.sum((whole * whole).cast("decimal(24,0)") * F.col("sign")).over(so_far)
        return F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"), n.alias("baseline_n"), total.alias("total"), squares.alias("squares"))

    sums = moved.select("DeviceId", "ts", "sign", F.array(*map(running, measures)).alias("of")).where("sign = 0")
    judged = sums.select("DeviceId", F.timestamp_micros("ts").alias("timestamp"), F.inline("of")).where(
        F.col("value").isNotNull() & (F.col("baseline_n") >= max(least, 2))
    )
    n, total = F.col("baseline_n"), F.col("total")
    # n times the squares less the squared total, exact before the division.
    spread = (n.cast("decimal(12,0)") * F.col("squares") - total * total).cast("double")
    deviation = F.sqrt(spread / n / (n - 1)) / _SCALE
    mean = total.cast("double") / n / _SCALE
    found = judged.withColumn("baseline_mean", mean).where(F.abs(F.col("value") - mean) > factor * deviation + _ROUNDING)
    return found.select("DeviceId", "timestamp", "metric", "value", "baseline_n", "baseline_mean")


_VALUES_SQL = " UNION ALL ".join(
    f"SELECT DeviceId, ts, '{name}' AS metric, CAST({name} AS DOUBLE) AS value FROM r WHERE {name} BETWEEN {low} AND {high}"
    for name, low, high in [*DEFAULT_RULES.sensor_ranges, *DEFAULT_RULES.motor_ranges]
)
UNUSUAL_READINGS_SQL = f"""WITH r AS (SELECT *, {EVENT_TIME_SQL} AS ts FROM raw_readings), v AS ({_VALUES_SQL}), b AS (
  SELECT *, count(*) OVER before AS n, avg(value) OVER before AS mean, stddev_samp(value) OVER before AS deviation
  FROM v WHERE DeviceId IS NOT NULL AND ts IS NOT NULL
  WINDOW before AS (PARTITION BY DeviceId, metric ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT DeviceId, ts AS "timestamp", metric, value, n AS baseline_n, mean AS baseline_mean
FROM b WHERE n >= 10 AND abs(value - mean) > 3 * deviation + 5e-7"""
