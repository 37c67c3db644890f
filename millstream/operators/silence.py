"""Silence warnings: a feed (or one device) that sent nothing for over 30 seconds.

For consecutive arrivals a and b with gap g = b - a, a warning fires at
a + 30k seconds for every whole k >= 1 with 30k < g, so a long outage repeats
its warning every 30 seconds.

A plain `lag` over all arrivals would order the whole feed in one task. Two
facts keep the work distributed instead:

* No gap longer than the threshold fits inside one threshold-wide bucket, so
  only the last arrival of a bucket and the first arrival of the next
  non-empty bucket can bound a warning gap. A hash aggregation reduces the
  arrivals to the first and last of each bucket, with partial aggregation
  before the shuffle, however hot a device or the whole feed is.
* Buckets are ordered within one day per key, and the day boundaries are
  joined up from a per-day summary of first and last arrival. The largest
  window partition is one key-day of bucket summaries (2,880 rows at 30 s).
  The bucket summary is checkpointed to the shared checkpoint folder, so the
  arrivals are read once for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.storage import shared_root

THRESHOLD_SECONDS = 30


def _gaps(arrivals: DataFrame, keys: list[str], threshold_s: int) -> DataFrame:
    """All consecutive-arrival gaps longer than the threshold, as (keys, a, b) in microseconds."""
    micros = F.unix_micros(F.col("arrival"))
    width = threshold_s * 1_000_000
    bucketed = arrivals.select(*keys, micros.alias("_t")).withColumn("_bucket", F.floor(F.col("_t") / width))
    per_day = max(86_400_000_000 // width, 1)
    # The bucket summary (at most one row per key and threshold-wide bucket) feeds both
    # the within-day and the across-day gaps; checkpointing it reads the arrivals once.
    shared_root(arrivals.sparkSession)
    buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
        .withColumn("_day", F.floor(F.col("_bucket") / per_day))
        .checkpoint(eager=True)
    )

    in_day = Window.partitionBy(*keys, "_day").orderBy("_bucket")
    within = buckets.select(
        *keys, "_day",
        F.col("_last").alias("a"),
        F.lead("_first").over(in_day).alias("b"),
    ).where(F.col("b").isNotNull())

    days = buckets.groupBy(*keys, "_day").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    across_days = Window.partitionBy(*keys).orderBy("_day")
    across = days.select(
        *keys, "_day",
        F.col("_last").alias("a"),
        F.lead("_first").over(across_days).alias("b"),
    ).where(F.col("b").isNotNull())

    gaps = within.unionByName(across)
    return gaps.where(F.col("b") - F.col("a") > width).select(*keys, "a", "b")


def silence_alerts(arrivals: DataFrame, keys: list[str] | None = None, threshold_s: int = THRESHOLD_SECONDS) -> DataFrame:
    """One row per warning: keys, silent_since (the last arrival) and alert_at.

    `arrivals` holds an `arrival` timestamp column plus the key columns; with
    no keys the whole feed is one stream of arrivals.
    """
    keys = keys or []
    width = threshold_s * 1_000_000
    gaps = _gaps(arrivals, keys, threshold_s)
    count = F.floor((F.col("b") - F.col("a") - 1) / width)
    expanded = gaps.select(*keys, "a", F.explode(F.sequence(F.lit(1).cast("long"), count.cast("long"))).alias("k"))
    alert_at = F.timestamp_micros(F.col("a") + F.col("k") * width)
    return expanded.select(
        *keys, F.timestamp_micros(F.col("a")).alias("silent_since"), alert_at.alias("alert_at")
    )


def device_silences(arrivals: DataFrame, start: int, end: int, devices: list[str], threshold_s: int = THRESHOLD_SECONDS) -> DataFrame:
    """One row per silence of a device within a watch from `start` to `end`, in microseconds since 1970.

    `arrivals` has the columns device and arrival. Watched are all `devices`,
    heard from or not, and every other device that arrives. resumed_at is NULL
    while a silence lasts at the end; alerts counts its warnings so far.
    """
    width = threshold_s * 1_000_000
    at = F.unix_micros("arrival")
    within = arrivals.where(at.between(start, end)).select("device", "arrival")
    listed = arrivals.sparkSession.createDataFrame([(device,) for device in devices], "device string")
    watched = within.select("device").union(listed).distinct()
    borders = watched.select("device", F.explode(F.array(*(F.timestamp_micros(F.lit(t)) for t in (start, end)))).alias("arrival"))
    at_end = within.where(at == end).select("device", F.lit(end).alias("b"), F.lit(True).alias("heard")).distinct()
    gaps = _gaps(within.unionByName(borders), ["device"], threshold_s).join(at_end, ["device", "b"], "left")
    return gaps.select(
        "device", F.timestamp_micros("a").alias("silent_since"),
        F.when((F.col("b") < end) | F.col("heard"), F.timestamp_micros("b")).alias("resumed_at"),
        F.floor((F.col("b") - F.col("a") - 1) / width).cast("long").alias("alerts"),
    )


def arrivals_of(messages: DataFrame, decodes: Column) -> DataFrame:
    """Messages that count as arrivals, with their broker time as `arrival`."""
    return messages.where(decodes).withColumn("arrival", F.col("kafka_ts"))


# --- reference SQL (DuckDB, over a view `sensor_messages`) -----------------------------
# A message arrives when its value is UTF-8 JSON; bare NaN and Infinity tokens count as numbers.

_DECODES = """json_valid(regexp_replace(try(decode(value)),
    '([:\\[,]\\s*)(-?Infinity|NaN)(\\s*[,}\\]])', '\\1 0\\3', 'g'))"""


def _silence_sql(key: str | None) -> str:
    part = f"PARTITION BY {key} " if key else ""
    keys = f"{key}, " if key else ""
    source = (
        f"SELECT decode(key) AS device, kafka_ts AS t FROM sensor_messages WHERE key IS NOT NULL AND {_DECODES}"
        if key else f"SELECT kafka_ts AS t FROM sensor_messages WHERE {_DECODES}"
    )
    return f"""WITH a AS ({source}),
g AS (SELECT {keys}t AS a, lead(t) OVER ({part}ORDER BY t) AS b FROM a),
n AS (SELECT {keys}a, (epoch_us(b) - epoch_us(a) - 1) // 30000000 AS k_max FROM g WHERE b IS NOT NULL)
SELECT {keys}a AS silent_since, a + to_microseconds(CAST(k * 30000000 AS BIGINT)) AS alert_at
FROM (SELECT {keys}a, unnest(generate_series(1, k_max)) AS k FROM n WHERE k_max >= 1) AS e"""


DEVICE_SILENCE_WATCH_SQL = f"""WITH w AS (SELECT min(kafka_ts) AS b, max(kafka_ts) AS c FROM sensor_messages),
a AS (SELECT decode(key) AS device, kafka_ts AS t FROM sensor_messages WHERE key IS NOT NULL AND {_DECODES}),
d AS (SELECT device FROM a UNION SELECT CAST(i AS VARCHAR) FROM generate_series(1, 100) AS s(i)),
e AS (SELECT device, t, true AS heard FROM a UNION ALL SELECT device, b, false FROM d, w UNION ALL SELECT device, c, false FROM d, w),
p AS (SELECT device, t, bool_or(heard) AS heard FROM e GROUP BY device, t),
g AS (SELECT device, t, lead(t) OVER n AS next, lead(heard) OVER n AS heard FROM p WINDOW n AS (PARTITION BY device ORDER BY t))
SELECT device, t AS silent_since, CASE WHEN heard THEN next END AS resumed_at,
  CAST((epoch_us(next) - epoch_us(t) - 1) // 30000000 AS BIGINT) AS alerts
FROM g WHERE epoch_us(next) - epoch_us(t) > 30000000"""

SILENCE_ALERTS_SQL = _silence_sql(None)
SILENCE_ALERTS_PER_DEVICE_SQL = _silence_sql("device")
