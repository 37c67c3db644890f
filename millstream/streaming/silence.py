"""Live silence warnings: a stateful stream timed by the processing clock.

A silent feed sends nothing, so no event time can advance a watermark; the
warning must come from a processing-time timeout instead. Arrivals are
grouped by key (one constant key for the whole feed, or the device). The
state keeps the last arrival and the last warning. Every arrival resets a
timeout of `threshold_s`; when it expires without arrivals, a warning row is
emitted and the timeout is armed again, so warnings repeat while the silence
lasts.

To warn before the very first message, union the arrivals with `seed_rows`:
one row per key from Spark's rate source opens its state at query start
without counting as an arrival. So devices never heard from are watched too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FEED_KEY = "feed"
OUTPUT_SCHEMA = "key string, silent_since timestamp, alert_at timestamp"
STATE_SCHEMA = "last_arrival timestamp, last_alert timestamp"


def _step(threshold_ms: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = pd.Timestamp(state.getCurrentProcessingTimeMs(), unit="ms")
        if state.hasTimedOut:
            last_arrival, _ = state.get
            state.update((last_arrival, now))
            state.setTimeoutDuration(threshold_ms)
            yield pd.DataFrame({"key": [key[0]], "silent_since": [last_arrival], "alert_at": [now]})
        else:
            previous, last_alert = state.get if state.exists else (None, None)
            latest = previous
            for pdf in batches:
                real = pdf.loc[~pdf["seed"], "arrival"]
                if len(real) and (latest is None or real.max() > latest):
                    latest = real.max()
            if latest is None:
                latest = now  # opened by a seed row: silence counts from query start
            state.update((latest, last_alert))
            state.setTimeoutDuration(threshold_ms)

    return step


def silence_warnings(arrivals: DataFrame, key_col: str | None = None, threshold_s: int = 30) -> DataFrame:
    """Warning rows (key, silent_since, alert_at) from a stream with an `arrival` timestamp column.

    `arrivals` may carry a boolean `seed` column; seed rows open a key's state
    without counting as arrivals.
    """
    keyed = arrivals.select(
        (F.col(key_col).cast("string") if key_col else F.lit(FEED_KEY)).alias("key"),
        F.col("arrival"),
        (F.col("seed") if "seed" in arrivals.columns else F.lit(False)).alias("seed"),
    )
    return keyed.groupBy("key").applyInPandasWithState(
        _step(threshold_s * 1000), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )


def seed_rows(spark: SparkSession, keys: list[str] | None = None) -> DataFrame:
    """One row per key at query start, from the rate source, that opens the key's state."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return rate.where(F.col("value") == 0).select(
        F.explode(F.array(*map(F.lit, keys or [FEED_KEY]))).alias("device"), F.col("timestamp").alias("arrival"), F.lit(True).alias("seed")
    )


def warning_text(warnings: DataFrame, template: str = "No data from {} for over {} seconds since {}") -> DataFrame:
    """A chat line per warning, in the shape the webhook sender takes."""
    parts = template.split("{}")
    text = F.concat(
        F.lit(parts[0]), F.col("key"), F.lit(parts[1]),
        ((F.unix_micros("alert_at") - F.unix_micros("silent_since")) / 1_000_000).cast("long").cast("string"),
        F.lit(parts[2]), F.col("silent_since").cast("string"), F.lit(parts[3] if len(parts) > 3 else ""),
    )
    return warnings.select(
        F.lit(0).alias("kafka_partition"),
        F.unix_micros("alert_at").alias("kafka_offset"),
        text.alias("text"),
    )


def start_silence_watch(
    spark: SparkSession,
    arrivals: DataFrame,
    url: str,
    checkpoint: str,
    deliveries: str,
    post=None,
    threshold_s: int = 30,
    trigger: dict | None = None,
    devices: list[str] | None = None,
):
    """Run the watcher and post every warning to the webhook, recording each delivery.

    `arrivals` needs an `arrival` timestamp column; the watch starts counting
    at query start even before the first message arrives. With `devices` each
    device is watched by itself, those named from the start and others from
    their first arrival on; then `arrivals` needs a `device` column as well.
    """
    from millstream.sinks.webhook import deliver

    device = F.col("device") if devices else F.lit(FEED_KEY).alias("device")
    stream = arrivals.select(device, "arrival", F.lit(False).alias("seed")).unionByName(seed_rows(spark, devices))
    warnings = silence_warnings(stream, "device", threshold_s)

    def post_batch(batch: DataFrame, batch_id: int) -> None:
        deliver(warning_text(batch), url, post=post).write.mode("append").parquet(deliveries)

    return (
        warnings.writeStream.foreachBatch(post_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .queryName("silence_watch")
        .start()
    )
