"""From device polls to chat messages in one run.

Every reading keeps the round and device of its poll, which its own content
need not match, through the topic, the raw table, the classified table and
the alert topic. Each of these is stored, so a failed step starts from files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.operators import alerts, quality
from millstream.operators import messages as M
from millstream.operators.polling import PAIR, readings_to_publish
from millstream.rules import STATUS_ALERT
from millstream.schemas import ALERT_FIELDS, MINUTE_COLUMNS
from millstream.sinks.changes import Addition, change_once
from millstream.sinks.tables import write_classified
from millstream.sinks.webhook import deliver


def _as_topic(messages: DataFrame, path: str) -> DataFrame:
    """Keyed messages stored in the form of a topic, with a place each and all their other columns."""
    others = [c for c in messages.columns if c not in ("key", "value")]
    messages.select(
        F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"), F.current_timestamp().alias("kafka_ts"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *others,
    ).write.parquet(path)
    return messages.sparkSession.read.parquet(path)


def poll_to_notification(
    responses: DataFrame, root: str, url: str | None = None, post: Callable | None = None, clock: Column | None = None, max_per_second: float = 2.0
) -> DataFrame:
    """Publishes, gates, lands and classifies each poll's reading and returns the chat message of every ALERT.

    The tables lie below `root`: sensor_topic, raw, quarantine, classified,
    alert_topic and, when messages are posted to a webhook at `url`, deliveries.
    """
    spark = responses.sparkSession
    topic = _as_topic(readings_to_publish(responses, clock).drop("attempt"), f"{root}/sensor_topic")
    gated = M.gate(topic).persist()
    landed = Addition(M.landed_rows(gated, PAIR), f"{root}/raw", tuple(MINUTE_COLUMNS))
    change_once(spark, f"{root}/tables", "polls", [landed, Addition(M.quarantined_rows(gated), f"{root}/quarantine")])
    gated.unpersist()
    raw = spark.read.schema(landed.rows.schema).parquet(f"{root}/raw")

    write_classified(quality.classify(raw), f"{root}/classified", keep=PAIR)
    schema = quality.classify(raw).schema
    stored = spark.read.schema(schema).parquet(f"{root}/classified")
    found = M.encode_alert(stored.where(F.col("status") == STATUS_ALERT), keep=[*PAIR, *ALERT_FIELDS])
    texts = alerts.alert_messages(_as_topic(found, f"{root}/alert_topic"), keep=[*PAIR, *ALERT_FIELDS])
    if url is not None:
        deliver(texts, url, post=post, max_per_second=max_per_second).write.parquet(f"{root}/deliveries")
    return texts.select(*PAIR, *ALERT_FIELDS, "text")
