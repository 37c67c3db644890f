"""Keyed messages to a topic: a Kafka broker when one is configured, else a Parquet folder.

The Parquet form keeps the topic's shape (partition, offset, time, key,
value), so the same readers serve both, and it lets jobs run and be tested
where no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TopicTarget:
    """Where keyed messages go: `bootstrap` and `topic` for Kafka, or `path` for a Parquet folder."""

    topic: str
    bootstrap: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)

    def producer_options(self) -> dict:
        # The sensor feed was produced gzip-compressed in 16 KiB batches lingering 10 ms.
        base = {
            "kafka.bootstrap.servers": self.bootstrap,
            "topic": self.topic,
            "kafka.compression.type": "gzip",
            "kafka.batch.size": "16384",
            "kafka.linger.ms": "10",
        }
        base.update(self.options)
        return base


def _as_bytes(messages: DataFrame) -> DataFrame:
    return messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish(messages: DataFrame, target: TopicTarget) -> None:
    """Batch publish of (key, value) rows."""
    if target.bootstrap:
        _as_bytes(messages).write.format("kafka").options(**target.producer_options()).save()
    else:
        messages.select("key", "value").write.mode("append").parquet(target.path)


def publish_stream(messages: DataFrame, target: TopicTarget, checkpoint: str, trigger: dict, name: str | None = None):
    """Streaming publish of (key, value) rows with a checkpoint, so a restart resumes after the last batch."""
    if target.bootstrap:
        writer = _as_bytes(messages).writeStream.format("kafka").options(**target.producer_options())
    else:
        writer = messages.select("key", "value").writeStream.format("parquet").option("path", target.path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()
