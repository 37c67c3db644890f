"""Structured Streaming queries of the telemetry pipeline.

Each `start_*` function builds its query from the same batch operators and
starts it with a checkpoint, so a restart resumes exactly where the last
committed micro-batch ended. File sinks write through Spark's commit log, and
ingest through one change per batch, so a replayed batch never duplicates rows.

Trigger intervals default to the operating cadence (5 s for ingest, 10 s for
classification); pass {"availableNow": True} to drain what is there and stop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millstream.functions import json as J
from millstream.functions.time import hour_fields, session_zone
from millstream.operators import gauges as G
from millstream.operators import messages as M
from millstream.operators import quality
from millstream.rules import DEFAULT_RULES, STATUS_ALERT, QualityRules
from millstream.schemas import (
    CLASSIFIED_COLUMNS,
    CLASSIFIED_PARTITIONS,
    CLASSIFIED_SCHEMA,
    MINUTE_COLUMNS,
    READING_SCHEMA,
)
from millstream.sinks.changes import UNMERGED_FILES, Addition, change_once
from millstream.sinks.exports import write_batch_snapshot
from millstream.sinks.topics import TopicTarget, publish_stream
from millstream.sources.topics import landed_topic_stream

INGEST_TRIGGER = {"processingTime": "5 seconds"}
CLASSIFY_TRIGGER = {"processingTime": "10 seconds"}
DRAIN = {"availableNow": True}


def raw_file_stream(spark: SparkSession, raw_path: str, max_files_per_trigger: int | None = 50) -> DataFrame:
    """New raw Parquet files under `raw_path`, nested folders included, as reading rows.

    The schema is fixed: columns a file adds are ignored, and the partition
    folders are not parsed, since the classifier derives its own hour. Without
    `max_files_per_trigger` a batch takes all files that are there. Merged
    files only repeat readings that came in small ones, so they are left out.
    """
    reader = spark.readStream.schema(READING_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", UNMERGED_FILES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(raw_path)


def start_raw_copy(readings: DataFrame, out_path: str, checkpoint: str, trigger=DRAIN) -> StreamingQuery:
    """Append the reading rows of a raw stream to a Parquet table (used to replay or mirror raw data)."""
    return (
        readings.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class IngestPaths:
    raw: str
    quarantine: str
    checkpoint: str


def start_ingest(messages: DataFrame, paths: IngestPaths, trigger=INGEST_TRIGGER) -> StreamingQuery:
    """Gate a sensor topic stream: land accepted readings by written minute, quarantine the rest.

    One query gates each message once and writes both tables as one change per
    micro-batch. A batch that is repeated after a stop, wherever it stopped,
    neither loses nor repeats a message, and a malformed message is a
    quarantined row, never a failure.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        gated = M.gate(batch).persist()
        landed = Addition(M.landed_rows(gated), paths.raw, tuple(MINUTE_COLUMNS))
        rejected = Addition(M.quarantined_rows(gated), paths.quarantine)
        change_once(batch.sparkSession, f"{paths.checkpoint}/tables", f"batch-{batch_id}", [landed, rejected])
        gated.unpersist()

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{paths.checkpoint}/topic")
        .trigger(**trigger)
        .queryName("ingest")
        .start()
    )


def classified_stream(readings: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    return quality.classify(readings, rules).select(*CLASSIFIED_COLUMNS)


def start_classified_sink(classified: DataFrame, table: str, checkpoint: str, trigger=CLASSIFY_TRIGGER) -> StreamingQuery:
    """Append classified readings to one table partitioned by status and UTC hour."""
    return (
        classified.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*CLASSIFIED_PARTITIONS)
        .trigger(**trigger)
        .queryName("classified_sink")
        .start()
    )


def classified_table_stream(spark: SparkSession, table: str, alerts_only: bool = False) -> DataFrame:
    """The classified table read back as a stream through its sink log; ALERT-only reads prune by status."""
    stream = spark.readStream.schema(CLASSIFIED_SCHEMA).parquet(table)
    if alerts_only:
        stream = stream.where(F.col("status") == STATUS_ALERT)
    return stream


def start_alert_publisher(
    spark: SparkSession, table: str, target: TopicTarget, checkpoint: str, trigger=CLASSIFY_TRIGGER
) -> StreamingQuery:
    """Publish every ALERT reading of the classified table to the alert topic as keyed JSON."""
    alerts = classified_table_stream(spark, table, alerts_only=True)
    return publish_stream(M.encode_alert(alerts), target, checkpoint, trigger, name="alert_publisher")


def start_snapshot_writer(
    spark: SparkSession, table: str, snapshot_path: str, checkpoint: str, trigger=CLASSIFY_TRIGGER
) -> StreamingQuery:
    """After each non-empty micro-batch, replace the JSON snapshot with that batch's rows ordered by time."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_snapshot(batch, snapshot_path)

    return (
        classified_table_stream(spark, table)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName("batch_snapshot")
        .start()
    )


@dataclass(frozen=True)
class ClassifyPaths:
    table: str
    alerts: TopicTarget
    snapshot: str
    checkpoint: str


def start_classification(
    spark: SparkSession, raw_path: str, paths: ClassifyPaths, rules: QualityRules = DEFAULT_RULES,
    trigger=CLASSIFY_TRIGGER, max_files_per_trigger: int = 50,
) -> list[StreamingQuery]:
    """Raw files -> classified table, then the alert topic and the batch snapshot from that table.

    Readings are classified once. The alert publisher and the snapshot writer
    follow the stored table through its commit log instead of classifying the
    raw stream again, and the alert reader only opens status=ALERT folders.
    """
    readings = raw_file_stream(spark, raw_path, max_files_per_trigger)
    # The followers need the table's folder to exist before its first batch.
    empty = spark.createDataFrame([], CLASSIFIED_SCHEMA)
    empty.write.mode("ignore").partitionBy(*CLASSIFIED_PARTITIONS).parquet(paths.table)
    main = start_classified_sink(classified_stream(readings, rules), paths.table, f"{paths.checkpoint}/table", trigger)
    # Followers that stop at what is there must find all of it; live ones see each batch as it is committed.
    if trigger.get("availableNow"):
        drain([main])
    return [main] + start_followers(spark, paths, trigger)


def start_followers(spark: SparkSession, paths: ClassifyPaths, trigger=CLASSIFY_TRIGGER) -> list[StreamingQuery]:
    alerts = start_alert_publisher(spark, paths.table, paths.alerts, f"{paths.checkpoint}/alerts", trigger)
    snap = start_snapshot_writer(spark, paths.table, paths.snapshot, f"{paths.checkpoint}/snapshot", trigger)
    return [alerts, snap]


def hourly_summary_stream(classified: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Error counts per device and event hour, each hour emitted once the watermark passes its end.

    Files of a stored table are in no order of time, so a replay has to read
    them in one batch: split, its later batches would lose readings as late.
    """
    timed = classified.where(F.col("DeviceId").isNotNull() & F.col("timestamp").isNotNull())
    windows = timed.withWatermark("timestamp", lateness).groupBy(
        F.window("timestamp", "1 hour").alias("w"), "DeviceId"
    ).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("status") == STATUS_ALERT).alias("error_count"),
    )
    spark = classified.sparkSession
    hours = hour_fields(F.col("w.start"), "UTC", session_zone(spark))
    return windows.select(
        "DeviceId",
        *[c.alias(n) for n, c in hours.items()],
        "total_count",
        "error_count",
        (F.lit(100.0) * F.col("error_count") / F.col("total_count")).alias("error_rate"),
    )


def start_hourly_summary(summary: DataFrame, path: str, checkpoint: str, trigger=CLASSIFY_TRIGGER) -> StreamingQuery:
    return (
        summary.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName("hourly_summary_stream")
        .start()
    )


def latest_gauge_updates(classified: DataFrame) -> DataFrame:
    """Per device, the latest known value of every gauge field; state never expires."""
    return G.latest_gauges(classified)


def start_latest_gauges(latest: DataFrame, path: str, checkpoint: str, trigger=CLASSIFY_TRIGGER) -> StreamingQuery:
    """Append the devices that changed in each trigger, tagged with the batch id, to a change table.

    The current value of a device is its row with the highest batch id; a
    replayed batch writes rows with the same id and the same values.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName("latest_gauges")
        .start()
    )


def current_gauges(changes: DataFrame) -> DataFrame:
    """Collapse a gauge change table to the current row per device."""
    fields = [c for c in changes.columns if c not in ("DeviceId", "batch_id")]
    row = F.struct(*[F.col(c) for c in fields])
    return changes.groupBy("DeviceId").agg(F.max_by(row, F.col("batch_id")).alias("_r")).select("DeviceId", "_r.*")


def start_arrival_log(messages: DataFrame, path: str, checkpoint: str, trigger=INGEST_TRIGGER) -> StreamingQuery:
    """Append the device and broker time of every readable message to a table of arrivals."""
    readable = messages.where(F.col("key").isNotNull() & J.is_json(J.utf8_text(F.col("value"))))
    arrivals = readable.select(F.col("key").cast("string").alias("device"), F.col("kafka_ts").alias("arrival"))
    return (
        arrivals.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName("arrival_log")
        .start()
    )


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return landed_topic_stream(spark, path, max_files_per_trigger)


def drain(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for availableNow queries to finish; raises the first failure."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def start_alert_notifier(
    alerts: DataFrame, url: str, checkpoint: str, deliveries: str, post=None,
    max_per_second: float = 2.0, trigger=CLASSIFY_TRIGGER,
) -> StreamingQuery:
    """Consume the alert topic, render each alert as a chat message and post it to the webhook.

    Every delivery outcome is appended to `deliveries`. Posting is at least
    once: a replayed batch posts again, and the delivery table shows both.
    """
    from millstream.operators.alerts import alert_messages
    from millstream.sinks.webhook import deliver

    def notify(batch: DataFrame, batch_id: int) -> None:
        sent = deliver(alert_messages(batch), url, post=post, max_per_second=max_per_second)
        sent.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(deliveries)

    return (
        alerts.writeStream.foreachBatch(notify)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .queryName("alert_notifier")
        .start()
    )
