"""Streaming queries: replay equals batch, restarts add nothing, state matches the batch answer."""

from __future__ import annotations

import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millstream import jobs
from millstream.operators import messages, quality
from millstream.schemas import READING_COLUMNS
from millstream.sinks.topics import TopicTarget
from millstream.streaming import queries as Q


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_classification_stream_equals_batch_and_restart_adds_nothing(spark, sf0001):
    root = _fresh()
    raw = f"{root}/raw"
    # Two raw files arrive in two rounds; the query restarts from its checkpoint in between.
    readings = jobs.raw_readings(spark, sf0001).select(*READING_COLUMNS)
    first, second = readings.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{raw}/year=2025/a")
    paths = Q.ClassifyPaths(
        table=f"{root}/classified",
        alerts=TopicTarget(topic="alerts", path=f"{root}/alerts"),
        snapshot=f"{root}/snapshot",
        checkpoint=f"{root}/checkpoint",
    )
    Q.drain(Q.start_classification(spark, raw, paths, trigger=Q.DRAIN))
    Q.drain(Q.start_classification(spark, raw, paths, trigger=Q.DRAIN))
    second.write.parquet(f"{raw}/year=2025/b")
    Q.drain(Q.start_classification(spark, raw, paths, trigger=Q.DRAIN))

    stored = spark.read.schema("time string, DeviceId bigint, collected_at string, status string").parquet(paths.table)
    batch = quality.classify(readings).select("time", "DeviceId", "collected_at", "status")
    _same(stored.select("time", "DeviceId", "collected_at", "status"), batch)

    alerts = spark.read.parquet(paths.alerts.path)
    assert alerts.count() == batch.where(F.col("status") == "ALERT").count()
    snapshot = spark.read.json(paths.snapshot)
    assert snapshot.count() > 0


def test_ingest_stream_equals_batch_gate(spark, sf0001):
    root = _fresh()
    topic = f"{root}/topic"
    jobs.sensor_messages(spark, sf0001).write.parquet(topic)
    paths = Q.IngestPaths(raw=f"{root}/raw", quarantine=f"{root}/quarantine", checkpoint=f"{root}/checkpoint")
    for _ in range(2):
        Q.drain(Q.start_ingest(Q.topic_stream(spark, topic), paths, Q.DRAIN))
    landed = spark.read.parquet(paths.raw).select("kafka_partition", "kafka_offset", *READING_COLUMNS)
    expected = messages.landed_rows(messages.gate(jobs.sensor_messages(spark, sf0001)))
    _same(landed, expected.select("kafka_partition", "kafka_offset", *READING_COLUMNS))
    held = spark.read.parquet(paths.quarantine)
    assert held.count() + landed.count() == jobs.sensor_messages(spark, sf0001).count()


def test_latest_gauge_stream_equals_batch(spark, sf0001):
    streamed = jobs.stream_latest_gauges(spark, sf0001)
    _same(streamed.select(*sorted(streamed.columns)), jobs.latest_gauges(spark, sf0001).select(*sorted(streamed.columns)))


def test_hourly_summary_stream_matches_closed_hours(spark, sf0001):
    streamed = jobs.stream_hourly_summary(spark, sf0001)
    batch = jobs.hourly_error_summary(spark, sf0001)
    # Every emitted hour is closed and equals the batch figure, unless rows arrived after it closed.
    joined = streamed.join(batch, ["DeviceId", "year", "month", "day", "hour"], "left")
    assert joined.where(batch.total_count.isNull()).count() == 0
    assert joined.where(streamed.total_count > batch.total_count).count() == 0


def test_raw_file_stream_reads_every_row_once(spark, sf0001):
    _same(jobs.raw_file_stream(spark, sf0001), jobs.raw_readings(spark, sf0001).select(*READING_COLUMNS))


READING_DDL = (
    "time string, DeviceId bigint, sensor1 double, sensor2 double, sensor3 double, "
    "motor1 bigint, motor2 bigint, motor3 bigint, isFail boolean, collected_at string"
)


def test_null_measure_keeps_the_older_gauge(spark):
    # Made-up readings: device 2 reports twice; the newer reading lacks sensor1.
    rows = [
        ("2025-07-10T16:42:18Z", 2, 74.25, 87.2, 72.03, 1172, 810, 1087, False, "2025-07-11T01:42:18.1"),
        ("2025-07-10T16:42:28Z", 2, None, 85.8, 78.41, 1194, 954, 1240, False, "2025-07-11T01:42:28.1"),
    ]
    from millstream.operators import gauges

    latest = gauges.latest_gauges(quality.classify(spark.createDataFrame(rows, READING_DDL))).collect()[0]
    assert latest.sensor1 == 74.25 and latest.sensor2 == 85.8 and latest.motor1 == 1194
    assert latest.sensor_avg == (74.25 + 87.2 + 72.03) / 3.0


def test_late_row_misses_the_closed_stream_hour_but_not_the_rerun(spark):
    root = _fresh()
    raw = f"{root}/raw"
    on_time = [
        (f"2025-07-10T{h:02d}:{m:02d}:00Z", 5, 50.0, 50.0, 50.0, 1000, 1000, 1000, False, "x")
        for h in (9, 10, 11) for m in (5, 35)
    ]
    spark.createDataFrame(on_time, READING_DDL).write.parquet(f"{raw}/a")
    summary_path, checkpoint = f"{root}/summary", f"{root}/checkpoint"

    def run():
        classified = Q.classified_stream(Q.raw_file_stream(spark, raw))
        Q.drain([Q.start_hourly_summary(Q.hourly_summary_stream(classified), summary_path, checkpoint, Q.DRAIN)])

    run()
    # A reading for 09:00, collected after its hour closed (the watermark is past 10:10).
    late = [("2025-07-10T09:50:00Z", 5, 50.0, 50.0, 150.5, 1000, 1000, 1000, False, "late")]
    spark.createDataFrame(late, READING_DDL).write.parquet(f"{raw}/b")
    run()
    streamed = {r.hour: r.total_count for r in spark.read.parquet(summary_path).collect()}
    assert streamed.get("09") == 2
    rerun = quality.classify(spark.read.schema(READING_DDL).parquet(f"{raw}/a", f"{raw}/b"))
    from millstream.operators import summary

    batch = {r.hour: (r.total_count, r.error_count) for r in summary.hourly_error_summary(rerun).collect()}
    assert batch["09"] == (3, 1)


def test_replayed_table_of_many_files_keeps_every_closed_hour(spark):
    # Made-up readings, one file for each of 130 hours, the latest hour written first.
    root = _fresh()
    rows = [(f"2025-07-{10 + h // 24}T{h % 24:02d}:30:00Z", 5, 50.0, 50.0, 50.0, 1000, 1000, 1000, False, "x") for h in range(129, -1, -1)]
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 130), READING_DDL).write.parquet(f"{root}/raw_readings.parquet")
    found = {(r.day, r.hour): r.total_count for r in jobs.stream_hourly_summary(spark, root).collect()}
    assert found == {(f"{10 + h // 24}", f"{h % 24:02d}"): 1 for h in range(129)}


def test_latest_gauge_state_survives_a_restart(spark, sf0001):
    from millstream.operators import gauges

    root = _fresh()
    raw = f"{root}/raw"
    readings = jobs.raw_readings(spark, sf0001).select(*READING_COLUMNS)
    first, second = readings.randomSplit([0.5, 0.5], seed=11)
    first.write.parquet(f"{raw}/a")

    def run():
        classified = Q.classified_stream(Q.raw_file_stream(spark, raw))
        query = Q.start_latest_gauges(Q.latest_gauge_updates(classified), f"{root}/changes", f"{root}/checkpoint", Q.DRAIN)
        Q.drain([query])

    run()
    second.write.parquet(f"{raw}/b")
    run()
    streamed = Q.current_gauges(spark.read.parquet(f"{root}/changes"))
    batch = gauges.latest_gauges(quality.classify(readings))
    _same(streamed.select(*sorted(batch.columns)), batch.select(*sorted(batch.columns)))


class AcceptingPost:
    """A made-up webhook that accepts every post."""

    def __call__(self, url, payload, timeout):
        return 200


def test_alert_notifier_posts_every_alert(spark, sf0001):
    root = _fresh()
    topic = f"{root}/alerts"
    jobs.alert_messages(spark, sf0001).write.parquet(topic)
    query = Q.start_alert_notifier(
        Q.topic_stream(spark, topic), "http://hook.invalid", f"{root}/checkpoint", f"{root}/deliveries",
        post=AcceptingPost(), max_per_second=10_000, trigger=Q.DRAIN,
    )
    Q.drain([query])
    delivered = spark.read.parquet(f"{root}/deliveries")
    assert delivered.where("status = 200").count() == jobs.notify_alerts(spark, sf0001).count()


def test_alerts_are_published_while_readings_keep_arriving(spark, sf0001, tmp_path):
    import time

    root = str(tmp_path)
    alerts = jobs.classified_readings(spark, sf0001).where("status = 'ALERT'").select(*READING_COLUMNS).limit(20).cache()
    alerts.write.parquet(f"{root}/raw/0")
    paths = Q.ClassifyPaths(f"{root}/table", TopicTarget(topic="alerts", path=f"{root}/alerts"), f"{root}/snapshot", f"{root}/checkpoint")
    running = Q.start_classification(spark, f"{root}/raw", paths, trigger={"processingTime": "0 seconds"})
    try:
        sent, batch, deadline = 0, 0, time.monotonic() + 90
        while not sent and time.monotonic() < deadline:
            batch += 1
            alerts.write.parquet(f"{root}/raw/{batch}")
            try:
                sent = spark.read.schema("key string, value string").parquet(paths.alerts.path).count()
            except AnalysisException:
                time.sleep(0.2)
        assert sent
        assert all(query.isActive for query in running)
    finally:
        for query in running:
            query.stop()
