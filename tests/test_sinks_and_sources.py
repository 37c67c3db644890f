"""Stored tables, exports and the polling and webhook connectors with fake transports."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from millstream import jobs
from millstream.plans import hourly
from millstream.schemas import CLASSIFIED_SCHEMA, SUMMARY_COLUMNS
from millstream.sinks import exports, webhook
from millstream.sources import device_api, snapshots
from millstream.sources.tables import read_classified, tolerant_scan


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="sink-test-", dir="/tmp")


def test_missing_path_is_empty_and_other_errors_raise(spark):
    root = _fresh()
    assert read_classified(spark, f"{root}/not-there").count() == 0
    with open(f"{root}/broken.parquet", "w") as fh:
        fh.write("not parquet")  # a corrupt file, made up for this test
    with pytest.raises(Exception):
        tolerant_scan(spark, f"{root}/broken.parquet", CLASSIFIED_SCHEMA).count()


def test_rerunning_hours_changes_nothing_and_other_hours_stay(spark, sf0001):
    root = _fresh()
    table = f"{root}/summary"
    classified = jobs.stored_classified(spark, sf0001)
    hourly.backfill_hours(spark, classified, table, ["2025070300", "2025070301"])
    first = spark.read.parquet(table).select(*SUMMARY_COLUMNS).collect()
    hourly.backfill_hours(spark, classified, table, ["2025070301"])
    hourly.backfill_hours(spark, classified, table, ["2025070300", "2025070300"])
    again = spark.read.parquet(table).select(*SUMMARY_COLUMNS).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    expected = jobs.hourly_error_summary(spark, sf0001).where(
        (F.col("day") == "03") & F.col("hour").isin("00", "01") & (F.col("month") == "07")
    )
    assert expected.count() == len(first)


def test_bad_hour_key_fails_before_reading(spark):
    with pytest.raises(ValueError):
        hourly.hourly_summary_job(spark, "/nonexistent", hourly.SummaryTargets(table="/nonexistent"), "2025023012")


def test_summary_export_round_trip_and_ties(spark):
    root = _fresh()
    rows = spark.createDataFrame(
        [(1, 32, 1), (3, 360, 57), (5, 360, 65)], "DeviceId bigint, total_count bigint, error_count bigint"
    ).withColumn("error_rate", F.lit(100.0) * F.col("error_count") / F.col("total_count"))
    exports.write_summary_export(rows, f"{root}/export")
    back = {r.device: r.error_rate for r in snapshots.read_summary_export(spark, f"{root}/export").collect()}
    assert back == {"1": 3.12, "3": 15.83, "5": 18.06}


def test_keyed_object_summary_is_read(spark):
    root = _fresh()
    with open(f"{root}/summary.json", "w") as fh:
        json.dump({"1": {"total_count": 360, "error_count": 57, "error_rate": 15.83}}, fh)
    rows = snapshots.read_summary_export(spark, f"{root}/summary.json", keyed_object=True).collect()
    assert [(r.device, r.total_count, r.error_rate) for r in rows] == [("1", 360, 15.83)]


def test_empty_batch_keeps_the_snapshot(spark, sf0001):
    root = _fresh()
    classified = jobs.classified_readings(spark, sf0001)
    assert exports.write_batch_snapshot(classified.limit(5), f"{root}/snap")
    assert not exports.write_batch_snapshot(classified.where("false"), f"{root}/snap")
    assert spark.read.json(f"{root}/snap").count() == 5


class FakeDevices:
    """A made-up device API: device 13 always fails, device 2 answers with HTML first."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, timeout):
        device = int(url.rstrip("/").split("/")[-1])
        if device == 13:
            raise TimeoutError("timed out")
        if device == 2 and url not in self.calls:
            self.calls[url] = 1
            return 200, "<html>busy</html>"
        return 200, json.dumps({"time": "2025-07-10T09:30:00Z", "DeviceId": device, "sensor1": 1.0})


def test_poll_source_spreads_devices_and_retries(spark):
    spark.dataSource.register(device_api.with_transport(FakeDevices()))
    rows = (
        spark.read.format("device_poll").option("base_url", "http://devices.invalid/api")
        .option("device_ids", "1-20").option("partitions", "4").load().collect()
    )
    by_device = {}
    for r in rows:
        by_device.setdefault(r.device_id, []).append(r)
    assert len(by_device[13]) == 3 and all(r.status_code is None for r in by_device[13])
    assert [r.attempt for r in by_device[2]] == [1, 2]
    assert all(len(v) == 1 for d, v in by_device.items() if d not in (2, 13))


class RecordingPost:
    """A made-up webhook that fails for one message."""

    def __call__(self, url, payload, timeout):
        if "FAIL" in payload["text"]:
            raise ConnectionError("refused")
        return 200


def test_webhook_delivery_records_every_outcome(spark):
    msgs = spark.createDataFrame(
        [(0, i, f"alert {i}" + (" FAIL" if i == 3 else "")) for i in range(6)],
        "kafka_partition int, kafka_offset bigint, text string",
    )
    out = webhook.deliver(msgs, "http://hook.invalid", post=RecordingPost(), max_per_second=1000, partitions=2)
    rows = {r.kafka_offset: r for r in out.collect()}
    assert len(rows) == 6 and rows[3].status is None and rows[3].error
    assert all(rows[i].status == 200 for i in (0, 1, 2, 4, 5))


def test_exposition_text_has_headers(spark, sf0001):
    root = _fresh()
    exports.write_exposition(jobs.gauge_exposition(spark, sf0001), f"{root}/metrics")
    lines = [r.value for r in spark.read.text(f"{root}/metrics").collect()]
    assert any(line.startswith("# TYPE fms_sensor1 gauge") for line in lines)
    assert any(line.startswith('fms_sensor1{device="') for line in lines)


def test_polling_stream_publishes_rounds(spark):
    import time

    from millstream.plans.polling import start_polling
    from millstream.sinks.topics import TopicTarget

    root = _fresh()
    source = device_api.with_transport(FakeDevices())
    query = start_polling(
        spark, "http://devices.invalid/api", TopicTarget(topic="sensors", path=f"{root}/topic"),
        f"{root}/checkpoint", f"{root}/failures", source=source,
        options={"device_ids": "1-20", "partitions": "4", "round_seconds": "1"},
        trigger={"processingTime": "1 second"},
    )
    try:
        deadline = time.time() + 90
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
            time.sleep(1)
    finally:
        query.stop()
    published = spark.read.schema("key string, value string").parquet(f"{root}/topic").collect()
    assert published and {r.key for r in published} == {str(d) for d in range(1, 21) if d != 13}
    assert all('"collected_at": "' in r.value for r in published)
    failed = spark.read.parquet(f"{root}/failures").collect()
    assert {r.device_id for r in failed} == {13}


def test_command_line_runs_a_job(spark, sf0001):
    from millstream.__main__ import available_jobs, main

    assert {"hourly_error_summary", "word_count", "hourly_summary_job"} <= set(available_jobs())
    out = f"{_fresh()}/result"
    main(["hourly_summary_job", sf0001, out, "--param", "hour=2025071012"])
    assert spark.read.parquet(out).columns[:2] == ["DeviceId", "year"]


def test_classified_hour_scan_prunes_partitions(spark, sf0001):
    import contextlib
    import io

    from millstream.sinks.tables import write_classified
    from millstream.sources.tables import classified_hour_scan

    table = f"{_fresh()}/classified"
    write_classified(jobs.classified_readings(spark, sf0001), table)
    one = classified_hour_scan(spark, table, 2025, "07", "10", "12", status="ALERT")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        one.explain()
    # The hour and status predicates reach the scan as partition filters (the listing is truncated).
    assert "PartitionFilters: [isnotnull(year#" in out.getvalue()
    expected = jobs.select_hour(spark, sf0001, "2025071012").where("status = 'ALERT'").count()
    assert one.count() == expected
    assert classified_hour_scan(spark, f"{_fresh()}/missing", 2025, "07", "10", "12").count() == 0


def test_command_line_passes_lists_and_numbers(spark, sf0001):
    from millstream.__main__ import main

    out = f"{_fresh()}/hours"
    main(["summary_overwrite_sink", sf0001, out, "--param", "hours=2025070300,2025070301"])
    hours = {(r.day, r.hour) for r in spark.read.parquet(out).select("day", "hour").distinct().collect()}
    assert hours <= {("03", "00"), ("03", "01")}
    out = f"{_fresh()}/preview"
    main(["hour_preview", sf0001, out, "--param", "rows=5"])
    assert spark.read.parquet(out).count() <= 5


def test_kafka_shaped_rows_normalise_and_publish_to_parquet(spark):
    from datetime import datetime

    from millstream.sinks.topics import TopicTarget, publish
    from millstream.sources.topics import _normalise, with_text_key

    # Made-up broker records in the Kafka source's column layout.
    raw = spark.createDataFrame(
        [(b"7", b'{"DeviceId": 7}', "sensors", 3, 41, datetime(2025, 7, 10, 9, 30), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    rows = with_text_key(_normalise(raw)).collect()
    assert (rows[0].kafka_partition, rows[0].kafka_offset, rows[0].key) == (3, 41, "7")

    path = f"{_fresh()}/topic"
    target = TopicTarget(topic="sensors", path=path)
    publish(spark.createDataFrame([("7", '{"DeviceId": 7}')], "key string, value string"), target)
    assert spark.read.parquet(path).count() == 1
    opts = TopicTarget(topic="sensors", bootstrap="broker:9092").producer_options()
    assert opts["kafka.bootstrap.servers"] == "broker:9092" and opts["topic"] == "sensors"


def test_rerun_of_an_hour_that_became_empty_replaces_it(spark, sf0001):
    root = _fresh()
    targets = hourly.SummaryTargets(table=f"{root}/summary")
    classified = jobs.stored_classified(spark, sf0001)
    assert hourly.hourly_summary_job(spark, classified, targets, "2025071012").count() > 0
    hourly.hourly_summary_job(spark, classified, targets, "2025070300")
    assert hourly.hourly_summary_job(spark, f"{root}/no-readings", targets, "2025071012").count() == 0
    assert hourly.summary_hour_rows(spark, targets.table, "2025070300").count() > 0


def test_stored_hour_scan_reads_one_status_or_all(spark, sf0001):
    whole = jobs.status_hour_scan(spark, sf0001)
    expected = jobs.select_hour(spark, sf0001)
    assert whole.select(*expected.columns).exceptAll(expected).isEmpty() and whole.count() == expected.count() > 0
    parts = [jobs.status_hour_scan(spark, sf0001, status=s).count() for s in ("NORMAL", "ALERT", "CHECK")]
    assert sum(parts) == whole.count()
    with pytest.raises(ValueError):
        jobs.status_hour_scan(spark, sf0001, status="OTHER")
