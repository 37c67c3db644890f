"""Polls become chat messages: every table on the way is filled, and every alert is posted once."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from millstream.operators import messages as M
from millstream.operators import quality
from millstream.operators.polling import readings_to_publish
from millstream.plans.notification import poll_to_notification
from millstream.schemas import POLL_RESPONSE_SCHEMA
from millstream.sources.tables import read_poll_responses, table_path

READING = {"time": "2025-07-10T09:30:00Z", "DeviceId": 7, "sensor1": 20.0, "sensor2": 30.0, "sensor3": 40.0, "motor1": 1, "motor2": 2, "motor3": 3, "isFail": False}


class AcceptingPost:
    """A made-up webhook that accepts every post."""

    def __call__(self, url, payload, timeout):
        return 200


def test_each_step_stores_its_part_and_alerts_are_posted(spark):
    root = tempfile.mkdtemp(prefix="notify-test-", dir="/tmp")
    # Made-up bodies: a good reading, two equal alerts from different rounds, one the gate rejects, and a page that is no reading.
    bodies = [(1, 1, READING), (1, 2, READING | {"sensor1": 500.0, "isFail": None}), (2, 2, READING | {"sensor1": 500.0, "isFail": None}), (1, 3, READING | {"motor1": "fast"})]
    rows = [(i, r, datetime(2025, 7, 10), d, 1, datetime(2025, 7, 10), 200, json.dumps(b)) for i, (r, d, b) in enumerate(bodies)]
    rows.append((9, 1, datetime(2025, 7, 10), 4, 1, datetime(2025, 7, 10), 200, "<html>"))
    found = poll_to_notification(spark.createDataFrame(rows, POLL_RESPONSE_SCHEMA), root, "http://hook.invalid", AcceptingPost(), max_per_second=0).collect()
    assert sorted((r.round_id, r.device_id, r.DeviceId, r.sensor1, r.isFail) for r in found) == [(1, 2, 7, 500.0, False), (2, 2, 7, 500.0, False)]
    assert all(len(r.text.split("\n")) == 6 for r in found)
    counts = {name: spark.read.parquet(f"{root}/{name}").count() for name in ("sensor_topic", "raw", "quarantine", "classified", "alert_topic", "deliveries")}
    assert counts == {"sensor_topic": 4, "raw": 3, "quarantine": 1, "classified": 3, "alert_topic": 2, "deliveries": 2}


def test_alerts_equal_those_of_the_separate_steps(spark, sf0001):
    responses = read_poll_responses(spark, table_path(sf0001, "poll_responses")).where("round_id % 8 = 0")
    found = poll_to_notification(responses, tempfile.mkdtemp(prefix="notify-test-", dir="/tmp") + "/run")
    messages = readings_to_publish(responses).select(
        "round_id", "device_id", F.lit(0).alias("kafka_partition"), F.lit(0).alias("kafka_offset"), F.lit(None).cast("timestamp").alias("kafka_ts"), "key", F.col("value").cast("binary").alias("value")
    )
    expected = quality.classify(M.landed_rows(M.gate(messages), ["round_id", "device_id"])).where("status = 'ALERT'").select(*found.columns[:-1])
    assert found.drop("text").exceptAll(expected).isEmpty() and expected.exceptAll(found.drop("text")).isEmpty() and not found.isEmpty()
