"""The live silence watcher fires by the processing clock while a feed is quiet."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime

from millstream.sinks.webhook import DELIVERY_SCHEMA
from millstream.streaming import silence


def test_watcher_warns_after_silence_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="silence-test-", dir="/tmp")
    spark.createDataFrame([(datetime(2025, 7, 10, 9, 30),)], "arrival timestamp").write.parquet(f"{root}/in/1")
    arrivals = spark.readStream.schema("arrival timestamp").option("recursiveFileLookup", "true").parquet(f"{root}/in")
    warnings = silence.silence_warnings(arrivals, threshold_s=1)
    query = (
        warnings.writeStream.format("memory").queryName("silence_watch_test").outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime="500 milliseconds").start()
    )
    try:
        deadline = time.time() + 60
        rows = []
        while time.time() < deadline and len(rows) < 2:
            time.sleep(1)
            rows = spark.sql("SELECT * FROM silence_watch_test").collect()
    finally:
        query.stop()
    assert len(rows) >= 2
    assert all(r.silent_since == datetime(2025, 7, 10, 9, 30) and r.key == "feed" for r in rows)


class CountingPost:
    """A made-up webhook that accepts every post."""

    def __call__(self, url, payload, timeout):
        return 200


def test_watch_warns_before_the_first_message_and_posts(spark):
    root = tempfile.mkdtemp(prefix="silence-watch-", dir="/tmp")
    os.makedirs(f"{root}/in")
    arrivals = spark.readStream.schema("arrival timestamp").parquet(f"{root}/in")
    query = silence.start_silence_watch(
        spark, arrivals, "http://hook.invalid", f"{root}/checkpoint", f"{root}/deliveries",
        post=CountingPost(), threshold_s=1, trigger={"processingTime": "500 milliseconds"},
    )
    try:
        deadline = time.time() + 60
        sent = 0
        while time.time() < deadline and sent == 0:
            time.sleep(1)
            if os.path.exists(f"{root}/deliveries"):
                done = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{root}/deliveries")
                sent = done.where("status = 200").count()
    finally:
        query.stop()
    assert sent >= 1


def test_each_device_is_watched_and_a_restart_keeps_its_last_arrival(spark):
    root = tempfile.mkdtemp(prefix="device-watch-", dir="/tmp")
    heard = datetime(2025, 7, 10, 9, 30)
    spark.createDataFrame([("1", heard)], "device string, arrival timestamp").write.parquet(f"{root}/in/1")

    def warned(wanted: int) -> dict:
        arrivals = spark.readStream.schema("device string, arrival timestamp").option("recursiveFileLookup", "true").parquet(f"{root}/in")
        stream = arrivals.selectExpr("device", "arrival", "false AS seed").unionByName(silence.seed_rows(spark, ["1", "2"]))
        query = (
            silence.silence_warnings(stream, "device", threshold_s=1).writeStream.format("parquet").option("path", f"{root}/warnings")
            .option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime="500 milliseconds").start()
        )
        try:
            deadline, found = time.time() + 60, {}
            while time.time() < deadline and (len(found) < 2 or min(map(len, found.values())) < wanted):
                time.sleep(1)
                found = {}
                if os.path.exists(f"{root}/warnings/_spark_metadata"):
                    for row in spark.read.schema(silence.OUTPUT_SCHEMA).parquet(f"{root}/warnings").collect():
                        found.setdefault(row.key, []).append(row.silent_since)
        finally:
            query.stop()
        return found

    before = warned(1)
    assert before.keys() == {"1", "2"} and set(before["1"]) == {heard}
    after = warned(len(before["1"]) + len(before["2"]) + 1)
    assert set(after["1"]) == {heard} and set(after["2"]) == set(before["2"])
