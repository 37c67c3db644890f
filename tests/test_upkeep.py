"""Changes of whole tables: ingest, replay and merging survive a stop at any point and repeat nothing."""

from __future__ import annotations

import glob
import json
import tempfile
from datetime import datetime

import pytest

from millstream.operators import messages as M
from millstream.plans import upkeep
from millstream.sinks import changes
from millstream.sources.tables import read_raw_readings
from millstream.streaming import queries as Q

READING = {"time": "2025-07-10T09:30:00Z", "DeviceId": 7, "sensor1": 1.0, "sensor2": 2.0, "sensor3": 3.0, "motor1": 1, "motor2": 2, "motor3": 3, "isFail": False}


def topic(spark):
    """Messages made up for these tests: good ones over several minutes, and ones with missing or wrong motors."""
    bodies = [READING | {"time": f"2025-07-10T09:{m:02d}:00Z", "DeviceId": m} for m in range(10, 16)]
    bodies += [{k: v for k, v in READING.items() if k != "motor1"}, READING | {"motor3": None}]
    bodies += [{k: v for k, v in READING.items() if k != "motor1"} | {"motor2": "fast"}, READING | {"time": "never"}]
    rows = [(0, i, datetime(2025, 7, 10), b"7", json.dumps(b).encode()) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows + [(0, 99, datetime(2025, 7, 10), None, b"{")], "kafka_partition int, kafka_offset long, kafka_ts timestamp, key binary, value binary")


def offsets(spark, path):
    return sorted(r[0] for r in spark.read.parquet(path).select("kafka_offset").collect())


class Stopped(Exception):
    pass


def stop_after(monkeypatch, moves: int):
    """Lets the given number of file moves pass, then fails as a killed job would."""
    real, left = changes._Files.move, [moves]
    monkeypatch.setattr(changes, "_AT_ONCE", 1)

    def move(self, source, target):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        real(self, source, target)

    monkeypatch.setattr(changes._Files, "move", move)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="upkeep-test-", dir="/tmp")


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_ingest_stopped_between_its_tables_loses_and_repeats_nothing(spark, root, monkeypatch, moves):
    topic(spark).write.parquet(f"{root}/topic")
    paths = Q.IngestPaths(raw=f"{root}/raw", quarantine=f"{root}/quarantine", checkpoint=f"{root}/checkpoint")
    with monkeypatch.context() as patched:
        stop_after(patched, moves)
        with pytest.raises(Exception):
            Q.drain(Q.start_ingest(Q.topic_stream(spark, f"{root}/topic"), paths, Q.DRAIN))
    for _ in range(2):
        Q.drain(Q.start_ingest(Q.topic_stream(spark, f"{root}/topic"), paths, Q.DRAIN))
    assert offsets(spark, paths.raw) == [0, 1, 2, 3, 4, 5]
    assert offsets(spark, paths.quarantine) == [6, 7, 8, 9, 99]


@pytest.mark.parametrize("moves", [1, 2, 3, 4, None])
def test_replay_moves_passing_messages_once(spark, root, monkeypatch, moves):
    raw, held = f"{root}/raw", f"{root}/quarantine"
    M.quarantined_rows(M.gate(topic(spark))).write.parquet(held)
    same = upkeep.replay_quarantine(spark, raw, held, ()).collect()
    assert len(same) == 5 and all(r.old_reason == r.new_reason and not r.lands for r in same)
    if moves is not None:
        with monkeypatch.context() as patched:
            stop_after(patched, moves)
            with pytest.raises(Stopped):
                upkeep.replay_quarantine(spark, raw, held, ("motor1", "motor2", "motor3"))
    found = {r.kafka_offset: (r.old_reason, r.new_reason, r.lands) for r in upkeep.replay_quarantine(spark, raw, held, ("motor1", "motor2", "motor3")).collect()}
    left = {8: ("bad_motor1", "bad_motor2", False), 9: ("bad_time", "bad_time", False), 99: ("malformed_json", "malformed_json", False)}
    if moves is None:
        assert found == left | {6: ("bad_motor1", None, True), 7: ("bad_motor3", None, True)}
    assert offsets(spark, raw) == [6, 7]
    assert {r.kafka_offset: r.reject_reason for r in spark.read.parquet(held).collect()} == {i: new for i, (_, new, _) in left.items()}


@pytest.mark.parametrize("moves", [3, None])
def test_merging_keeps_rows_and_hides_merged_files_from_streams(spark, root, monkeypatch, moves):
    raw = f"{root}/raw"
    readings = M.landed_rows(M.gate(topic(spark)))
    for _ in range(3):
        readings.write.mode("append").partitionBy("year", "month", "day", "hour", "minute").parquet(raw)
    before = sorted(map(str, read_raw_readings(spark, raw).collect()))

    def follow():
        Q.drain(Q.start_raw_copy(Q.raw_file_stream(spark, raw), f"{root}/copy", f"{root}/checkpoint"))
        return spark.read.parquet(f"{root}/copy").count()

    assert follow() == 18
    if moves:
        with monkeypatch.context() as patched:
            stop_after(patched, moves)
            with pytest.raises(Stopped):
                upkeep.compact_raw(spark, raw)
    for _ in range(2):
        upkeep.compact_raw(spark, raw)
        assert sorted(map(str, read_raw_readings(spark, raw).collect())) == before
    assert len(glob.glob(f"{raw}/year=*/**/*.parquet", recursive=True)) == 6
    assert follow() == 18
    readings.limit(1).write.mode("append").partitionBy("year", "month", "day", "hour", "minute").parquet(raw)
    assert follow() == 19


def test_a_change_leaves_one_file_in_each_folder_however_many_tasks_its_rows_come_from(spark, root):
    rows = spark.range(0, 120, 1, 6).selectExpr("id", "id % 4 as part")
    changes.change_once(spark, f"{root}/home", "first", [changes.Addition(rows, f"{root}/table", ("part",))])
    assert len(glob.glob(f"{root}/table/part=*/*.parquet")) == 4
    assert spark.read.parquet(f"{root}/table").count() == 120
