"""The ingest gate, coercion and alert rendering against brute-force Python over whole topics."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from millstream import jobs

from . import brute


def _messages(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _by_offset(df, columns):
    return {(r["kafka_partition"], r["kafka_offset"]): tuple(r[c] for c in columns) for r in df.toArrow().to_pylist()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_gate_decisions_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = _by_offset(jobs.ingest_gate_decisions(spark, tables), ["reject_reason"])
    for m in _messages(tables, "sensor_messages"):
        key = (m["kafka_partition"], m["kafka_offset"])
        assert got[key] == (brute.reject_reason(m["value"]),), (key, m["value"][:300])


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_coerce_types_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    longs = ["DeviceId", "motor1", "motor2", "motor3"]
    doubles = ["sensor1", "sensor2", "sensor3"]
    got = _by_offset(jobs.coerce_types(spark, tables), longs + doubles)
    expected = {}
    for m in _messages(tables, "sensor_messages"):
        obj = brute.decode(m["value"])
        if obj is not None:
            expected[(m["kafka_partition"], m["kafka_offset"])] = tuple(
                [brute.to_long(obj.get(n)) for n in longs] + [brute.to_double(obj.get(n)) for n in doubles]
            )
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert all(_same(a, b) for a, b in zip(got[key], want)), (key, got[key], want)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_landed_plus_quarantined_cover_every_message(spark, request, folder):
    tables = request.getfixturevalue(folder)
    landed = jobs.landed_readings(spark, tables).select("kafka_partition", "kafka_offset")
    held = jobs.quarantine_table(spark, tables).select("kafka_partition", "kafka_offset")
    total = jobs.sensor_messages(spark, tables).count()
    assert landed.count() + held.count() == total
    assert landed.intersect(held).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_alert_messages_print_like_the_notifier(spark, request, folder):
    tables = request.getfixturevalue(folder)
    cols = ["device", "sensors", "motors", "is_fail", "at"]
    got = _by_offset(jobs.notify_alerts(spark, tables), cols)
    expected = {}
    for m in _messages(tables, "alert_messages"):
        parts = brute.alert_parts(m["value"])
        if parts is not None:
            expected[(m["kafka_partition"], m["kafka_offset"])] = parts
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key] == want, (key, got[key], want)


def test_alert_text_has_six_lines(spark, sf0001):
    for row in jobs.notify_alerts(spark, sf0001).select("text").limit(50).collect():
        assert len(row.text.split("\n")) == 6


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_decoded_keys_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = _by_offset(jobs.decode_sensor_messages(spark, tables), ["is_object", "keys"])
    for m in _messages(tables, "sensor_messages"):
        obj = brute.decode(m["value"])
        want = (obj is not None, list(obj.keys()) if obj is not None else None)
        key = (m["kafka_partition"], m["kafka_offset"])
        assert (got[key][0], got[key][1]) == want, (key, got[key], want)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_required_fields_and_iso_filter_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    kept = {(r.kafka_partition, r.kafka_offset) for r in jobs.require_fields(spark, tables).collect()}
    timed = {(r.kafka_partition, r.kafka_offset) for r in jobs.iso_time_filter(spark, tables).collect()}
    want_kept, want_timed = set(), set()
    for m in _messages(tables, "sensor_messages"):
        obj = brute.decode(m["value"])
        key = (m["kafka_partition"], m["kafka_offset"])
        if obj is not None and "time" in obj and "DeviceId" in obj:
            want_kept.add(key)
        if obj is not None and "time" in obj and brute.is_iso(obj["time"]):
            want_timed.add(key)
    assert kept == want_kept
    assert timed == want_timed


def test_end_to_end_summary_matches_brute_gate_then_reference_sql(spark, sf0001, tmp_path):
    """Land with the brute-force gate, classify and summarise with DuckDB, compare with the Spark job."""
    import duckdb
    import pyarrow as pa

    from millstream.operators import summary

    rows = []
    for m in _messages(sf0001, "sensor_messages"):
        if brute.reject_reason(m["value"]) is None:
            obj = brute.decode(m["value"])
            fail = obj.get("isFail")
            stamp = obj.get("collected_at")
            rows.append({
                "time": obj["time"], "DeviceId": brute.to_long(obj["DeviceId"]),
                **{s: brute.to_double(obj[s]) for s in ("sensor1", "sensor2", "sensor3")},
                **{k: brute.to_long(obj[k]) for k in ("motor1", "motor2", "motor3")},
                "isFail": fail if isinstance(fail, bool) else None,
                "collected_at": stamp if isinstance(stamp, str) else None,
            })
    schema = pa.schema([
        ("time", pa.string()), ("DeviceId", pa.int64()), ("sensor1", pa.float64()), ("sensor2", pa.float64()),
        ("sensor3", pa.float64()), ("motor1", pa.int64()), ("motor2", pa.int64()), ("motor3", pa.int64()),
        ("isFail", pa.bool_()), ("collected_at", pa.string()),
    ])
    landed = pa.Table.from_pylist(rows, schema=schema)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("raw_readings", landed)
    expected = con.sql(summary.HOURLY_ERROR_SUMMARY_SQL).to_arrow_table().to_pylist()
    from .conftest import assert_same_rows

    assert_same_rows(jobs.end_to_end_hourly_summary(spark, sf0001), expected)


def test_polled_readings_keep_the_body_and_add_the_stamp(spark, sf0001):
    import json

    rows = jobs.poll_devices_to_topic(spark, sf0001, clock="2025-07-10T18:30:00.000001").collect()
    bodies = {}
    for r in pq.read_table(f"{sf0001}/poll_responses.parquet").to_pylist():
        bodies[(r["round_id"], r["device_id"], r["attempt"])] = r["body"]
    assert rows
    for r in rows:
        body = json.loads(bodies[(r.round_id, r.device_id, r.attempt)])
        value = json.loads(r.value)
        assert value.pop("collected_at") == "2025-07-10T18:30:00.000001"
        assert value == body
        assert r.key == str(body["DeviceId"])


def test_decoder_rejects_text_after_the_object(spark):
    from pyspark.sql import functions as F

    from millstream.functions import json as J

    long_note = "x}{" * 4000  # a made-up long note holding brace pairs inside a string
    values = ['{"a":1}{"b":2}', '{"a":1}\n{"b":{}}', '{"a":"}{"}', '{"a":{"b":[{},{}]}}', '{"note":"' + long_note + '"}',
              '{"a": INF}', '{"a": -INF}', '{"a": +Infinity}', '{"a": "INF"}', '{"a": Infinity, "b": -Infinity, "c": NaN}']
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.ok for r in df.select(J.decode_object(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [False, False, True, True, True, False, False, False, True, True]
