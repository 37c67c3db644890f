"""Silence warnings, hour keys and number text on inputs built here."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millstream.functions.numbers import python_float_text, scrape_value_text
from millstream.operators import silence
from millstream.operators.hours import HourKey, parse_hour_key, previous_hour

T0 = datetime(2025, 7, 10, 23, 59, 0)


def _arrivals(spark, seconds, device=None):
    rows = [(T0 + timedelta(seconds=s), device) for s in seconds]
    return spark.createDataFrame(rows, "arrival timestamp, device string")


def test_gaps_give_expected_alert_counts(spark):
    out = silence.silence_alerts(_arrivals(spark, [0, 30, 61, 152])).collect()
    by_start = {}
    for r in out:
        by_start.setdefault(r.silent_since, []).append(r.alert_at)
    assert {k - T0: len(v) for k, v in by_start.items()} == {timedelta(seconds=30): 1, timedelta(seconds=61): 3}
    assert sorted(by_start[T0 + timedelta(seconds=61)]) == [T0 + timedelta(seconds=61 + 30 * k) for k in (1, 2, 3)]


def test_gaps_across_days_and_equal_arrivals(spark):
    # Arrivals straddle midnight (T0 is 23:59) and repeat; a 31 s gap still fires once.
    out = silence.silence_alerts(_arrivals(spark, [0, 0, 31, 31, 100_000])).collect()
    assert len(out) == 1 + (100_000 - 31 - 1) // 30


def test_per_device_keeps_devices_apart(spark):
    df = _arrivals(spark, [0, 45], "a").unionByName(_arrivals(spark, [10, 20], "b"))
    out = silence.silence_alerts(df, keys=["device"]).collect()
    assert [(r.device, r.alert_at - T0) for r in out] == [("a", timedelta(seconds=30))]


def test_hour_keys():
    assert parse_hour_key("2025071012") == HourKey(2025, 7, 10, 12)
    assert parse_hour_key("2025-07-10-12") == HourKey(2025, 7, 10, 12)
    for bad in ["2025073124", "2025023012", "20250710", "2025-7-10-12", "abcdefghij", ""]:
        with pytest.raises(ValueError):
            parse_hour_key(bad)


def test_previous_hour_in_zone():
    assert previous_hour(datetime(2025, 7, 31, 15, 10), "Asia/Seoul").compact == "2025073123"


def test_python_float_text(spark):
    values = [95.0, 101.94, 1e-05, 1e7, 1e16, 1.5e16, 0.0001, -2.5e-07, 0.0, 123456789.123, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.t for r in df.select(python_float_text(F.col("d")).alias("t")).collect()]
    assert got == [repr(v) for v in values]


def test_scrape_value_text(spark):
    df = spark.createDataFrame([(3069.0,), (15.83,), (float("nan"),)], "d double")
    assert [r.t for r in df.select(scrape_value_text(F.col("d")).alias("t")).collect()] == ["3069.0", "15.83", "NaN"]


def test_scheduled_job_takes_only_compact_keys():
    from millstream.plans.hourly import resolve_hour

    assert resolve_hour("2025071012", compact_only=True).compact == "2025071012"
    with pytest.raises(ValueError):
        resolve_hour("2025-07-10-12", compact_only=True)
