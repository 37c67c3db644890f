"""Classifier edge cases on readings built here, in both NULL policies."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from millstream.operators import quality, summary
from millstream.rules import DEFAULT_RULES, STRICT_RULES
from millstream.schemas import READING_SCHEMA

# A made-up reading in the shape devices send; each case below changes a few of its fields.
BASE = {
    "time": "2025-07-10T09:30:00Z", "DeviceId": 42,
    "sensor1": 24.5, "sensor2": 60.1, "sensor3": 95.0,
    "motor1": 1200, "motor2": 1000, "motor3": 1500,
    "isFail": False, "collected_at": "2025-07-10T18:30:00.000001",
}

# (change from the base reading, default status, strict status)
CASES = [
    ({}, "NORMAL", "NORMAL"),
    ({"DeviceId": 100, "sensor1": 100.0, "sensor2": 100.0, "sensor3": 150.0,
      "motor1": 2000, "motor2": 1500, "motor3": 1800}, "NORMAL", "NORMAL"),
    ({"DeviceId": 1, "sensor1": 0.0, "sensor2": 0.0, "sensor3": 0.0,
      "motor1": 0, "motor2": 0, "motor3": 0}, "NORMAL", "NORMAL"),
    ({"sensor3": 150.01}, "ALERT", "ALERT"),
    ({"motor2": -1}, "ALERT", "ALERT"),
    ({"sensor1": math.nan}, "ALERT", "ALERT"),
    ({"isFail": True}, "ALERT", "ALERT"),
    ({"DeviceId": 0}, "CHECK", "CHECK"),
    ({"DeviceId": 101, "isFail": True}, "CHECK", "CHECK"),
    ({"time": "not-a-time"}, "CHECK", "CHECK"),
    ({"time": "2025-07-10T09:30:00"}, "CHECK", "CHECK"),
    ({"time": "2025-07-10T09:30:00.123Z"}, "CHECK", "CHECK"),
    ({"time": "2025-07-10T09:30:00+09:00"}, "CHECK", "CHECK"),
    ({"time": "2025-07-10 09:30:00Z"}, "CHECK", "CHECK"),
    ({"time": "20250710T093000Z"}, "CHECK", "CHECK"),
    ({"time": "2025-02-30T09:30:00Z"}, "CHECK", "CHECK"),
    ({"time": "2025-07-10T09:30:00+0900"}, "NORMAL", "NORMAL"),
    ({"time": "2025-07-10T09:30:00-03"}, "NORMAL", "NORMAL"),
    ({"motor1": None}, "NORMAL", "NORMAL"),
    ({"isFail": None}, "NORMAL", "NORMAL"),
    ({"sensor1": None}, "NORMAL", "CHECK"),
    ({"sensor1": None, "sensor2": 101.0}, "ALERT", "CHECK"),
    ({"DeviceId": None}, "NORMAL", "CHECK"),
    ({"DeviceId": None, "time": None}, "CHECK", "CHECK"),
]


def _frame(spark, changes):
    rows = [{**BASE, **change} for change in changes]
    return spark.createDataFrame([tuple(r[f.name] for f in READING_SCHEMA) for r in rows], READING_SCHEMA)


@pytest.mark.parametrize("rules,column", [(DEFAULT_RULES, 1), (STRICT_RULES, 2)])
def test_status_cases(spark, rules, column):
    df = _frame(spark, [c[0] for c in CASES]).withColumn("_i", F.monotonically_increasing_id())
    got = [r.status for r in quality.classify(df, rules).orderBy("_i").collect()]
    assert got == [c[column] for c in CASES]


def test_derived_columns(spark):
    rows = quality.classify(_frame(spark, [{}, {"motor1": None}, {"sensor1": None},
                                           {"time": "2025-07-10T09:30:00+0900"}])).collect()
    assert rows[0].motor_total == 3700 and rows[1].motor_total == 2500
    assert rows[2].sensor_avg is None
    assert (rows[3].year, rows[3].month, rows[3].day, rows[3].hour, rows[3].minute) == (2025, "07", "10", "00", "30")


def test_recorded_snapshot_averages(spark):
    """Averages and totals of three recorded snapshot rows, compared exactly (order of addition matters)."""
    changes = [
        {"DeviceId": 2, "sensor1": 74.25, "sensor2": 87.2, "sensor3": 72.03, "motor1": 1172, "motor2": 810, "motor3": 1087},
        {"DeviceId": 4, "sensor1": 80.85, "sensor2": 96.31, "sensor3": 82.52, "motor1": 1026, "motor2": 937, "motor3": 1177},
        {"DeviceId": 2, "sensor1": 82.92, "sensor2": 85.8, "sensor3": 78.41, "motor1": 1194, "motor2": 954, "motor3": 1240},
    ]
    rows = quality.classify(_frame(spark, changes)).collect()
    assert [r.sensor_avg for r in rows] == [77.82666666666667, 86.56, 82.37666666666667]
    assert [r.motor_total for r in rows] == [3069, 3140, 3388]


def test_null_times_give_real_nulls(spark):
    row = quality.classify(_frame(spark, [{"time": "garbage"}])).collect()[0]
    assert (row.year, row.month, row.day, row.hour, row.minute) == (None, None, None, None, None)


def test_statuses_split_the_input_and_errors_never_exceed_totals(spark, sf0001):
    from millstream import jobs

    classified = jobs.classified_readings(spark, sf0001)
    counts = {r.status: r["count"] for r in classified.groupBy("status").count().collect()}
    assert set(counts) <= {"NORMAL", "ALERT", "CHECK"}
    assert sum(counts.values()) == jobs.raw_readings(spark, sf0001).count()
    bad = summary.hourly_error_summary(classified).where("error_count > total_count").count()
    assert bad == 0


def test_repartitioning_changes_nothing(spark, sf0001):
    from millstream import jobs

    a = summary.hourly_error_summary(quality.classify(jobs.raw_readings(spark, sf0001)))
    b = summary.hourly_error_summary(quality.classify(jobs.raw_readings(spark, sf0001).repartition(3, "time")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hours_hold_every_reading(spark, odd):
    """Asked for alone or with all others, an hour has the readings whose parsed time lies in it."""
    from millstream import jobs
    from millstream.operators.hours import parse_hour_key
    from millstream.plans import hourly

    full = jobs.hourly_error_summary(spark, odd)
    keys = sorted({f"{r.year}{r.month}{r.day}{r.hour}" for r in full.select("year", "month", "day", "hour").collect()})
    picked = [parse_hour_key(k) for k in keys]
    pruned = hourly.hour_summary(jobs.raw_readings(spark, odd), picked)
    wanted = {(k.year, f"{k.month:02d}", f"{k.day:02d}", f"{k.hour:02d}") for k in picked}
    expected = full.join(
        spark.createDataFrame(list(wanted), "year int, month string, day string, hour string"),
        ["year", "month", "day", "hour"],
    )
    assert pruned.exceptAll(expected.select(*pruned.columns)).count() == 0
    assert expected.select(*pruned.columns).exceptAll(pruned).count() == 0
    classified = jobs.classified_readings(spark, odd)
    alone = hourly.classified_hours(jobs.raw_readings(spark, odd), [parse_hour_key("2025071422")])
    assert alone.count() == classified.where("date_format(timestamp, 'yyyyMMddHH') = '2025071422'").count() > 0


def test_rules_are_data(spark):
    from millstream.rules import QualityRules

    narrow = QualityRules(
        device_range=(1, 50),
        sensor_ranges=(("sensor1", 0.0, 30.0), ("sensor2", 0.0, 100.0), ("sensor3", 0.0, 150.0)),
    )
    rows = _frame(spark, [{}, {"DeviceId": 60}, {"DeviceId": 10, "sensor1": 24.5}])
    got = [r.status for r in quality.classify(rows, narrow).collect()]
    assert got == ["NORMAL", "CHECK", "NORMAL"]
    wider = QualityRules(sensor_ranges=(("sensor1", 0.0, 20.0), ("sensor2", 0.0, 100.0), ("sensor3", 0.0, 150.0)))
    assert [r.status for r in quality.classify(_frame(spark, [{}]), wider).collect()] == ["ALERT"]
    with pytest.raises(ValueError):
        QualityRules(null_policy="sometimes")
