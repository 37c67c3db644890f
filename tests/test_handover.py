"""The hand-over files are valid JSON documents, and a missing one leaves out only its own gauges."""

from __future__ import annotations

import glob
import json
import tempfile

from millstream import jobs
from millstream.operators.hours import parse_hour_key
from millstream.plans import handover, hourly
from millstream.sinks.exports import write_json_array, write_json_object


def written(path: str):
    [part] = glob.glob(f"{path}/part-*")
    with open(part, encoding="utf-8") as file:
        return json.load(file)


def test_files_hold_one_array_and_one_object(spark, odd):
    root = tempfile.mkdtemp(prefix="handover-test-", dir="/tmp")
    rows = hourly.classified_hours(jobs.raw_readings(spark, odd), [parse_hour_key("2025071012")])
    handover.write_handover(rows, f"{root}/readings", f"{root}/figures")
    readings, figures = written(f"{root}/readings"), written(f"{root}/figures")
    assert len(readings) == rows.count() > 1
    assert sum(f["total_count"] for f in figures.values()) == rows.where("DeviceId is not null").count()

    both = handover.handover_gauges(spark, f"{root}/readings", f"{root}/figures").collect()
    measured = handover.handover_gauges(spark, f"{root}/readings", f"{root}/missing").collect()
    summarised = handover.handover_gauges(spark, f"{root}/missing", f"{root}/figures").collect()
    assert measured and summarised and sorted(measured + summarised) == sorted(both)
    assert {r.metric.endswith("_summary") for r in summarised} == {True}


def test_empty_documents_and_keys_with_quotes(spark):
    root = tempfile.mkdtemp(prefix="handover-test-", dir="/tmp")
    rows = spark.createDataFrame([('a"]', 1), ("b", 2)], "name string, n int")
    write_json_object(rows, "name", f"{root}/two")
    assert written(f"{root}/two") == {'a"]': {"n": 1}, "b": {"n": 2}}
    write_json_array(rows.limit(0), f"{root}/none")
    write_json_object(rows.limit(0), "name", f"{root}/nobody")
    assert written(f"{root}/none") == [] and written(f"{root}/nobody") == {}
