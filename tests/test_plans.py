"""Physical plans: no Python in the core paths, pruned scans, one shuffle where one suffices."""

from __future__ import annotations

import contextlib
import io

import pytest

from millstream import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "hourly_error_summary", "classify_status", "ingest_gate_decisions", "end_to_end_hourly_summary",
    "latest_gauges", "export_gauges", "notify_alerts", "silence_alerts", "word_count", "poll_failures",
])
def test_core_paths_stay_on_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_reads_only_needed_columns_and_shuffles_once(spark, sf0001):
    plan = _plan(jobs.hourly_error_summary(spark, sf0001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "collected_at" not in read_schema
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_export_gauges_scans_raw_once(spark, sf0001):
    plan = _plan(jobs.export_gauges(spark, sf0001))
    assert plan.count("FileScan parquet") == 1


def test_hours_of_the_classified_table_are_read_from_their_partitions(spark, sf0001):
    from millstream.operators.hours import parse_hour_key, select_hours
    from millstream.plans.hourly import stored_hours_summary

    table = jobs.stored_classified(spark, sf0001)
    one = [parse_hour_key("2025071012")]
    plan = _plan(stored_hours_summary(spark, table, one))
    assert "PartitionFilters: [" in plan and "concat(lpad" in plan.split("PartitionFilters: [")[1].split("]")[0]
    read = jobs.read_classified(spark, table)
    files = {r[0] for r in select_hours(read, one).select("_metadata.file_path").distinct().collect()}
    assert files and all("/month=07/day=10/hour=12/" in f for f in files)
    many = [one[0].shifted(h) for h in range(1000)]
    assert stored_hours_summary(spark, table, many).count() > stored_hours_summary(spark, table, one).count() > 0


def test_outlier_sums_are_worked_out_after_the_shuffle(spark, sf0001):
    plan = _plan(jobs.unusual_readings(spark, sf0001))
    assert plan.count("Exchange") == 1
    below = plan.split("Exchange")[1]
    assert "decimal" not in below and "sign" not in below
