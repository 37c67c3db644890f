"""Every job with a reference statement returns the same rows as DuckDB over the same tables.

Run on the sf0.001 tables and on the odd copy, which carries NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from millstream import jobs
from millstream.operators import alerts, device_history, gauges, messages, ordering, outliers, polling, quality, silence, summary, text
from millstream.plans import handover, hourly

from .conftest import assert_same_rows, oracle

CASES = {
    "fill_defaults": (jobs.fill_defaults, quality.FILL_DEFAULTS_SQL),
    "parse_event_time": (jobs.parse_event_time, quality.PARSE_EVENT_TIME_SQL),
    "derive_metrics": (jobs.derive_metrics, quality.DERIVE_METRICS_SQL),
    "time_partitions": (jobs.time_partitions, quality.TIME_PARTITIONS_SQL),
    "key_validity": (jobs.key_validity, quality.KEY_VALIDITY_SQL),
    "range_validity": (jobs.range_validity, quality.RANGE_VALIDITY_SQL),
    "classify_status": (jobs.classify_status, quality.CLASSIFY_STATUS_SQL),
    "classify_status_strict": (jobs.classify_status_strict, quality.CLASSIFY_STATUS_STRICT_SQL),
    "route_by_status": (jobs.route_by_status, quality.ALERT_READINGS_SQL),
    "summary_input": (jobs.summary_input, summary.SUMMARY_INPUT_SQL),
    "device_error_counts": (jobs.device_error_counts, summary.DEVICE_ERROR_COUNTS_SQL),
    "hourly_error_summary": (jobs.hourly_error_summary, summary.HOURLY_ERROR_SUMMARY_SQL),
    "hourly_error_summary_strict": (jobs.hourly_error_summary_strict, summary.HOURLY_ERROR_SUMMARY_STRICT_SQL),
    "status_counts_by_hour": (jobs.status_counts_by_hour, summary.STATUS_COUNTS_BY_HOUR_SQL),
    "status_partition_counts": (jobs.status_partition_counts, summary.STATUS_PARTITION_COUNTS_SQL),
    "summary_rerun_hours": (jobs.summary_rerun_hours, summary.SUMMARY_RERUN_HOURS_SQL),
    "rerun_late_hours": (jobs.rerun_late_hours, summary.RERUN_LATE_HOURS_SQL),
    "device_silence_watch": (jobs.device_silence_watch, silence.DEVICE_SILENCE_WATCH_SQL),
    "handover_gauges": (jobs.handover_gauges, handover.HANDOVER_GAUGES_SQL),
    "select_hour": (jobs.select_hour, hourly.SELECT_HOUR_SQL),
    "status_hour_check": (jobs.status_hour_check, hourly.STATUS_HOUR_CHECK_SQL),
    "hourly_summary_job": (jobs.hourly_summary_job, hourly.HOURLY_SUMMARY_JOB_SQL),
    "summary_hour_scan": (jobs.summary_hour_scan, hourly.SUMMARY_HOUR_SCAN_SQL),
    "summary_overwrite_sink": (jobs.summary_overwrite_sink, hourly.SUMMARY_OVERWRITE_SQL),
    "summary_json_export": (jobs.summary_json_export, hourly.SUMMARY_JSON_EXPORT_SQL),
    "latest_gauges": (jobs.latest_gauges, gauges.LATEST_GAUGES_SQL),
    "latest_summary_gauges": (jobs.latest_summary_gauges, gauges.LATEST_SUMMARY_GAUGES_SQL),
    "gauge_rows": (jobs.gauge_rows, gauges.GAUGE_ROWS_SQL),
    "snapshot_rows": (jobs.snapshot_rows, ordering.SNAPSHOT_ROWS_SQL),
    "text_source": (jobs.text_source, text.TEXT_SOURCE_SQL),
    "word_count": (jobs.word_count, text.WORD_COUNT_SQL),
    "word_count_ascii": (jobs.word_count_ascii, text.WORD_COUNT_ASCII_SQL),
    "word_count_text_output": (jobs.word_count_text_output, text.WORD_COUNT_TEXT_OUTPUT_SQL),
    "silence_alerts": (jobs.silence_alerts, silence.SILENCE_ALERTS_SQL),
    "http_poll_source": (jobs.http_poll_source, polling.HTTP_POLL_SOURCE_SQL),
    "export_gauges": (jobs.export_gauges, gauges.EXPORT_GAUGES_SQL),
    "gauge_exposition": (jobs.gauge_exposition, gauges.GAUGE_EXPOSITION_SQL),
    "notify_alerts": (jobs.notify_alerts, alerts.NOTIFY_ALERTS_SQL),
    "sensor_topic_source": (jobs.sensor_topic_source, messages.SENSOR_TOPIC_SOURCE_SQL),
    "require_fields": (jobs.require_fields, messages.REQUIRE_FIELDS_SQL),
    "iso_time_filter": (jobs.iso_time_filter, messages.ISO_TIME_FILTER_SQL),
    "decode_alert_messages": (jobs.decode_alert_messages, messages.DECODE_ALERT_MESSAGES_SQL),
    "ingest_gate_decisions": (jobs.ingest_gate_decisions, messages.INGEST_GATE_DECISIONS_SQL),
    "decode_sensor_messages": (jobs.decode_sensor_messages, messages.DECODE_SENSOR_MESSAGES_SQL),
    "raw_file_stream": (jobs.raw_file_stream, quality.RAW_READINGS_SQL),
    "stream_latest_gauges": (jobs.stream_latest_gauges, gauges.LATEST_GAUGES_SQL),
    "ingest_reject_report": (jobs.ingest_reject_report, messages.INGEST_REJECT_REPORT_SQL),
    "quarantine_table": (jobs.quarantine_table, messages.QUARANTINE_TABLE_SQL),
    "coerce_types": (jobs.coerce_types, messages.COERCE_TYPES_SQL),
    "second_buckets": (jobs.second_buckets, messages.SECOND_BUCKETS_SQL),
    "raw_partition_counts": (jobs.raw_partition_counts, messages.RAW_PARTITION_COUNTS_SQL),
    "end_to_end_hourly_summary": (jobs.end_to_end_hourly_summary, messages.END_TO_END_HOURLY_SUMMARY_SQL),
    "poll_failures": (jobs.poll_failures, polling.POLL_FAILURES_SQL),
    "status_changes": (jobs.status_changes, device_history.STATUS_CHANGES_SQL),
    "device_health_daily": (jobs.device_health_daily, device_history.DEVICE_HEALTH_DAILY_SQL),
    "hourly_measure_stats": (jobs.hourly_measure_stats, device_history.HOURLY_MEASURE_STATS_SQL),
    "rule_change_impact": (jobs.rule_change_impact, device_history.RULE_CHANGE_IMPACT_SQL),
    "unusual_readings": (jobs.unusual_readings, outliers.UNUSUAL_READINGS_SQL),
    "data_quality_report": (jobs.data_quality_report, device_history.DATA_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables), oracle(tables, sql))


def test_silence_per_device_matches_reference_sql(spark, sf0001, odd):
    """Per gap, the alerts are an arithmetic sequence, so count, first and last pin them down exactly."""
    from pyspark.sql import functions as F

    for tables in (sf0001, odd):
        got = jobs.silence_alerts_per_device(spark, tables).groupBy("device", "silent_since").agg(
            F.count(F.lit(1)).alias("n"), F.min("alert_at").alias("first"), F.max("alert_at").alias("last")
        )
        sql = f"""SELECT device, silent_since, CAST(count(*) AS BIGINT) AS n, min(alert_at) AS first,
          max(alert_at) AS last FROM ({silence.SILENCE_ALERTS_PER_DEVICE_SQL}) AS s GROUP BY device, silent_since"""
        assert_same_rows(got, oracle(tables, sql))


def _decoded(rows, value_col="value", drop=()):
    import json
    import math

    def norm(v):
        if isinstance(v, float) and math.isnan(v) or v == "NaN":
            return "NaN"
        return v

    out = []
    for r in rows:
        body = {k: norm(v) for k, v in json.loads(r[value_col]).items() if k not in drop}
        rest = tuple((k, r[k]) for k in sorted(r) if k != value_col)
        out.append((rest, tuple(sorted(body.items()))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_json_values_match_reference_sql_by_decoded_fields(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = jobs.encode_reading(spark, tables).toArrow().to_pylist()
    assert _decoded(got) == _decoded(oracle(tables, messages.ENCODE_READING_SQL))
    got = jobs.poll_devices_to_topic(spark, tables).toArrow().to_pylist()
    want = oracle(tables, polling.POLL_DEVICES_TO_TOPIC_SQL)
    assert _decoded(got, drop=("collected_at",)) == _decoded(want, drop=("collected_at",))


def test_published_alerts_match_reference_sql_by_decoded_fields(spark, sf0001):
    got = jobs.publish_alert_stream(spark, sf0001).toArrow().to_pylist()
    want = oracle(sf0001, messages.PUBLISH_ALERT_STREAM_SQL)
    assert _decoded(got, drop=("event_time",)) == _decoded(want, drop=("event_time",))
