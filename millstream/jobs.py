"""Ready-to-run jobs over a folder of telemetry tables.

Each function takes a SparkSession and the folder that holds the tables
(`raw_readings`, `sensor_messages`, `alert_messages`, `poll_responses`,
`text_lines`, one Parquet table each) and returns the job's result as a
DataFrame. Nothing is collected: the caller decides whether to write, count
or show the result. Jobs that keep state (streams, stored summaries) put it in
a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.functions import json as J
from millstream.functions.time import is_iso_datetime
from millstream.operators import alerts as A
from millstream.operators import device_history as D
from millstream.operators import gauges as G
from millstream.operators import messages as M
from millstream.operators import ordering, outliers, quality, summary
from millstream.operators import polling as P
from millstream.operators import silence as S
from millstream.operators import text as T
from millstream.operators.hours import parse_hour_key, previous_hour
from millstream.plans import handover, hourly, notification, upkeep
from millstream.rules import DEFAULT_RULES, STATUSES, STRICT_RULES
from millstream.schemas import (
    CLASSIFIED_COLUMNS,
    HOUR_COLUMNS,
    LANDED_SCHEMA,
    MINUTE_COLUMNS,
    MOTORS,
    RAW_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
    SNAPSHOT_COLUMNS,
    SUMMARY_COLUMNS,
)
from millstream.sinks import exports
from millstream.sinks import tables as sinks
from millstream.sources.tables import (
    classified_hour_scan,
    or_empty,
    read_by_hour,
    read_classified,
    read_poll_responses,
    read_raw_readings,
    read_summary,
    read_text_lines,
    read_topic_table,
    table_path,
)
from millstream.sinks.topics import TopicTarget
from millstream.sources.snapshots import read_batch_snapshot, read_summary_export
from millstream.sources.topics import with_text_key
from millstream.streaming import queries as Q
from millstream.storage import fresh_dir

# The hour the single-hour jobs look at when no hour is given.
DEFAULT_HOUR = "2025071012"
# The fleet's device ids, which are watched from the start.
WATCHED_DEVICES = [str(device) for device in range(1, 101)]


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw readings table."""
    return read_raw_readings(spark, table_path(tables_dir, "raw_readings"))


def classified_readings(spark: SparkSession, tables_dir: str, rules=DEFAULT_RULES) -> DataFrame:
    """Every raw reading classified by `rules` (the lenient NULL policy by default)."""
    return quality.classify(raw_readings(spark, tables_dir), rules)


# --- reading quality -------------------------------------------------------


def audit_stamps(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """Every reading with processed_at, the processing time of this run."""
    stamp = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return raw_readings(spark, tables_dir).select(*READING_COLUMNS, stamp.alias("processed_at"))


def fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten reading columns with NULL motors as 0 and a NULL failure flag as false."""
    return quality.fill_defaults(raw_readings(spark, tables_dir).select(*READING_COLUMNS))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's time string and its strictly parsed instant (NULL when it does not parse)."""
    return quality.with_event_time(raw_readings(spark, tables_dir)).select("time", "timestamp")


def derive_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's sensor average and motor total, motors taken after defaults."""
    filled = quality.fill_defaults(raw_readings(spark, tables_dir))
    return quality.derive_metrics(filled).select("time", "DeviceId", "collected_at", "sensor_avg", "motor_total")


def time_partitions(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Year and two-digit month, day, hour and minute of each reading's event time in `zone`."""
    timed = quality.with_event_time(raw_readings(spark, tables_dir).select("time"))
    return quality.with_time_partitions(timed, zone=zone).select("time", *MINUTE_COLUMNS)


def key_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each reading's device id, event time and failure flag are usable."""
    readings = quality.with_event_time(quality.fill_defaults(raw_readings(spark, tables_dir)))
    return quality.with_validity(readings).select(
        "time", "DeviceId", "collected_at", "valid_device", "valid_time", "valid_isFail"
    )


def range_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sensor and motor value lies in its inclusive range (NaN is outside)."""
    readings = quality.with_event_time(quality.fill_defaults(raw_readings(spark, tables_dir)))
    return quality.with_validity(readings).select(
        "time", "DeviceId", "collected_at",
        "valid_s1", "valid_s2", "valid_s3", "valid_m1", "valid_m2", "valid_m3",
    )


def classify_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NORMAL, ALERT or CHECK for every reading, with three-valued NULL handling."""
    return classified_readings(spark, tables_dir).select("time", "DeviceId", "collected_at", "status")


def classify_status_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NORMAL, ALERT or CHECK, where a missing device id or sensor needs a check."""
    return classified_readings(spark, tables_dir, STRICT_RULES).select(
        "time", "DeviceId", "collected_at", "status"
    )


def route_by_status(spark: SparkSession, tables_dir: str, status: str = "ALERT") -> DataFrame:
    """The classified readings of one status; the three statuses split the input."""
    classified = classified_readings(spark, tables_dir)
    return classified.where(F.col("status") == status).select("time", "DeviceId", "collected_at", "status")


# --- summaries -------------------------------------------------------------


def summary_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device id and status of every classified reading that has a device id."""
    return summary.summary_input(classified_readings(spark, tables_dir))


def device_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device over the whole table: readings and ALERT readings."""
    return summary.device_error_counts(classified_readings(spark, tables_dir))


def hourly_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate per device and UTC hour over every hour of the raw table."""
    return summary.hourly_error_summary(classified_readings(spark, tables_dir))


def hourly_error_summary_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly error rates per device under the strict NULL policy."""
    return summary.hourly_error_summary(classified_readings(spark, tables_dir, STRICT_RULES))


def status_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per UTC hour and status, with zero counts for absent statuses."""
    return summary.status_counts_by_hour(classified_readings(spark, tables_dir))


def status_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each (status, UTC hour) partition the classified table is written into."""
    return summary.status_partition_counts(classified_readings(spark, tables_dir))


def summary_rerun_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-hours whose scheduled summary ran before some of their readings were collected."""
    return summary.late_summary_rows(classified_readings(spark, tables_dir)).select(
        "DeviceId", *HOUR_COLUMNS, "late_rows", "total_count"
    )


# --- single hours, stored summaries and exports ------------------------------


def select_hour(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR, zone: str | None = None) -> DataFrame:
    """Classified readings of one UTC hour.

    `hour` is 'YYYYMMDDHH' or 'YYYY-MM-DD-HH'; with `zone` it is an ISO
    instant instead, and the hour is the one before its local hour in `zone`.
    """
    if zone is not None:
        key = previous_hour(datetime.fromisoformat(hour), zone)
    else:
        key = parse_hour_key(hour)
    rows = hourly.classified_hours(raw_readings(spark, tables_dir), [key])
    return rows.select("time", "DeviceId", "collected_at", "status", *HOUR_COLUMNS)


def hour_preview(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR, rows: int = 20) -> DataFrame:
    """The first `rows` classified readings of an hour in minute order, as an operator would page them."""
    key = parse_hour_key(hour)
    picked = hourly.classified_hours(raw_readings(spark, tables_dir), [key])
    return picked.orderBy("minute", "time", "DeviceId", "collected_at").limit(int(rows)).select(
        "time", "DeviceId", "collected_at", "status", "minute"
    )


def status_hour_check(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Readings per status in one hour, with ok = false for a status that has none."""
    key = parse_hour_key(hour)
    return summary.status_counts(hourly.classified_hours(raw_readings(spark, tables_dir), [key]))


def status_hour_samples(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR, rows: int = 20) -> DataFrame:
    """Up to `rows` readings per status in one hour, in minute order, for the operator check."""
    key = parse_hour_key(hour)
    picked = summary.status_samples(hourly.classified_hours(raw_readings(spark, tables_dir), [key]), int(rows))
    return picked.select("status", "time", "DeviceId", "collected_at", *HOUR_COLUMNS, "minute")


def stored_classified(spark: SparkSession, tables_dir: str) -> str:
    """Path of a new classified table of this folder's readings, as the classification job leaves it."""
    table = f"{fresh_dir(spark, 'classified')}/table"
    sinks.write_classified(classified_readings(spark, tables_dir), table)
    return table


def hourly_summary_job(
    spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR, out_dir: str | None = None, classified: str | None = None
) -> DataFrame:
    """The scheduled summary of one hour: stored by dynamic overwrite and exported as JSON.

    `classified` is the path of the classified table; without it one is made
    from the raw readings first.
    """
    root = out_dir or fresh_dir(spark, "hourly_summary_job")
    targets = hourly.SummaryTargets(table=f"{root}/summary", export=f"{root}/summary_json")
    return hourly.hourly_summary_job(spark, classified or stored_classified(spark, tables_dir), targets, hour)


def rerun_late_hours(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hours with late readings summarised again, with each device's counts before and after.

    The summary table is first filled as the scheduled runs left it, without
    the readings that came too late for them.
    """
    root = out_dir or fresh_dir(spark, "rerun_late_hours")
    targets = hourly.SummaryTargets(table=f"{root}/summary", export=f"{root}/summary_json")
    in_time = summary.with_lateness(classified_readings(spark, tables_dir)).where("not late")
    sinks.overwrite_summary_hours(summary.hourly_error_summary(in_time), targets.table)
    return hourly.rerun_late_hours(spark, table_path(tables_dir, "raw_readings"), targets, f"{root}/before")


def summary_overwrite_sink(spark: SparkSession, tables_dir: str, hours: list[str] | None = None) -> DataFrame:
    """Run a list of hours into one summary table twice over and read the table back.

    The second pass reruns every hour (in reverse order); dynamic partition
    overwrite must leave the table exactly as the first pass wrote it.
    """
    if isinstance(hours, str):
        hours = [h for h in hours.split(",") if h]
    keys = hours or [DEFAULT_HOUR, "2025070300", "2025071423", DEFAULT_HOUR, "2025070106"]
    table = f"{fresh_dir(spark, 'summary_overwrite_sink')}/summary"
    classified = stored_classified(spark, tables_dir)
    hourly.backfill_hours(spark, classified, table, keys)
    hourly.backfill_hours(spark, classified, table, list(reversed(keys)))
    return read_summary(spark, table).select(*SUMMARY_COLUMNS)


def summary_hour_scan(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """One hour read back from a summary table written by the scheduled job."""
    root = fresh_dir(spark, "summary_hour_scan")
    hourly_summary_job(spark, tables_dir, hour, out_dir=root)
    return hourly.summary_hour_rows(spark, f"{root}/summary", hour)


def summary_json_export(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """One hour's per-device export records, with the error rate rounded half to even at 2 places."""
    key = parse_hour_key(hour)
    rows = hourly.hour_summary(raw_readings(spark, tables_dir), [key])
    return exports.summary_export_rows(rows)


def tolerant_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified table of this folder's readings, read where it may not exist yet.

    The table is read once before any run (empty), then after a classification
    run; both reads go through the same tolerant reader.
    """
    root = fresh_dir(spark, "tolerant_scan")
    table = f"{root}/classified"
    before = read_classified(spark, table)
    sinks.write_classified(classified_readings(spark, tables_dir), table)
    return before.unionByName(read_classified(spark, table))


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven snapshot fields of every classified reading, with pos from a global order on time."""
    classified = classified_readings(spark, tables_dir).select(*SNAPSHOT_COLUMNS)
    order = [F.col("time").asc_nulls_first(), F.col("DeviceId").asc_nulls_first()]
    ranked = ordering.global_rank(classified, order, ["time", "DeviceId"])
    return ranked.select("pos", *SNAPSHOT_COLUMNS)


def status_hour_scan(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR, status: str | None = None) -> DataFrame:
    """The stored classified readings of one UTC hour, of one status or all, read from their partitions only."""
    if status is not None and status not in STATUSES:
        raise ValueError(f"status must be one of {', '.join(STATUSES)}, not {status!r}")
    key = parse_hour_key(hour)
    return classified_hour_scan(spark, stored_classified(spark, tables_dir), **key.parts(), status=status).select(*CLASSIFIED_COLUMNS)


# --- devices over time ---------------------------------------------------------


def status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a device's status between consecutive readings."""
    return D.status_changes(classified_readings(spark, tables_dir))


def device_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, alerts, checks, failure share and longest silence per device and UTC day."""
    return D.device_health_daily(classified_readings(spark, tables_dir))


def hourly_measure_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, mean and maximum of every measure per device and UTC hour."""
    return D.hourly_measure_stats(classified_readings(spark, tables_dir))


def rule_change_impact(spark: SparkSession, tables_dir: str, old=DEFAULT_RULES, new=STRICT_RULES) -> DataFrame:
    """How many readings of each device would change status if the quality rules changed."""
    return D.rule_change_impact(raw_readings(spark, tables_dir), old, new)


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete, out-of-range, repeated and out-of-order readings per device and issue."""
    return D.data_quality_report(raw_readings(spark, tables_dir))


def unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values within their range but far from what the same device showed over the day before."""
    return outliers.unusual_readings(raw_readings(spark, tables_dir))


# --- gauges ------------------------------------------------------------------


def latest_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, the latest known value of each measure; a missing value never overwrites one."""
    return G.latest_gauges(classified_readings(spark, tables_dir))


def latest_summary_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, its summary row from the latest hour in which it has one."""
    return G.latest_summary_gauges(hourly_error_summary(spark, tables_dir)).select(*SUMMARY_COLUMNS)


def gauge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest measure values as (metric, device, value) rows."""
    return G.gauge_rows(latest_gauges(spark, tables_dir))


def export_gauges(spark: SparkSession, tables_dir: str, prefix: str = G.METRIC_PREFIX) -> DataFrame:
    """Reading gauges and summary gauges per device, as (metric, device, value) rows."""
    per_device = G.latest_from_rollup(G.device_hour_rollup(classified_readings(spark, tables_dir)))
    return G.all_gauge_rows(per_device, prefix)


def handover_gauges(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR, prefix: str = G.METRIC_PREFIX) -> DataFrame:
    """Gauges from the two JSON files of one hour: an array of readings and an object of figures by device."""
    root = fresh_dir(spark, "handover_gauges")
    files = f"{root}/readings.json", f"{root}/figures.json"
    handover.write_handover(hourly.classified_hours(raw_readings(spark, tables_dir), [parse_hour_key(hour)]), *files)
    return handover.handover_gauges(spark, *files, prefix)


def gauge_exposition(spark: SparkSession, tables_dir: str, prefix: str = G.METRIC_PREFIX) -> DataFrame:
    """Scrape text lines name{device="D"} value for every published gauge."""
    return G.exposition_lines(export_gauges(spark, tables_dir, prefix))


# --- text ----------------------------------------------------------------------


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operator note lines table."""
    return read_text_lines(spark, table_path(tables_dir, "text_lines"))


def text_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every note file as `value`, blank lines and edge white space kept."""
    return text_lines(spark, tables_dir).select(F.col("line").alias("value"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive counts of words split on Unicode white space."""
    return T.word_count(text_source(spark, tables_dir))


def word_count_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts split on runs of ASCII white space, keeping a leading empty word."""
    return T.word_count_ascii(text_source(spark, tables_dir))


def word_count_text_output(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """word<TAB>count lines, written as text part files and read back."""
    path = out_dir or f"{fresh_dir(spark, 'word_count_text_output')}/counts"
    exports.write_lines(T.tab_separated(word_count_ascii(spark, tables_dir)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# --- topics and the ingest gate -----------------------------------------------


def sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor topic as landed rows."""
    return read_topic_table(spark, table_path(tables_dir, "sensor_messages"))


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert topic as landed rows."""
    return read_topic_table(spark, table_path(tables_dir, "alert_messages"))


def sensor_topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor topic from its earliest offset, key decoded as UTF-8 text."""
    return with_text_key(sensor_messages(spark, tables_dir))


def decode_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each sensor message is one JSON object, and its top-level keys in order."""
    decoded = M.with_object_summary(M.decode_maps(sensor_messages(spark, tables_dir)))
    return decoded.select("kafka_partition", "kafka_offset", "is_object", "keys")


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor messages whose JSON object has both a time and a DeviceId field."""
    decoded = M.decode_messages(sensor_messages(spark, tables_dir))
    return decoded.where(M.has_required_fields(F.col("_obj"))).select("kafka_partition", "kafka_offset")


def iso_time_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor messages whose time field is an ISO 8601 date-time naming a real instant."""
    decoded = M.decode_messages(sensor_messages(spark, tables_dir))
    timed = decoded.where(F.col("_obj.time").isNotNull()).withColumn("time", M.time_text(F.col("_obj")))
    return timed.where(is_iso_datetime(F.col("time"))).select("kafka_partition", "kafka_offset", "time")


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device id, sensors and motors of each decoded message as numbers, NULL where coercion fails."""
    decoded = M.decode_messages(sensor_messages(spark, tables_dir)).where(F.col("_obj").isNotNull())
    fields = ["DeviceId", "sensor1", "sensor2", "sensor3", "motor1", "motor2", "motor3"]
    return M.coerced(decoded).select(
        "kafka_partition", "kafka_offset", *[F.col(f"_c_{n}").alias(n) for n in fields]
    )


def gated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor messages with their reject reason (NULL means accepted) and coerced fields."""
    return M.gate(sensor_messages(spark, tables_dir))


def ingest_gate_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest gate's first failing check for each sensor message, or NULL."""
    return gated_messages(spark, tables_dir).select("kafka_partition", "kafka_offset", "reject_reason")


def ingest_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor messages per ingest outcome: accepted or each reject reason."""
    return M.reject_report(gated_messages(spark, tables_dir))


def quarantine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected sensor messages with their raw bytes and reason, for inspection and replay."""
    return M.quarantined_rows(gated_messages(spark, tables_dir))


def second_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages per event second written in their time string."""
    return M.second_buckets(gated_messages(spark, tables_dir))


def landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted sensor messages as raw readings, computed in batch."""
    return M.landed_rows(gated_messages(spark, tables_dir))


def raw_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings per raw minute partition they land in."""
    return M.raw_partition_counts(landed_readings(spark, tables_dir))


def end_to_end_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages to hourly error rates in one job: gate, land, classify, summarise."""
    landed = landed_readings(spark, tables_dir)
    return summary.hourly_error_summary(quality.classify(landed))


def encode_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw reading as a keyed message: device id text and the full record as JSON."""
    return M.encode_reading(raw_readings(spark, tables_dir))


def decode_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert topic messages decoded into typed alert rows."""
    return M.decode_alerts(alert_messages(spark, tables_dir))


def notify_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One six-line chat message per alert topic message."""
    return A.alert_messages(alert_messages(spark, tables_dir))


# --- silence -------------------------------------------------------------------


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor messages whose value is UTF-8 JSON (any JSON value), arriving at their broker time."""
    return S.arrivals_of(sensor_messages(spark, tables_dir), J.is_json(J.utf8_text(F.col("value"))))


def silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings while the whole sensor topic stays silent for over 30 seconds, every 30 seconds."""
    return S.silence_alerts(_arrivals(spark, tables_dir))


def silence_alerts_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings while one device's messages stop for over 30 seconds, every 30 seconds."""
    keyed = _arrivals(spark, tables_dir).where(F.col("key").isNotNull())
    return S.silence_alerts(keyed.withColumn("device", F.col("key").cast("string")), keys=["device"])


def device_silence_watch(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None, devices: list[str] = WATCHED_DEVICES
) -> DataFrame:
    """Every silence of over 30 seconds per device, from a stream of arrivals, also of devices never heard from.

    The watch lasts from `start` to `end`, by default from the first to the last message.
    """
    root = fresh_dir(spark, "device_silence_watch")
    messages = Q.topic_stream(spark, table_path(tables_dir, "sensor_messages"))
    Q.drain(Q.start_arrival_log(messages, f"{root}/arrivals", f"{root}/checkpoint", Q.DRAIN))
    first, last = sensor_messages(spark, tables_dir).agg(F.min("kafka_ts"), F.max("kafka_ts")).select(
        *[F.unix_micros(F.coalesce(F.lit(given).cast("timestamp"), F.col(name))) for given, name in ((start, "min(kafka_ts)"), (end, "max(kafka_ts)"))]
    ).first()
    return S.device_silences(spark.read.parquet(f"{root}/arrivals"), first, last, devices)


# --- device polling --------------------------------------------------------------


def poll_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device API responses table, one row per request attempt."""
    return read_poll_responses(spark, table_path(tables_dir, "poll_responses"))


def http_poll_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first good response of each device in each round."""
    return P.first_success(poll_responses(spark, tables_dir))


def poll_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that gave no reading in a round, with how their last attempt failed."""
    return P.poll_failures(poll_responses(spark, tables_dir))


def poll_devices_to_topic(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """Keyed JSON readings to publish, one per device that answered in a round."""
    stamp = F.lit(clock) if clock is not None else None
    return P.readings_to_publish(poll_responses(spark, tables_dir), stamp)


def poll_to_notification(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Device polls to the chat message of every ALERT; with `url` each message is posted to that webhook."""
    return notification.poll_to_notification(poll_responses(spark, tables_dir), fresh_dir(spark, "poll_to_notification"), url)


# --- streams ---------------------------------------------------------------------
# Each stream job drains what is there (availableNow) into fresh folders under the
# shared checkpoint folder and returns the stored result. The same start_* functions
# run continuously with the default processing-time triggers.


def raw_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table replayed as a file stream under the fixed reading schema."""
    root = fresh_dir(spark, "raw_file_stream")
    stream = Q.raw_file_stream(spark, table_path(tables_dir, "raw_readings"))
    Q.drain([Q.start_raw_copy(stream, f"{root}/readings", f"{root}/checkpoint")])
    return spark.read.schema(READING_SCHEMA).parquet(f"{root}/readings")


def ingest_sensor_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor topic streamed through the gate into a raw table and a quarantine table."""
    root = fresh_dir(spark, "ingest_sensor_stream")
    paths = Q.IngestPaths(raw=f"{root}/raw", quarantine=f"{root}/quarantine", checkpoint=f"{root}/checkpoint")
    messages = Q.topic_stream(spark, table_path(tables_dir, "sensor_messages"))
    Q.drain(Q.start_ingest(messages, paths, Q.DRAIN))
    landed = or_empty(spark, lambda: read_by_hour(spark.read.schema(LANDED_SCHEMA), paths.raw), LANDED_SCHEMA)
    return landed.select("kafka_partition", "kafka_offset", *READING_COLUMNS, *MINUTE_COLUMNS)


def quarantine_replay(spark: SparkSession, tables_dir: str, optional: tuple[str, ...] = tuple(MOTORS)) -> DataFrame:
    """Quarantined messages gated again with numbers that may now be missing; those that pass land.

    The tables are first filled by gating the whole sensor topic.
    """
    root = fresh_dir(spark, "quarantine_replay")
    quarantine_table(spark, tables_dir).write.parquet(f"{root}/quarantine")
    return upkeep.replay_quarantine(spark, f"{root}/raw", f"{root}/quarantine", optional)


def compact_raw_table(spark: SparkSession, tables_dir: str, files: int = 2) -> DataFrame:
    """The raw table read back after its small files were merged.

    The table is first stored as ingest leaves it, in up to `files` files for
    each minute.
    """
    raw = f"{fresh_dir(spark, 'compact_raw_table')}/raw"
    writer = F.pmod(F.hash("collected_at"), F.lit(int(files)))
    spread = raw_readings(spark, tables_dir).repartitionByRange(spark.sparkContext.defaultParallelism, writer, *MINUTE_COLUMNS)
    spread.write.partitionBy(*MINUTE_COLUMNS).parquet(raw)
    upkeep.compact_raw(spark, raw)
    return or_empty(spark, lambda: read_by_hour(spark.read.schema(RAW_SCHEMA), raw), RAW_SCHEMA)


def _classification_run(spark: SparkSession, tables_dir: str, label: str) -> Q.ClassifyPaths:
    """Drain the raw table through the classification stream and its followers into fresh folders."""
    root = fresh_dir(spark, label)
    paths = Q.ClassifyPaths(
        table=f"{root}/classified",
        alerts=TopicTarget(topic="alerts", path=f"{root}/alert_topic"),
        snapshot=f"{root}/latest_snapshot",
        checkpoint=f"{root}/checkpoint",
    )
    Q.drain(Q.start_classification(spark, table_path(tables_dir, "raw_readings"), paths, trigger=Q.DRAIN))
    return paths


def classify_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table streamed through classification into the status- and hour-partitioned table."""
    paths = _classification_run(spark, tables_dir, "classify_raw_stream")
    return read_classified(spark, paths.table).select(*CLASSIFIED_COLUMNS)


def publish_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed JSON of every ALERT reading, as the stream publishes it to the alert topic."""
    paths = _classification_run(spark, tables_dir, "publish_alert_stream")
    return spark.read.schema("key string, value string").parquet(paths.alerts.path)


def latest_batch_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON snapshot the stream left behind: the rows of its last non-empty micro-batch."""
    paths = _classification_run(spark, tables_dir, "latest_batch_snapshot")
    return read_batch_snapshot(spark, paths.snapshot)


def json_snapshot_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of the hand-over files: write the summary export of every hour, read it back."""
    root = fresh_dir(spark, "json_snapshot_source")
    exports.write_summary_export(hourly_error_summary(spark, tables_dir), f"{root}/summary_json")
    return read_summary_export(spark, f"{root}/summary_json")


def stream_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly error counts over event-time windows, emitted once the watermark closes each hour."""
    root = fresh_dir(spark, "stream_hourly_summary")
    classified = Q.classified_stream(Q.raw_file_stream(spark, table_path(tables_dir, "raw_readings"), max_files_per_trigger=None))
    Q.drain([Q.start_hourly_summary(Q.hourly_summary_stream(classified), f"{root}/summary", f"{root}/checkpoint", Q.DRAIN)])
    return spark.read.parquet(f"{root}/summary")


def stream_latest_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest gauge values kept current by a stateful stream, collapsed from its change table."""
    root = fresh_dir(spark, "stream_latest_gauges")
    classified = Q.classified_stream(Q.raw_file_stream(spark, table_path(tables_dir, "raw_readings")))
    query = Q.start_latest_gauges(Q.latest_gauge_updates(classified), f"{root}/changes", f"{root}/checkpoint", Q.DRAIN)
    Q.drain([query])
    return Q.current_gauges(spark.read.parquet(f"{root}/changes"))
