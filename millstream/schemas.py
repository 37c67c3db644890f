"""Fixed schemas of the datasets the jobs read and write.

Readers always pass a schema: inference would turn the partition value
month=07 into the integer 7 and let files disagree about types.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten fields of one reading, as a device reports it plus the collector stamp.
READING_FIELDS = [
    StructField("time", StringType()),
    StructField("DeviceId", LongType()),
    StructField("sensor1", DoubleType()),
    StructField("sensor2", DoubleType()),
    StructField("sensor3", DoubleType()),
    StructField("motor1", LongType()),
    StructField("motor2", LongType()),
    StructField("motor3", LongType()),
    StructField("isFail", BooleanType()),
    StructField("collected_at", StringType()),
]
READING_SCHEMA = StructType(READING_FIELDS)
READING_COLUMNS = [f.name for f in READING_FIELDS]
SENSORS = ["sensor1", "sensor2", "sensor3"]
MOTORS = ["motor1", "motor2", "motor3"]

MINUTE_PARTITION_FIELDS = [
    StructField("year", IntegerType()),
    StructField("month", StringType()),
    StructField("day", StringType()),
    StructField("hour", StringType()),
    StructField("minute", StringType()),
]
HOUR_COLUMNS = ["year", "month", "day", "hour"]
MINUTE_COLUMNS = HOUR_COLUMNS + ["minute"]

# Landed raw table: a reading partitioned by the wall-clock minute written in its time.
RAW_SCHEMA = StructType(READING_FIELDS + MINUTE_PARTITION_FIELDS)

# Landed rows of the ingest stream: the message's place in the topic plus a raw reading.
LANDED_SCHEMA = StructType(
    [StructField("kafka_partition", IntegerType()), StructField("kafka_offset", LongType())]
    + READING_FIELDS + MINUTE_PARTITION_FIELDS
)

# Messages that the ingest gate holds back, with the first check that they fail.
QUARANTINE_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("key", StringType()),
    StructField("value", BinaryType()),
    StructField("reject_reason", StringType()),
])

# Classified table as stored: partitioned by status, then the UTC event hour.
CLASSIFIED_FIELDS = READING_FIELDS + [
    StructField("timestamp", TimestampType()),
    StructField("sensor_avg", DoubleType()),
    StructField("motor_total", LongType()),
    StructField("processed_at", TimestampType()),
    StructField("minute", StringType()),
    StructField("status", StringType()),
    StructField("year", IntegerType()),
    StructField("month", StringType()),
    StructField("day", StringType()),
    StructField("hour", StringType()),
]
CLASSIFIED_SCHEMA = StructType(CLASSIFIED_FIELDS)
CLASSIFIED_PARTITIONS = ["status", "year", "month", "day", "hour"]
CLASSIFIED_COLUMNS = READING_COLUMNS + [
    "timestamp", "sensor_avg", "motor_total", "processed_at",
    "year", "month", "day", "hour", "minute", "status",
]

SUMMARY_SCHEMA = StructType([
    StructField("DeviceId", LongType()),
    StructField("total_count", LongType()),
    StructField("error_count", LongType()),
    StructField("error_rate", DoubleType()),
    StructField("year", IntegerType()),
    StructField("month", StringType()),
    StructField("day", StringType()),
    StructField("hour", StringType()),
])
SUMMARY_COLUMNS = ["DeviceId", "year", "month", "day", "hour", "total_count", "error_count", "error_rate"]

# A topic as the jobs see it, whether it comes from a broker or from landed files.
TOPIC_SCHEMA = StructType([
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

POLL_RESPONSE_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("round_id", LongType()),
    StructField("round_ts", TimestampType()),
    StructField("device_id", LongType()),
    StructField("attempt", IntegerType()),
    StructField("requested_at", TimestampType()),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
])

ALERT_FIELDS = ["DeviceId", "sensor1", "sensor2", "sensor3", "motor1", "motor2", "motor3", "isFail", "time"]

SNAPSHOT_COLUMNS = [
    "DeviceId", "sensor1", "sensor2", "sensor3", "motor1", "motor2", "motor3",
    "sensor_avg", "motor_total", "isFail", "time",
]
