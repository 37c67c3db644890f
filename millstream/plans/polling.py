"""Device polling to the sensor topic.

Each micro-batch of the `device_poll` stream is one polling round. For every
device the first good response is stamped with the collector's clock and
published under the device id; devices whose attempts all failed are logged
to a failures table. Run with a 10-second processing-time trigger for the
usual cadence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import polling
from millstream.sinks.topics import TopicTarget, publish
from millstream.sources.device_api import DevicePollSource


def start_polling(
    spark: SparkSession,
    base_url: str,
    target: TopicTarget,
    checkpoint: str,
    failures: str,
    source: type = DevicePollSource,
    options: dict | None = None,
    trigger: dict | None = None,
):
    """Poll every device each round and publish its reading; failed devices go to `failures`."""
    spark.dataSource.register(source)
    rounds = (
        spark.readStream.format(source.name())
        .option("base_url", base_url)
        .options(**(options or {}))
        .load()
    )

    def handle_round(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish(polling.readings_to_publish(batch).select("key", "value"), target)
            failed = polling.poll_failures(batch).withColumn("batch_id", F.lit(batch_id))
            failed.write.mode("append").parquet(failures)
        finally:
            batch.unpersist()

    return (
        rounds.writeStream.foreachBatch(handle_round)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .queryName("device_polling")
        .start()
    )
