"""Upkeep of the raw and quarantine tables: replaying held-back messages and merging small files."""

from __future__ import annotations

import uuid
from collections import defaultdict
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import messages as M
from millstream.schemas import LANDED_SCHEMA, MINUTE_COLUMNS, QUARANTINE_SCHEMA
from millstream.sinks.changes import Addition, change_once, finish_changes
from millstream.sources.tables import or_empty, read_by_hour
from millstream.storage import fresh_dir


def replay_quarantine(spark: SparkSession, raw: str, quarantine: str, optional: tuple[str, ...]) -> DataFrame:
    """Gates all quarantined messages again, with `optional` fields that may be missing.

    Messages that pass move to the raw table, the others stay with the new
    reason; both happen in one change, so no message is lost or landed twice,
    also when the replay is stopped or repeated. Messages that ingest
    quarantines meanwhile stay for the next replay. Returns one row per
    replayed message: old_reason, new_reason and whether it lands.
    """
    finish_changes(spark, quarantine)
    held = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
    decided = fresh_dir(spark, "replay")
    again = M.gate(held.select("*", F.col("_metadata.file_path").alias("file")).withColumnRenamed("reject_reason", "old_reason"), optional)
    again.write.parquet(decided)
    again = spark.read.schema(again.schema).parquet(decided)
    staying = M.quarantined_rows(again)
    change_once(
        spark, quarantine, f"replay-{decided.rsplit('-', 1)[1]}",
        [Addition(M.landed_rows(again), raw, tuple(MINUTE_COLUMNS)), Addition(staying, quarantine)],
        replaced=again.select("file").distinct(),
    )
    return again.select(
        "kafka_partition", "kafka_offset", "old_reason", F.col("reject_reason").alias("new_reason"), F.col("reject_reason").isNull().alias("lands")
    )


def compact_raw(spark: SparkSession, raw: str, modified_before: datetime | None = None) -> None:
    """Merges the files of each minute partition that has several; readings and partitions stay as they are.

    The merged files take the place of the small ones in one change, which the
    next run finishes if this one stops midway. Classification streams don't
    read merged files, so they must have read the small ones: with
    `modified_before`, in the session's time zone, only older files are merged.
    """
    finish_changes(spark, raw)
    reader = spark.read.schema(LANDED_SCHEMA).option("basePath", raw)
    if modified_before is not None:
        reader = reader.option("modifiedBefore", f"{modified_before:%Y-%m-%dT%H:%M:%S}")
    by_minute = defaultdict(list)
    for file in or_empty(spark, lambda: read_by_hour(reader, raw), LANDED_SCHEMA).inputFiles():
        by_minute[file.rsplit("/", 1)[0]].append(file)
    small = [file for files in by_minute.values() if len(files) > 1 for file in files]
    if not small:
        return
    merged = reader.parquet(*map(unquote, small))
    replaced = spark.createDataFrame([(file,) for file in small], "file string")
    change_once(spark, raw, f"merge-{uuid.uuid4().hex}", [Addition(merged, raw, tuple(MINUTE_COLUMNS), merged=True)], replaced)
