"""Global ordering without a single-task window.

`rank() OVER (ORDER BY ...)` with no PARTITION BY moves every row into one
task. `global_rank` gets the same numbers from a distributed sort instead:

1. `orderBy` range-partitions and sorts the rows; equal sort keys always land
   in the same range partition.
2. Each row records its partition id and its position within the partition.
   The table is checkpointed to the shared checkpoint folder so those
   positions are fixed, whatever a retried task would compute.
3. Row counts per partition (one row per partition, a bound known in
   advance) give each partition's starting offset, broadcast to every task.
4. A row's rank is the position of the first row with its key, found with a
   window partitioned by the sort keys before the checkpoint, where the range
   partitioning already clusters those keys, so that window adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.operators.quality import CLASSIFIED_READINGS_SQL
from millstream.storage import shared_root


def global_rank(df: DataFrame, order: list[Column], key_names: list[str], rank_col: str = "pos") -> DataFrame:
    """Adds `rank_col`: 1 plus the number of rows that sort strictly before the row.

    `order` are the sort expressions (with their null ordering) and
    `key_names` the columns they sort, which define ties.
    """
    shared_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Ties are contiguous within one range partition, so the first position of a
    # tie run is the smallest position among rows with the same key.
    ties = Window.partitionBy(*key_names)
    placed = sorted_rows.withColumn("_first", F.min("_mid").over(ties)).drop("_mid").checkpoint(eager=True)
    local = F.col("_first") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    ranked = placed.join(F.broadcast(offsets), "_pid").withColumn(rank_col, F.col("_off") + local + 1)
    return ranked.drop("_pid", "_first", "_off")


# --- reference SQL (DuckDB, over a view `raw_readings`) -------------------------------
SNAPSHOT_ROWS_SQL = f"""SELECT CAST(rank() OVER (ORDER BY time ASC NULLS FIRST, DeviceId ASC NULLS FIRST) AS BIGINT) AS pos,
  DeviceId, sensor1, sensor2, sensor3, motor1, motor2, motor3, sensor_avg, motor_total, isFail, time
FROM ({CLASSIFIED_READINGS_SQL}) AS c"""
