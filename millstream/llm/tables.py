"""Helpers shared by the training-data operators: saved intermediate tables and null handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.storage import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """`df` written once as Parquet to the session's shared folder and read back.

    This cuts the lineage: later steps reread the files instead of repeating
    the work, also when an executor is lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def join_counted(rows: DataFrame, counted: DataFrame, key: str, count: str, spread_by: str) -> DataFrame:
    """Inner join of `rows` with `counted`, which has one row per key and the number of rows that hold it.

    Also balanced when a few keys hold most rows. Keys with over a thousandth
    of all counted rows, a thousand at most, are dealt over as many tasks as a
    shuffle has, by a hash of the column `spread_by`.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = counted.agg(F.sum(count)).first()[0] or 0
    crowded = F.col(count) * 1000 > total
    dealt = rows.join(F.broadcast(counted.where(crowded).select(key, F.lit(True).alias("_crowded"))), key, "left")
    dealt = dealt.withColumn("_task", F.when(F.col("_crowded"), F.pmod(F.hash(spread_by), F.lit(tasks))).otherwise(0)).drop("_crowded")
    places = F.when(crowded, F.sequence(F.lit(0), F.lit(tasks - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(counted.withColumn("_task", F.explode(places)), [key, "_task"]).drop("_task")
