"""Connected components of links between ids, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import saved


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links each id's neighbours to the smallest among them and itself.

    With `both_ways` only larger neighbours are moved (a large star), otherwise
    smaller ones and the id itself (a small star). Links have low < high.
    """
    if both_ways:
        near = links.select(F.col("high").alias("id"), F.col("low").alias("other")).unionByName(links.select(F.col("low").alias("id"), F.col("high").alias("other")))
        smallest = near.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("least"))
        moved = near.join(smallest, "id").where("other > id").select(F.col("least").alias("low"), F.col("other").alias("high"))
    else:
        smallest = links.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("least"))
        near = links.select(F.col("high").alias("id"), F.col("low").alias("other"))
        moved = near.join(smallest, "id").select(F.col("least").alias("low"), F.col("other").alias("high"))
        moved = moved.unionByName(smallest.select(F.col("least").alias("low"), F.col("id").alias("high")))
    return moved.where("low < high").distinct()


def components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) of every id with a link, except the smallest ids themselves.

    `links` has two columns of ids; their order, repeats and links of an id to
    itself do not matter. Large-star and small-star steps alternate until
    every id is linked to its component's smallest id alone; that takes about
    as many rounds as the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = saved(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low < high").distinct(), "links")
    while True:
        # A forest of stars: no id is both a centre and a member, and none has two centres.
        centres = edges.select(F.col("low").alias("high")).distinct()
        twice = edges.groupBy("high").count().where("count > 1").select("high")
        if edges.join(centres, "high", "left_semi").select("high").unionByName(twice).isEmpty():
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
        edges = saved(_towards_smallest(_towards_smallest(edges, True), False), "links")
