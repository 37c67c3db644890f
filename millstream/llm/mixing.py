"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings it to its target share.
Each document is repeated by a Poisson count with that mean, found by inverting
the distribution at a number hashed from the document's id, so reruns agree.
The copies are then shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import saved, text_or_empty

# A Poisson count of a larger mean is drawn as the sum of several of at most this mean.
_LARGEST_MEAN = 64.0


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """Mean repetitions per source: source, n_bytes, rate.

    `weights` gives target shares by source (any positive scale; a source not
    listed gets none). Without it a source's share is its size to the power
    `smoothing`, which lifts small sources. The expected output is as large as
    the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(text_or_empty())).cast("double").alias("n_bytes"))
    if weights is None:
        share = F.pow("n_bytes", F.lit(float(smoothing)))
    elif weights:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        share = F.when(F.col("source").isNotNull(), F.coalesce(F.try_element_at(named, "source"), F.lit(0.0)))
    else:
        share = F.lit(0.0)
    sizes = saved(sizes.withColumn("share", F.coalesce(share, F.lit(0.0)).cast("double")), "source-sizes")
    totals = sizes.where("n_bytes > 0").agg(F.sum("share"), F.sum("n_bytes")).first()
    all_shares, all_bytes = totals[0] or 1.0, totals[1] or 0.0
    rate = F.when(F.col("n_bytes") > 0, F.col("share") / all_shares * all_bytes / F.col("n_bytes")).otherwise(1.0)
    return sizes.select("source", "n_bytes", rate.alias("rate"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Adds parts and cdf: the count is the sum of `parts` draws, each inverted from the cumulative probabilities."""
    parts = F.greatest(F.ceil(F.col("rate") / _LARGEST_MEAN), F.lit(1)).cast("int")
    mean = F.col("rate") / F.col("parts")
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))

    def add(state, k):
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["cdf"], F.array(F.element_at(state["cdf"], -1) + p)).alias("cdf"))

    return rates.withColumn("parts", parts).withColumn("cdf", F.aggregate(steps, start, add, lambda state: state["cdf"]))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, seed: int = 17) -> DataFrame:
    """`docs` repeated to the target weights and globally shuffled, with `copy` counting a document's repetitions from 1.

    All columns of `docs` are kept; columns of its own named `copy` are
    replaced. A null source is a source like any other when no weights are
    given, and has none otherwise. Null texts count as empty. Sources without
    any text are kept once on average. Repeated rows are repeated alike. An
    empty table stays empty.
    """
    columns = [c for c in docs.columns if c.lower() != "copy"]
    rates = saved(_with_distribution(source_rates(docs, weights, smoothing)), "source-rates").select(
        F.col("source").alias("_source"), F.col("parts").alias("_parts"), F.col("cdf").alias("_cdf")
    )

    def draw(part):
        u = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", part), F.lit(1 << 53)) + 0.5) / float(1 << 53)
        return F.size(F.filter("_cdf", lambda c: c <= u))

    times = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda total, part: total + draw(part))
    joined = docs.select(*columns).join(rates, F.col("source").eqNullSafe(F.col("_source")))
    copies = joined.withColumn("_times", times).where("_times > 0").select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("copy")
    )
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
