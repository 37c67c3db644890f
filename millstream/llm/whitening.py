"""Whitening of embeddings: coordinates without correlation and with unit variance.

Vectors become integers in steps of 1/256, so near-identical ones fall
together. Each distinct vector is kept once with its number of copies and
enters the covariance with that number or with one as its weight. It is
whitened once, and the result is joined back to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import join_counted, saved

STEPS = 256
_EXACT = "decimal(38,0)"
RESULT_SCHEMA = f"vec_id long, n long, deviation {_EXACT}, whitened array<double>, explained array<double>, identity_error double"


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


def _totals(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """The sum of the weights and, for each dimension, the exact weighted sum of the vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, weight = _matrix(batch, "x", width), batch["weight"].to_numpy()[:, None]
            # Two halves, since a sum of whole values could leave 64 bits.
            high, low = ((weight * (x >> 24)).sum(axis=0), (weight * (x & 0xFFFFFF)).sum(axis=0))
            sums = [Decimal((int(h) << 24) + int(l)) for h, l in zip(high, low)]
            yield pa.record_batch([pa.array(range(-1, len(sums))), pa.array([Decimal(int(weight.sum())), *sums], pa.decimal128(38, 0))], ["dimension", "total"])

    totals = vectors.select("x", "weight").mapInArrow(add, f"dimension long, total {_EXACT}").groupBy("dimension").agg(F.sum("total"))
    n, *sums = (int(total) for _, total in sorted(totals.collect()))
    return n, sums


def _covariance(vectors: DataFrame, column: str, n: int, means: np.ndarray) -> np.ndarray:
    """The weighted covariance of a vector column, centred before multiplying; one matrix per task is added up."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(means), len(means)))
        for batch in batches:
            centred = _matrix(batch, column, len(means)) - means
            products += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        cell = np.arange(products.size)
        yield pa.record_batch([pa.array(cell), pa.array(products.ravel())], ["cell", "product"])

    cells = vectors.select(column, "weight").mapInArrow(multiply, "cell long, product double").groupBy("cell").agg(F.sum("product"))
    found = sorted(cells.collect())
    return np.array([product for _, product in found]).reshape(len(means), len(means)) / n


def _whitened(vectors: DataFrame, n: int, sums: list[int], projection: np.ndarray) -> DataFrame:
    """Each distinct vector with its whitened coordinates and its exact squared deviation, n squared times too large."""
    means = np.array([s / n for s in sums])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x", len(sums))
            widest = max(n * int(np.abs(x).max(initial=0).astype(object)), max(map(abs, sums)), 0) * 2
            # Python's integers take over where 64 bits could overflow.
            kind = np.int64 if widest**2 * len(sums) < 2**63 else object
            away = n * x.astype(kind) - np.array(sums, dtype=kind)
            squares = [Decimal(int(s)) for s in (away * away).sum(axis=1)]
            fits = [s if s.adjusted() < 38 else None for s in squares]
            yield pa.record_batch(
                [batch["x"], batch["copies"], batch["weight"], pa.array(fits, pa.decimal128(38, 0)), pa.array(list((x - means) @ projection), pa.list_(pa.float64()))],
                ["x", "copies", "weight", "deviation", "whitened"],
            )

    return vectors.mapInArrow(whiten, f"x array<long>, copies long, weight long, deviation {_EXACT}, whitened array<double>")


def whiten_embeddings(vectors: DataFrame, components: int = 4, weigh_copies: bool = False) -> DataFrame:
    """Each usable vector's coordinates on the strongest principal components, uncorrelated and of unit variance.

    Returns vec_id; n, the weight of all distinct vectors; deviation, the sum
    over all dimensions of (n * x - sum of x) squared, null beyond 38 digits;
    whitened and explained, a value for each component by falling variance;
    and identity_error, how far the whitened covariance is from the identity.

    Rows whose vector is null or holds null or non-finite entries are left
    out, as are those of another length than most vectors (the longer one in a
    tie). Components without variance can't be whitened and are left out;
    without any vector the result is empty. Repeated rows stay, each with the
    result of its vector. Other columns are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = vectors.where(finite).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    commonest = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if commonest is None or not commonest["length"]:
        return vectors.sparkSession.createDataFrame([], RESULT_SCHEMA)
    usable = usable.where(F.size("x") == commonest["length"])
    counted = usable.groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    distinct = saved(counted.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")), "distinct-vectors")

    n, sums = _totals(distinct, commonest["length"])
    variances, directions = np.linalg.eigh(_covariance(distinct, "x", n, np.array([s / n for s in sums])))
    strongest = [i for i in np.argsort(-variances)[:components] if variances[i] > variances.max() * len(sums) * np.finfo(float).eps]
    whitened = saved(_whitened(distinct, n, sums, directions[:, strongest] / np.sqrt(variances[strongest])), "whitened-vectors")
    means = whitened.select([(F.sum(F.col("whitened")[i] * F.col("weight")) / n).alias(f"m{i}") for i in range(len(strongest))]).first()
    error = np.abs(_covariance(whitened, "whitened", n, np.array(means, dtype=float)) - np.eye(len(strongest))).max(initial=0)
    explained = [float(v) for v in variances[strongest] / variances.sum()] if strongest else []
    return join_counted(usable, whitened, "x", "copies", "vec_id").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
