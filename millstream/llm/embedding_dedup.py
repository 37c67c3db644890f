"""Near-duplicate embeddings by collision-counting projections.

Every vector is projected on many random directions. Two vectors collide in a
direction if one lies in a window around the other. Pairs that collide often
enough, with window and count chosen so that links are practically never
missed, are verified by their cosine. The table is sorted by its first
projection and cut into tiles; tiles whose windows meet are compared as blocks.
Tasks return link counts and the links that hold groups together, not all pairs.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.components import components
from millstream.llm.tables import saved

COSINE = 0.9
PROJECTIONS = 32
# Chance that a pair at exactly the least cosine is missed.
MISS = 1e-5
_TILE = 8192
_BLOCK = 1024
# Projections of unit vectors are kept in steps of 1/25, as bytes around 128.
_STEPS = 25.0


def window_and_count(cosine: float, projections: int, miss: float) -> tuple[float, int]:
    """Half-width of the windows and the least number of collisions for a pair of that cosine."""
    width = 3.0 * math.sqrt(2 - 2 * cosine)
    p = math.erf(3.0 / math.sqrt(2))
    tail = 0.0
    for hits in range(projections + 1):
        tail += math.comb(projections, hits) * p**hits * (1 - p) ** (projections - hits)
        if tail > miss:
            return width, hits
    return width, projections


def _units(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the batch with a usable vector, and these vectors at length 1."""
    column = batch.column("embedding")
    rows = [(i, np.array(v, dtype=float)) for i, v in enumerate(column.to_pylist()) if v and None not in v]
    rows = [(i, v / np.abs(v).max()) for i, v in rows if np.isfinite(v).all() and v.any()]
    if not rows:
        return np.zeros(0, dtype=np.int64), np.zeros((0, 0))
    return np.array([i for i, _ in rows]), [v / np.linalg.norm(v) for _, v in rows]


def _projected(vectors: DataFrame, projections: int, seed: int) -> DataFrame:
    """id, unit vector, its first projection, and all projections as bytes; unusable vectors are left out."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            rows, units = _units(batch)
            if not len(rows):
                continue
            sizes = np.array([len(u) for u in units])
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                if size not in directions:
                    directions[size] = np.random.default_rng([seed, size]).standard_normal((size, projections))
                flat = np.stack([units[i] for i in own])
                along = flat @ directions[size]
                steps = np.clip(np.round(along * _STEPS) + 128, 0, 255).astype(np.uint8)
                yield pa.record_batch(
                    [batch.column("id").take(pa.array(rows[own])), pa.array([u.tobytes() for u in flat], pa.binary()), pa.array(along[:, 0]), pa.array([s.tobytes() for s in steps], pa.binary())],
                    names=["id", "unit", "first", "steps"],
                )

    return vectors.mapInArrow(project, "id long, unit binary, first double, steps binary")


def _linked(units: np.ndarray, steps: np.ndarray, own: slice, other: slice, width: float, least: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs between two blocks of rows."""
    reach = math.ceil(width * _STEPS) + 1
    low = (steps[own] - np.uint8(reach)).T[:, :, None]
    hits = np.zeros((own.stop - own.start, other.stop - other.start), dtype=np.uint8)
    for at, place in zip(low, steps[other].T):
        hits += (place - at) <= 2 * reach
    a, b = np.nonzero(hits >= least)
    a, b = a + own.start, b + other.start
    a, b = a[a != b], b[a != b]
    near = np.concatenate([np.einsum("ij,ij->i", units[a[i : i + 65536]], units[b[i : i + 65536]]) >= cosine for i in range(0, len(a), 65536)] or [np.zeros(0, dtype=bool)])
    return a[near], b[near]


def _forest(a: np.ndarray, b: np.ndarray, parent: np.ndarray) -> list[tuple[int, int]]:
    """The links that join two groups; `parent` is brought up to date."""

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        x_root, y_root = root(x), root(y)
        if x_root != y_root:
            parent[y_root] = x_root
            kept.append((x, y))
    return kept


def _compare(width: float, least: int, cosine: float):
    """Compares the rows of one pair of tiles: rows (id, links, other), a count or a link to `other`."""

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, tile = (table.column(c).to_numpy() for c in ("id", "copies", "tile"))
        order = np.argsort(tile, kind="stable")
        ids, copies, tile = ids[order], copies[order], tile[order]
        vectors, marks = table.column("unit").to_pylist(), table.column("steps").to_pylist()
        links, parent, forest = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids)), []
        units = np.frombuffer(b"".join(vectors[i] for i in order)).reshape(len(ids), -1)
        steps = np.frombuffer(b"".join(marks[i] for i in order), np.uint8).reshape(len(ids), -1)
        split = int(np.searchsorted(tile, tile[0], side="right"))
        within = split == len(ids)
        for i in range(0, split, _BLOCK):
            own = slice(i, min(i + _BLOCK, split))
            for j in range(i if within else split, len(ids), _BLOCK):
                a, b = _linked(units, steps, own, slice(j, min(j + _BLOCK, len(ids))), width, least, cosine)
                if within and i == j:
                    a, b = a[a < b], b[a < b]
                links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
                forest += _forest(a, b, parent)
        some = np.flatnonzero(links)
        x, y = np.array(forest, dtype=np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "id": np.concatenate((ids[some], ids[x])),
                "links": np.concatenate((links[some], np.zeros(len(x), dtype=np.int64))),
                "other": pa.array(np.concatenate((ids[some], ids[y])), mask=np.arange(len(some) + len(x)) < len(some)),
            }
        )

    return compare


def linked_embeddings(vectors: DataFrame, cosine: float = COSINE, projections: int = PROJECTIONS, seed: int = 11) -> DataFrame:
    """Groups of vectors linked by a cosine of at least `cosine`.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (vec_id = component_id), one row per
    vector. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing; so do vectors of different lengths. Equal
    vectors are compared once. Repeated rows count as further vectors of that
    id; rows without an id are left out. An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    classes = saved(vectors.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    usable = classes.withColumn("length", F.size("embedding"))
    width, least = window_and_count(cosine, projections, MISS / 2)
    # One projection alone decides which tiles meet, so it has to reach further than a window.
    apart = NormalDist(0, math.sqrt(2 - 2 * cosine)).inv_cdf(1 - MISS / 4) if cosine < 1 else width
    projected = saved(_projected(usable.select("id", "embedding"), projections, seed).join(usable.select("id", "copies", "length"), "id"), "projections")

    tiles = -(-projected.count() // _TILE)
    bounds = projected.agg(F.percentile_approx("first", [i / tiles for i in range(1, tiles)], 10_000)).first()[0] if tiles > 1 else []
    edges = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<double>")
    tile = lambda at: F.size(F.filter(edges, lambda edge: edge < at))
    reach = F.sequence(tile(F.col("first") - apart), tile(F.col("first") + apart))
    # A tile takes part as a whole, so that both sides of a pair of tiles are complete.
    placed = projected.withColumn("tile", tile(F.col("first")))
    meets = saved(placed.select("length", "tile", F.explode(reach).alias("with")).distinct(), "meeting-tiles")
    meets = meets.unionByName(meets.select("length", F.col("with").alias("tile"), F.col("tile").alias("with"))).distinct()
    dealt = placed.join(meets, ["length", "tile"]).withColumn("low", F.least("tile", "with")).withColumn("high", F.greatest("tile", "with"))
    found = dealt.select("length", "low", "high", "id", "copies", "tile", "unit", "steps").groupBy("length", "low", "high")
    found = saved(found.applyInArrow(_compare(width, least, cosine), "id long, links long, other long"), "vector-links")

    counts = found.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.where("other is not null").select("id", "other"))
    usable_ids = projected.select("id", "copies")
    of_class = usable_ids.join(counts, "id", "left").join(groups, "id", "left")
    of_class = saved(of_class.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "vector-groups")
    members = vectors.join(classes.select("embedding", "id"), "embedding", "left").join(of_class, "id", "left")
    component = F.coalesce("component_id", "vec_id")
    return members.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
