"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Texts with the same set of word shingles form one class. Classes that agree in
a whole band of their signatures become candidates, and each candidate pair is
verified by the Jaccard similarity of its full shingle sets. Documents joined
by verified links form a group, of which the one with the smallest id stays.

Where many classes share a band, most are alike enough to form one group soon.
So tasks first compare random blocks of them and return only what joins groups.
Pairs that are then still in different groups are looked up one by one, by the
rarest shingle they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.llm.components import components
from millstream.llm.shingles import band_hashes, prob_minhash, set_digests, shingles, text_groups
from millstream.llm.tables import saved

SIMILARITY = 0.8
BANDS = 20
ROWS = 5
# In buckets of at most so many classes all pairs are compared at once.
SMALL = 4
# Classes, and shingles of all of them, that one task compares with each other on average.
_BLOCK = 256
_BLOCK_SHINGLES = 1_000_000
_COLUMNS = 4096
# Rows of one shingle that one task handles together.
_SHINGLE_BLOCK = 4096
_COUNTERS = 1 << 20


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, digest of the shingle set, its size, and the band hashes of every text; a text without words has no digest."""

    def sign(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_groups(texts):
                values, _, starts = shingles(texts[a:b])
                some = np.flatnonzero(np.diff(starts))
                size = np.diff(starts)
                # Equal weights, since links are defined on sets: repeats within a text must not hide a similar one.
                owner = prob_minhash(values, np.ones(len(values)), starts, bands * rows)
                digests = [d if n else None for d, n in zip(set_digests(values, starts), size)]
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(digests, pa.binary()),
                        pa.array(size, pa.int64()),
                        _lists(band_hashes(owner, bands).ravel(), np.arange(b - a + 1) * bands),
                    ],
                    names=["doc_id", "digest", "size", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, digest binary, size long, bands array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """id and its distinct shingles."""

    def sets(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_groups(texts):
                values, _, starts = shingles(texts[a:b])
                yield pa.record_batch([batch.column("id").slice(a, b - a), _lists(values.view(np.int64), starts)], names=["id", "shingles"])

    return docs.mapInArrow(sets, "id long, shingles array<long>")


def _alike_in_size(a: str, b: str, similarity: float) -> Column:
    """Sets too different in size cannot be similar."""
    return F.least(a, b) >= similarity * F.greatest(a, b)


def _small_bucket_pairs(buckets: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of classes that share a bucket of at most SMALL classes."""
    members = F.array_sort(F.collect_list(F.struct("id", "size")))
    small = buckets.where(F.col("n") <= SMALL).groupBy("band").agg(members.alias("of"))
    pairs = small.select(F.posexplode("of").alias("place", "x"), "of").select("x", F.explode(F.expr("slice(of, place + 2, size(of))")).alias("y"))
    return pairs.where(_alike_in_size("x.size", "y.size", similarity)).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _joined(sizes: np.ndarray, shingles: np.ndarray, groups: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of groups that similar sets join, one fewer than the groups so joined. `shingles` holds all sets in order."""
    n, owner = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    owner, column = owner[order], np.cumsum(np.diff(shingles[order], prepend=shingles[order][:1]) != 0)
    common = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1, _COLUMNS):
        a, b = np.searchsorted(column, (first, first + _COLUMNS))
        held = np.zeros((n, _COLUMNS), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    near |= groups[:, None] == groups[None, :]
    pairs, left = [], np.ones(n, dtype=bool)
    for root in range(n):
        reached, new = np.zeros(n, dtype=bool), np.arange(n) == root
        while left[root] and new.any():
            reached |= new
            new = near[new].any(axis=0) & ~reached
        left &= ~reached
        pairs += [(int(groups[root]), g) for g in np.unique(groups[reached]).tolist() if g != groups[root]]
    return pairs


def _blocks() -> Column:
    """How many tasks share the work on a bucket."""
    return F.ceil(F.greatest(F.col("n") / _BLOCK, F.col("shingles_in_band") / _BLOCK_SHINGLES))


def _joined_in_buckets(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of groups joined by similar sets that meet in a bucket.

    Large buckets are dealt at random into blocks. One task compares a whole
    block, and only what joins two groups leaves it.
    """
    placed = buckets.select("id", "group", "band", F.pmod(F.xxhash64("band", "id"), _blocks()).alias("block"))

    def joined(block: pa.Table) -> pa.Table:
        lists = block.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        pairs = _joined(sizes, lists.flatten().to_numpy(), block.column("group").to_numpy(), similarity)
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return placed.join(sets, "id").groupBy("band", "block").applyInArrow(joined, "a long, b long").distinct()


def _mixed(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The buckets that hold several groups, with the group of each class."""
    known = buckets.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    several = known.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    return known.join(several.select("band"), "band", "left_semi")


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many sets hold the shingles of each counter; a shingle's counter is its lowest bits."""
    counter = F.col("shingle").bitwiseAND(F.lit(_COUNTERS - 1))
    found = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter.alias("counter")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(_COUNTERS, dtype=np.int64)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    return counts


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """shingle, id, size, group and reach: shingles that can be the rarest one a set shares with a similar set.

    Two sets that share no rarer shingle than this one have at most the rest of
    either in common. `reach` is the size of the largest set for which that is
    still enough.
    """
    counts = _shingle_counts(sets)
    per_common = (1 + similarity) / similarity

    def rare(batches):
        for batch in batches:
            lists = batch.column("shingles")
            values, size = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(size)), size)
            seen = counts[values & (_COUNTERS - 1)]
            order = np.lexsort((values, seen, owner))
            rest = np.repeat(np.cumsum(size), size) - np.arange(len(values))
            reach = np.floor(rest * per_common + 1e-6).astype(np.int64) - size[owner]
            at = np.flatnonzero((reach >= similarity * size[owner] - 1e-6) & (seen[order] > 1))
            own = owner[at]
            columns = [values[order[at]], batch.column("id").to_numpy()[own], size[own].astype(np.int64), batch.column("group").to_numpy()[own], reach[at]]
            yield pa.record_batch([pa.array(c) for c in columns], names=["shingle", "id", "size", "group", "reach"])

    return sets.select("id", "group", "shingles").mapInArrow(rare, "shingle long, id long, size long, group long, reach long")


def _open_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b) of sets in different groups, among them all that have the given Jaccard similarity.

    `sets` has id, group and shingles. Most sets that share a rare shingle are
    in one group by now, so the others meet all and that group meets the others.
    """
    rows = saved(_rare_shingles(sets, similarity), "rare-shingles")
    # Of two similar sets the smaller one reaches beyond its own size.
    per_group = rows.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"), F.max(F.expr("reach >= size")).alias("short"))
    shared = per_group.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.max_by("group", "n").alias("main"), F.max("short").alias("short"))
    shared = saved(shared.where("groups > 1 and short").select("shingle", "main", F.ceil(F.col("n") / _SHINGLE_BLOCK).alias("blocks")), "shared-shingles")
    rows = saved(rows.join(shared, "shingle"), "open-shingles")

    def met(few: DataFrame, many: DataFrame) -> DataFrame:
        few = few.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        many = many.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        x, y = few.alias("x"), many.alias("y")
        same = F.expr("x.shingle = y.shingle and x.block = y.block")
        pairs = x.join(y, same & F.expr("x.group != y.group and x.reach >= y.size and y.reach >= x.size"))
        return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))

    others = rows.where("group != main")
    return met(others.where("reach >= size"), rows).unionByName(met(others, rows.where("group = main and reach >= size"))).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets have at least the given Jaccard similarity."""
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    sets = sets.join(wanted, "id", "left_semi")
    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    two = one.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return two.where(both >= similarity * (F.size("of_a") + F.size("of_b") - both)).select("a", "b")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents linked by near-duplicate texts.

    Returns doc_id, class_id (smallest doc_id with the same shingle set),
    group_id (smallest doc_id reachable by links) and kept (doc_id = group_id),
    one row per document. Every two classes that share a band are in one group
    or have been compared, however many share it. Texts without words, null texts among them, link with nothing.
    Repeated rows get equal results, and rows without an id are left out. An
    empty table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = saved(_signatures(docs, bands, rows), "signatures")
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.min_by(F.struct("size", "bands"), "doc_id").alias("of"))
    classes = saved(classes.select("digest", "id", "of.*"), "classes")
    buckets = classes.select("id", "size", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles_in_band")).where("n > 1")
    buckets = saved(buckets.join(shared, "band"), "buckets")
    wanted = saved(buckets.select("id").distinct(), "candidate-ids")
    texts = docs.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi")
    sets = saved(_shingle_sets(texts).dropDuplicates(["id"]), "shingle-sets")

    crowded = saved(buckets.where(F.col("n") > SMALL), "crowded-buckets")
    pairs = saved(_small_bucket_pairs(buckets, similarity), "near-pairs")
    links = saved(_verified(pairs, sets, similarity), "near-links")

    # Each class first meets others in its largest bucket alone, which leaves few buckets with several groups.
    largest = crowded.groupBy("id").agg(F.max_by(F.struct("band", "n", "shingles_in_band"), F.struct("n", "band")).alias("of")).select("id", F.col("id").alias("group"), "of.*")
    links = links.unionByName(saved(_joined_in_buckets(largest, sets, similarity), "near-links"))
    mixed = saved(_mixed(crowded, saved(components(links), "groups")), "mixed-buckets")
    links = links.unionByName(saved(_joined_in_buckets(mixed, sets, similarity), "near-links"))
    groups = saved(components(links), "groups")

    # Buckets that one task held as a whole are done.
    divided = saved(_mixed(mixed.where(_blocks() > 1).drop("group"), groups).select("id", "group").distinct(), "crowded-ids")
    if not divided.isEmpty():
        pairs = saved(_open_pairs(sets.join(divided, "id"), similarity), "open-pairs")
        links = links.unionByName(saved(_verified(pairs, sets, similarity), "near-links"))
        groups = saved(components(links), "groups")

    found = signed.select("doc_id", "digest").join(classes.select("digest", F.col("id").alias("class_id")), "digest", "left")
    found = found.withColumn("class_id", F.coalesce("class_id", "doc_id")).join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    group_id = F.coalesce("component", "class_id")
    return found.select("doc_id", "class_id", group_id.alias("group_id"), (F.col("doc_id") == group_id).alias("kept"))


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns. Rows without an id stay."""
    dropped = near_duplicates(docs, similarity).where("not kept").select("doc_id").distinct()
    return docs.join(saved(dropped, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)
