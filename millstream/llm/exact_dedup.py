"""Exact deduplication by deterministic block naming.

Every text is cut into fixed-size blocks. The distinct blocks of the whole
table are sorted and numbered, so each block gets an integer name. Adjacent
names are then paired and the distinct pairs numbered again, until every
document has a single name. Two documents of the same round have the same name
exactly when their bytes are equal; no hash decides it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import saved, text_or_empty

BLOCK_BYTES = 16384
_KEY = ["doc_id", "text_sha256"]


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """One row per block: doc_id, text_sha256, n (blocks of the text), pos, block."""
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("bytes"))
    last = F.floor(F.greatest(F.octet_length("bytes") - 1, F.lit(0)) / block_bytes).cast("int")
    starts = F.sequence(F.lit(0), last)
    return texts.select(
        "doc_id",
        F.sha2("bytes", 256).alias("text_sha256"),
        (last + 1).alias("n"),
        F.posexplode(F.transform(starts, lambda i: F.substring("bytes", i * block_bytes + 1, F.lit(block_bytes)))),
    ).withColumnRenamed("col", "block")


def _numbered(values: DataFrame) -> DataFrame:
    """The distinct rows of `values` in sorted order within each task, with an integer name."""
    distinct = values.distinct().sortWithinPartitions(*values.columns)
    return distinct.withColumn("name", F.monotonically_increasing_id())


def _block_names(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Names of all blocks: doc_id, text_sha256, n, pos, name.

    Blocks cross the network once, combined per task. Names travel back by a
    128-bit address, which is first proven to differ between all distinct
    blocks; should two ever share one, the next pair of seeds is used.
    """
    blocks = _blocks(docs, block_bytes)
    for seed in count():
        address = [F.xxhash64(F.lit(2 * seed + i), "block").alias(f"address{i}") for i in (0, 1)]
        named = saved(_numbered(blocks.select("block")).select(*address, "name"), "block-names")
        if named.groupBy("address0", "address1").count().where("count > 1").isEmpty():
            return blocks.select(*_KEY, "n", "pos", *address).join(named, ["address0", "address1"]).select(*_KEY, "n", "pos", "name")


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document (doc_id, text_sha256, round, name); (round, name) is equal for equal texts only."""
    codes = saved(_block_names(docs, block_bytes), "block-codes")
    rounds = 0
    done = codes.where("n = 1").select(*_KEY, F.lit(0).alias("round"), "name").distinct()
    longest = codes.agg(F.max("n")).first()[0] or 1
    while longest > 1:
        rounds += 1
        pairs = (
            codes.where("n > 1")
            .groupBy(*_KEY, F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("pos") / 2).cast("int").alias("pos"))
            .agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pairs = saved(pairs, "name-pairs")
        codes = saved(pairs.join(_numbered(pairs.select("left", "right")), ["left", "right"]).drop("left", "right"), "pair-codes")
        done = done.unionByName(codes.where("n = 1").select(*_KEY, F.lit(rounds).alias("round"), "name"))
        longest = -(-longest // 2)
    return done


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of equal texts; in each the row with the largest doc_id stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    document. A null text counts as empty. Rows that repeat both id and text
    are one document; rows that repeat only the id are told apart by their
    text. A null id loses to any other. An empty table gives an empty result,
    and other columns are ignored.
    """
    names = saved(document_names(docs, block_bytes), "document-names")
    groups = saved(names.groupBy("round", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups-of-copies")
    return names.join(groups, ["round", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that stay, with all their columns; repeated rows of one document stay once."""
    kept = exact_duplicates(docs, block_bytes).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    digest = F.sha2(text_or_empty().cast("binary"), 256)
    marked = docs.withColumn("_digest", digest)
    same = marked["doc_id"].eqNullSafe(kept["_id"]) & (marked["_digest"] == kept["_sha"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")
