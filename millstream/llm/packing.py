"""Packing tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths decides the packing. Its configuration
linear program (how often to use each combination of lengths that fits one
sequence) is solved by multiplicative weights: a knapsack dynamic program
prices the best combinations under the present weights, these are used a whole
number of times, and lengths that lag behind gain weight. The histogram has at
most as many entries as a sequence has tokens, whatever the number of
documents. Spark then deals the pieces of each length to their places.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstream.llm.tables import saved, text_or_empty
from millstream.llm.tokens import word_encoder

CAPACITY = 2048
END_OF_TEXT = 0
_TEXTS_AT_ONCE = 1000


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and a closing id 0, cut into pieces of `capacity` only where longer."""
    end = END_OF_TEXT.to_bytes(4, "little")

    def pieces(batches):
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(first, _TEXTS_AT_ONCE)
                rows: list[tuple[int, int, int, int, int]] = []
                for row, ids in enumerate(encoder.ids(part.column("text")).to_pylist()):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((row, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                row, piece, start, length, crc = zip(*rows)
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def _price(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> np.ndarray:
    """For each room from 0 to `capacity`, the highest total weight of lengths that fit it together."""
    best = np.zeros(capacity + 1)
    for room in range(1, capacity + 1):
        n = np.searchsorted(lengths, room, side="right")
        best[room] = max(best[room - 1], (weights[:n] + best[room - lengths[:n]]).max(initial=0.0))
    return best


def _combination(longest: int, lengths: np.ndarray, weights: np.ndarray, left: np.ndarray, best: np.ndarray) -> tuple[dict[int, int], float]:
    """A combination around one length, filled by price from what is left: uses by length index, and total weight."""
    use, total, room = {longest: 1}, weights[longest], len(best) - 1 - int(lengths[longest])
    while n := int(np.searchsorted(lengths, room, side="right")):
        value = np.where(left[:n] > 0, weights[:n] + best[room - lengths[:n]], -1.0)
        for i in use:
            if i < n and use[i] >= left[i]:
                value[i] = -1.0
        item = int(value.argmax())
        if value[item] < 0:
            break
        use[item] = use.get(item, 0) + 1
        total += weights[item]
        room -= int(lengths[item])
    return use, total


def pack_histogram(counts: dict[int, int], capacity: int = CAPACITY, rate: float = 0.5) -> pd.DataFrame:
    """Where the pieces of each length go: rows (length, first, sequence, offset).

    The pieces of a length are numbered from 0. From number `first` up to the
    next row of that length they go to consecutive sequences from `sequence`
    on, at `offset`.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    wanted = np.array([counts[x] for x in lengths.tolist()], dtype=np.int64)
    left, placed, rows, sequences = wanted.copy(), np.zeros_like(wanted), [], 0
    # Slightly more than in proportion, so that of equal fills the one with longer pieces comes first.
    weights, slack = (lengths / capacity) ** 1.05, 1e-4
    while left.any():
        best = _price(lengths[left > 0], weights[left > 0], capacity)
        for longest in np.flatnonzero(left)[::-1].tolist():
            while left[longest]:
                use, total = _combination(longest, lengths, weights, left, best)
                if total < (1 - slack) * best[capacity]:
                    break
                times, offset = min(int(left[i]) // n for i, n in use.items()), 0
                for i, n in use.items():
                    for _ in range(n):
                        rows.append((int(lengths[i]), int(placed[i]), sequences, offset))
                        placed[i] += times
                        offset += int(lengths[i])
                    left[i] -= n * times
                sequences += times
        behind = left / wanted
        weights = weights * np.exp(rate * slack * (behind - behind.mean()))
        slack *= 2
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. A
    null text counts as empty and still has its closing id. Repeated rows are
    packed each for itself. An empty table gives an empty result; other columns
    are ignored. `tokenizer_file` defaults to word_bpe_49k.json in the folder
    that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = token_pieces(docs, path, capacity).withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)).cast("int"))
    pieces = saved(pieces, "token-pieces")

    # A length may be that of most pieces, so it is numbered in shares that follow one another.
    shares = saved(pieces.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")), "length-shares")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), "n")
    histogram = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pack_histogram(histogram, capacity).sort_values(["length", "first"])
    key, first = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy(), plan["first"].to_numpy()
    sequence, offset = plan["sequence"].to_numpy(), plan["offset"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    in_share = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    numbered = pieces.withColumn("in_share", in_share).join(shares.drop("n"), ["length", "share"])
    placed = numbered.withColumn("place", place("length", F.col("earlier") + F.col("in_share")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
