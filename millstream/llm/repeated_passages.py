"""Removal of passages that repeat anywhere in the corpus, by longest-previous-factor arrays.

Every stretch of `length` bytes belongs to the anchor that a minimum over its
hashes picks, so equal stretches have equal anchors wherever they stand. Spark
groups neighbouring stretches of one anchor into segments and brings segments
with equal anchors together. Where these are equal as a whole, every stretch in
them repeats. The others, mostly the ends of shared passages, are put in suffix
order, and the longest factor each position shares with another one tells which
of its stretches repeat.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.shingles import mixed
from millstream.llm.tables import saved, text_or_empty

LENGTH = 200
_GRAM = 32
# Positions are told apart in the lowest bits of an anchor's key, so texts are taken in stretches of this size.
_PLACE_BITS = 20
_PIECE = (1 << _PLACE_BITS) - 1
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)
_BYTES_AT_ONCE = 2_000_000


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian integer."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of stretches with one anchor: first stretch, number of stretches, anchor hash."""
    eights = _eights(data)
    n = len(data) - _GRAM + 1
    grams = mixed(sum(eights[8 * i : 8 * i + n] * _FACTORS[i] for i in range(4)))
    keys = (grams & ~np.uint64(_PIECE)) | np.arange(n, dtype=np.uint64)
    width = length - _GRAM + 1
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    stretches = n - width + 1
    place = (np.minimum(behind[:stretches], ahead[width - 1 : width - 1 + stretches]) & np.uint64(_PIECE)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    return first, np.diff(np.append(first, stretches)), grams[place[first]]


def _segments(docs: DataFrame, length: int) -> DataFrame:
    """row, start, stretches, anchor and digest of every segment of every text."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            size = 0
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                data = text.as_buffer()
                for at in range(0, max(len(data) - length + 1, 0), _PIECE - length):
                    # Neighbouring pieces share all but one byte of a stretch, so each stretch lies in one of them.
                    piece = memoryview(data)[at : at + _PIECE - 1]
                    first, number, anchor = _anchors(np.frombuffer(piece, np.uint8), length)
                    digests = [xxhash.xxh3_64_intdigest(piece[a : a + n + length - 1]) for a, n in zip(first.tolist(), number.tolist())]
                    out.append((np.full(len(first), row), first + at, number, anchor.view(np.int64), np.array(digests, dtype=np.uint64).view(np.int64)))
                    size += len(first)
                    if size > 100_000:
                        yield _record(out)
                        out, size = [], 0
            if out:
                yield _record(out)

    return docs.mapInArrow(segments, "row long, start long, stretches long, anchor long, digest long")


def _record(parts: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["row", "start", "stretches", "anchor", "digest"])


def _segment_bytes(docs: DataFrame, length: int) -> DataFrame:
    """anchor, digest and bytes of the wanted segments; `docs` has text and a list of (start, stretches, anchor, digest)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                data = text.as_buffer()
                own = [bytes(memoryview(data)[s["start"] : s["start"] + s["stretches"] + length - 1]) for s in wanted]
                yield pa.record_batch(
                    [pa.array([s["anchor"] for s in wanted], pa.int64()), pa.array([s["digest"] for s in wanted], pa.int64()), pa.array(own, pa.binary())],
                    names=["anchor", "digest", "bytes"],
                )

    return docs.mapInArrow(cut, "anchor long, digest long, bytes binary")


def _ranked(values: np.ndarray) -> np.ndarray:
    """Dense ranks, equal for equal values."""
    order = np.argsort(values, kind="stable")
    new = np.concatenate(([0], np.diff(values[order]) != 0)).astype(np.uint64)
    ranks = np.empty(len(values), dtype=np.uint64)
    ranks[order] = np.cumsum(new, dtype=np.uint64)
    return ranks


def long_factors(data: np.ndarray, positions: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the `length` bytes from each given position on also start at an earlier one, and at a later one.

    Positions are put in suffix order, compared over `length` bytes, by
    doubling. Among equal neighbours the smaller positions are earlier matches:
    the longest previous factor is that long for all but the first of them.
    """
    ranks, size = _ranked(_eights(data)), 8
    while 2 * size <= length:
        ranks = _ranked((ranks[:-size] << np.uint64(32)) | ranks[size:])
        size *= 2
    rest = length - size
    values = (ranks[positions] << np.uint64(32)) | ranks[positions + rest]
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    earlier, later = np.zeros(len(positions), dtype=bool), np.zeros(len(positions), dtype=bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _repeated_parts(strings: DataFrame, length: int) -> DataFrame:
    """anchor, digest, first and last: runs of repeating stretches within segments that occur once.

    `strings` has different segments, sorted by anchor within each task.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "bytes"))):
                if size > _BYTES_AT_ONCE and row[0] != held[-1][0]:
                    yield compared(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield compared(held)

    def compared(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(x[2]) for x in held])
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(held)), sizes)
        # Bytes that run on into the next segment are no stretch of a text.
        whole = np.flatnonzero(np.arange(len(owner)) - starts[owner] <= sizes[owner] - length)
        earlier, later = long_factors(np.frombuffer(b"".join(x[2] for x in held), np.uint8), whole, length)
        repeats = np.zeros(len(owner), dtype=bool)
        repeats[whole] = earlier | later
        on = np.concatenate(([False], repeats, [False]))
        first, after = np.flatnonzero(on[1:] & ~on[:-1]), np.flatnonzero(~on[1:] & on[:-1])
        ids = owner[first]
        return pa.record_batch(
            [pa.array([held[i][0] for i in ids], pa.int64()), pa.array([held[i][1] for i in ids], pa.int64()), pa.array(first - starts[ids]), pa.array(after - 1 - starts[ids])],
            names=["anchor", "digest", "first", "last"],
        )

    return strings.mapInArrow(parts, "anchor long, digest long, first long, last long")


def _spans(docs: DataFrame, length: int) -> DataFrame:
    """row, start and end of stretches of bytes to remove; they may overlap. `docs` has row and text."""
    found = _segments(docs, length)
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("digest") != F.max("digest")).alias("mixed")).where("n > 1")
    rows = saved(found.join(saved(shared.select("anchor", "mixed"), "shared-anchors"), "anchor"), "shared-segments")
    end = F.col("start") + F.col("stretches") - 1 + length
    equal = rows.where("not mixed").select("row", "start", end.alias("end"))

    # One text for each different segment is enough to compare.
    different = rows.where("mixed").groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "stretches")).alias("at"))
    different = saved(different.select("anchor", "digest", "n", "at.*"), "different-segments")
    wanted = different.groupBy("row").agg(F.collect_list(F.struct("start", "stretches", "anchor", "digest")).alias("wanted"))
    strings = _segment_bytes(docs.join(saved(wanted, "wanted-segments"), "row").dropDuplicates(["row"]).select("text", "wanted"), length)
    parts = _repeated_parts(strings.repartition("anchor").sortWithinPartitions("anchor"), length)
    parts = saved(parts.select("anchor", "digest", "first", "last"), "repeated-parts")

    copies = rows.where("mixed").join(different.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select("row", "start", end.alias("end"))
    single = different.where("n = 1").join(parts, ["anchor", "digest"])
    single = single.select("row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    return equal.unionByName(copies).unionByName(single)


def _merged(spans: list[dict]) -> list[list[int]]:
    """Spans in order, with those that overlap or touch made one."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every document without the bytes of passages that occur more than once.

    A byte goes if any `length` bytes around it (UTF-8) also start at another
    place, in the same document or another; all copies go, the first too.
    Returns doc_id, n_bytes, n_removed, n_spans (unbroken stretches removed)
    and kept_sha256 (digest of the remaining bytes). A null text counts as
    empty. A repeated row is another copy of its text. An empty table gives an
    empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = _spans(texts.select("row", "text"), length).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(column: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(column, removed):
            data, runs = text.encode("utf-8"), _merged(own if own is not None else [])
            kept, at = sha256(), 0
            for start, end in runs:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in runs), len(runs), kept.hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = texts.join(saved(spans, "removed-spans"), "row", "left")
    return joined.select("doc_id", cut("text", "spans").alias("of")).select("doc_id", "of.*")
