"""Periodic runs of words: stretches that repeat the same few words over and over.

Generated or badly extracted pages often loop. A run is a maximal stretch in
which every word equals the one a period further on. Documents are handled in
batches as one sequence of word ids that no two documents share:

1. Re-Pair compression: a pair of neighbouring symbols that occurs again is
   replaced by a new symbol, frequent pairs first, until none does.
2. A run crosses the middle of the smallest symbol that covers it. So runs are
   searched once around the middle of each symbol, and around each border that
   no symbol covers.
3. What was found in a symbol holds at all places where it was put in; parts
   of a longer run with the same period are merged into it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millstream.llm.tables import text_or_empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 6
MIN_REPEATS = 4
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
# Characters of the documents that are compressed together; a longer document is a batch of its own.
_BATCH_CHARACTERS = 2_000_000


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key its number among the distinct ones and how often it occurs; and the keys' sorting order."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    counts = np.diff(starts, append=len(keys))
    number = np.empty(len(keys), np.int64)
    number[order] = np.repeat(np.arange(len(starts)), counts)
    return number, counts[number], order


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Places of pairs that rank above both neighbours; of equal, overlapping pairs every second one."""
    starts = np.flatnonzero(np.diff(rank, prepend=-2))
    ends = np.append(starts[1:], len(rank))
    around = np.concatenate(([-1], rank, [-1]))
    best = (rank[starts] > 0) & (around[starts] < rank[starts]) & (around[ends + 1] < rank[starts])
    starts, sizes = starts[best], (ends[best] - starts[best] + 1) // 2
    first = np.cumsum(sizes) - sizes
    return np.repeat(starts, sizes) + 2 * (np.arange(sizes.sum()) - np.repeat(first, sizes))


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: every use of a new symbol as a row (symbol, start, middle, end), and where the last symbols start."""
    symbols, at = ids, np.arange(len(ids) + 1)
    fresh, uses = len(ids), [np.empty((0, 4), np.int64)]
    # A pair that occurs once never occurs again, so only the others are counted anew.
    again = np.ones(max(len(ids) - 1, 0), bool)
    while again.any():
        places = np.flatnonzero(again)
        number, times, _ = _numbered(symbols[places] * (2 * len(ids)) + symbols[places + 1])
        rank = np.full(len(again), -1)
        rank[places] = np.where(times > 1, times * len(ids) + number, -1)
        again = rank > 0
        left = _chosen(rank)
        if not len(left):
            break
        new, symbol = np.unique(rank[left], return_inverse=True)
        uses.append(np.column_stack((fresh + symbol, at[left], at[left + 1], at[left + 2])))
        symbols = symbols.copy()
        symbols[left] = fresh + symbol
        fresh += len(new)
        again[left[left > 0] - 1] = True
        again[left[left + 1 < len(again)] + 1] = True
        again = np.delete(again, left)
        symbols, at = np.delete(symbols, left + 1), np.delete(at, left + 1)
    return np.concatenate(uses), at[:-1]


def _agreeing(ids: np.ndarray, i: int, j: int, stop: int) -> int:
    """How many words from places i and j > i on are equal, up to place `stop`."""
    n, step = 0, 32
    while j + n < stop:
        size = min(step, stop - j - n)
        differ = ids[i + n : i + n + size] != ids[j + n : j + n + size]
        first = int(differ.argmax())
        if differ[first]:
            return n + first
        n, step = n + size, step * 4
    return n


def _is_repetition(ids: np.ndarray) -> bool:
    """Whether the words are several copies of fewer words."""
    parts = {p for r in range(1, isqrt(len(ids)) + 1) if len(ids) % r == 0 for p in (r, len(ids) // r)} - {len(ids)}
    return any(np.array_equal(ids[p:], ids[:-p]) for p in parts)


def _periods_from(ids: np.ndarray, place: int, stop: int, found: np.ndarray, size: int) -> set[int]:
    """Distances at which the words from `place` on may repeat at once.

    `found` are the places, from `size` to below twice as much further on,
    where the `size` words at `place` occur again. Three or more of them are
    evenly spaced, as a shorter loop makes them; then the only others to try
    besides the outer ones are where that loop breaks off as it does here.
    """
    periods = {int(found[0]) - place, int(found[-1]) - place}
    if len(found) > 2:
        step, other = int(found[1] - found[0]), int(found[0])
        broken = other + step + _agreeing(ids, other, other + step, stop) - _agreeing(ids, place, place + step, stop) - step
        periods.add(broken - place)
    return {p for p in periods if p >= size}


def _crossing_runs(ids: np.ndarray, spans: np.ndarray) -> dict[tuple[int, int, int], list[int]]:
    """Runs (start, end, period) around the middles of the spans (start, middle, end), within each span.

    A run of at least four periods has two of them on one side of the middle,
    so the words next to it occur again one period away. Stretches of 1, 2, 4
    and so on words are numbered to look that up for periods of their size.
    """
    n = len(ids)
    backward = ids[::-1]
    runs: dict[tuple[int, int, int], list[int]] = {}
    around: dict[int, list[tuple[int, int, int]]] = {}

    def extend(span: int, first: int, period: int) -> None:
        known = around.setdefault(span, [])
        if any(period % p == 0 and start <= first and first + period < end for start, end, p in known):
            return
        low, _, high = map(int, spans[span])
        if first < low or first + period >= high or ids[first] != ids[first + period]:
            return
        start = first - _agreeing(backward, n - first - period, n - first, n - low)
        end = first + period + _agreeing(ids, first, first + period, high)
        key = (start, end, period)
        if end - start >= max(MIN_WORDS, MIN_REPEATS * period) and (key in runs or not _is_repetition(ids[start : start + period])):
            runs.setdefault(key, []).append(span)
            known.append(key)

    middles = spans[:, 1]
    keys, alive, size = ids, np.arange(n), 1
    while len(alive):
        number, times, order = _numbered(keys)
        # Stretches that occur once in a document can't be part of a run.
        names = np.full(n + 1, -1)
        names[alive] = np.where(times > 1, number, -1)
        listed = alive[order]
        listed = listed[names[listed] >= 0]
        in_order = names[listed] * (n + 1) + listed

        def occurring(spans_near: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            first = np.searchsorted(in_order, name * (n + 1) + np.maximum(low, 0))
            last = np.searchsorted(in_order, name * (n + 1) + np.minimum(high, n))
            for hit in np.flatnonzero(first < last):
                yield int(spans_near[hit]), listed[first[hit] : last[hit]]

        near = np.flatnonzero((names[middles] >= 0) & (spans[:, 2] - middles >= 2 * size))
        at = middles[near]
        for span, found in occurring(near, names[at], at + size, at + 2 * size):
            middle = int(middles[span])
            for period in _periods_from(ids, middle, int(spans[span, 2]), found, size):
                extend(span, middle, period)
        # The same to the left of the middle, read from right to left.
        near = np.flatnonzero(middles - spans[:, 0] >= 2 * size)
        near = near[names[middles[near] - size] >= 0]
        at = middles[near] - size
        for span, found in occurring(near, names[at], at - 2 * size + 1, at - size + 1):
            middle = int(middles[span])
            for period in _periods_from(backward, n - middle, n - int(spans[span, 0]), (n - size - found)[::-1], size):
                extend(span, middle - 1 - period, period)

        longer = alive[(names[alive] >= 0) & (alive + 2 * size <= n)]
        longer = longer[names[longer + size] >= 0]
        keys, alive, size = names[longer] * (n + 1) + names[longer + size], longer, 2 * size
    return runs


def find_runs(ids: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of documents laid end to end, whose ids don't overlap."""
    uses, last = compress(ids)
    uses = uses[np.argsort(uses[:, 0], kind="stable")]
    uses = uses[uses[:, 3] - uses[:, 1] >= MIN_WORDS]
    symbols, first = np.unique(uses[:, 0], return_index=True)
    beyond = np.append(first[1:], len(uses))
    borders = last[~np.isin(last, np.append(0, ends))]
    document = np.searchsorted(ends, borders, side="right")
    spans = np.concatenate((uses[first, 1:], np.column_stack((np.append(0, ends)[document], borders, ends[document]))))
    found = set()
    for (start, end, period), where in _crossing_runs(ids, spans).items():
        for span in where:
            shifts = uses[first[span] : beyond[span], 1] - uses[first[span], 1] if span < len(symbols) else [0]
            found.update((period, start + int(s), -(end + int(s))) for s in shifts)
    runs, reached = [], (0, 0)
    for period, start, end in sorted(found):
        # A part of a run that began earlier, or at the same word, is no run of its own.
        if reached < (period, -end):
            reached = (period, -end)
            runs.append((start, -end, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _described(texts: list[str]) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs, and its words without the later periods of any run."""
    words = [WORD.findall(text) for text in texts]
    ends = np.cumsum([len(own) for own in words])
    ids, number = [], count()
    for own in words:
        # A word's id is the place where its document has it first.
        ids += map({}.setdefault, own, number) if own else []
    runs = find_runs(np.array(ids, np.int64), ends) if ids else []
    at = 0
    for own, end in zip(words, ends):
        begin, here = int(end) - len(own), []
        while at < len(runs) and runs[at][0] < end:
            here.append(runs[at])
            at += 1
        kept, done = [], 0
        for start, stop, period in sorted(here, key=lambda run: run[0] + run[2]):
            kept += own[done : max(start + period - begin, done)]
            done = max(done, stop - begin)
        kept += own[done:]
        yield [{"start": s - begin, "length": e - s, "period": p} for s, e, p in here], " ".join(kept)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's doc_id, its runs, and its text with every run cut to its first period.

    Words are stretches without ASCII white space. A run has at least six
    words and four times its smallest period, and no neighbouring word
    continues it; its start counts words from 0. Runs come by start, then
    period, and may overlap. The text that is left has single spaces between
    its words. A null, empty or blank text has no runs and an empty text.
    Texts of any length are searched whole; repeated rows each get their
    result, and other columns are left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start = batch["text"].to_pylist(), 0
            while start < len(texts):
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) < _BATCH_CHARACTERS:
                    size += len(texts[stop])
                    stop += 1
                runs, left = zip(*_described(texts[start:stop]))
                yield pa.record_batch([batch["doc_id"][start:stop], pa.array(runs, _ARROW_RUNS), pa.array(left)], ["doc_id", "runs", "text"])
                start = stop

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(f"runs {RUNS_TYPE}, text string")])
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(find, schema)
