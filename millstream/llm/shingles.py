"""Word shingles of whole texts and their ProbMinHash signatures, as plain array code used inside tasks.

Many texts are handled in one go: their shingles lie one after another in flat
arrays, with `starts` telling where each text begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

WIDTH = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_SPACE = 32
_CHARACTERS_AT_ONCE = 1_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers evenly; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """1, b, b², ... for an odd base b, modulo 2**64."""
    out = np.full(n, _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about a million characters each; a longer text is a range of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > _CHARACTERS_AT_ONCE:
            yield first, i
            first, size = i, 0
        size += len(text or "") + 1
    if first < len(texts):
        yield first, len(texts)


def _word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in order, and the number of words of each text."""
    words = [(text or "").split() for text in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    joined = "".join([" ".join(w) + " " for w in words if w]).encode("utf-8", "surrogatepass")
    if not joined:
        return np.zeros(0, dtype=np.uint64), counts
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == _SPACE) + 1
    lengths = np.diff(ends, prepend=0)
    starts = ends - lengths
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat(data * _powers(int(lengths.max()))[place], starts)), counts


def shingles(texts: list[str | None], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, how often each occurs, and where each text starts.

    Words are what white space separates. A text of fewer words than a shingle
    has one shingle, all of it; a text without words has none. `starts` has a
    closing entry.
    """
    words, counts = _word_hashes(texts)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    factors = _powers(width + 1)[1:]
    sums = sum(padded[i : i + len(words)] * factors[i] for i in range(width))
    ends = np.cumsum(counts)
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[ends[text] - counts[text] : ends[text]]
        sums[ends[text] - counts[text]] = (own * factors[: len(own)]).sum(dtype=np.uint64)
    number = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    inside = np.arange(len(words)) - np.repeat(ends - counts, counts) < np.repeat(number, counts)
    values, starts = mixed(sums[inside]), np.concatenate(([0], np.cumsum(number)))
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[starts[:-1][number > 0]] = True
    at = np.flatnonzero(new)
    return values[at], np.diff(np.append(at, len(values))), np.concatenate(([0], np.cumsum(new)))[starts]


def set_digests(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """A 128-bit digest of each text's set of shingles."""
    return [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]


def prob_minhash(values: np.ndarray, weights: np.ndarray, starts: np.ndarray, registers: int) -> np.ndarray:
    """For each text, the shingle that reaches each register first.

    Every shingle arrives at random registers in a Poisson process whose rate
    is its weight. Two texts agree in a register with the probability Jaccard
    similarity of their weighted shingles. Arrivals are followed up to a time
    by which all registers have most likely been reached; texts where one has
    not are followed for twice as long. Texts without shingles get zeros.
    """
    texts = len(starts) - 1
    owner = np.zeros(texts * registers, dtype=np.uint64)
    text = np.repeat(np.arange(texts), np.diff(starts))
    total = np.bincount(text, weights, texts)
    until = (np.log(registers) + 3) * registers / np.maximum(total, 1e-300)
    while len(text):
        first = np.full(texts * registers, np.inf)
        x, w, t, now, step = values, weights, text, np.zeros(len(text)), 0
        while len(x):
            step += 1
            draw = mixed(x + np.array([step], dtype=np.uint64) * _STEP)
            now = now - np.log(((draw >> np.uint64(11)) + 0.5) / 2.0**53) / w
            on = np.flatnonzero(now <= until[t])
            x, w, t, now, draw = x[on], w[on], t[on], now[on], draw[on]
            slot = t * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, slot, now)
            best = now == first[slot]
            owner[slot[best]] = x[best]
        open_texts = np.isinf(first.reshape(texts, registers)).any(axis=1)
        until = until * 2
        again = open_texts[text]
        values, weights, text = values[again], weights[again], text[again]
    return owner.reshape(texts, registers)


def band_hashes(owner: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash for each text and band of registers; equal bands at different places differ."""
    rows = owner.reshape(len(owner), bands, -1)
    sums = (rows * _powers(rows.shape[2] + 1)[1:]).sum(axis=2, dtype=np.uint64)
    return mixed(sums + np.arange(1, bands + 1, dtype=np.uint64) * _STEP).view(np.int64)
