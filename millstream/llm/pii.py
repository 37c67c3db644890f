"""Personal data in whole texts: fixed patterns, extended by a semi-Markov conditional random field.

The patterns give the base spans, which always stay. Around digits and '@' the
random field then scores whole candidate segments (a run of up to a few tokens
with a type) by features of the segment as one piece, and dynamic programming
chooses boundaries and types together. It is trained on the base spans and on
respelt copies of them, and adds spans written in ways the patterns miss.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import saved, text_or_empty

KINDS = ("email", "ip", "card", "phone")
# Documents with digits or '@' that the random field is trained on, on average.
FIT_DOCUMENTS = 2_000
# The least probability of a segment that the field may add.
CERTAINTY = 0.95
_LONGEST = 6
_CONTEXT = 2

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits, so runs are entered once.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start, then = at, at + 1
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = then = domain.end()
            yield start, free
        at = text.find("@", then)


def base_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind's pattern that also pass its check, by kind and start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if not _SIGNS.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]


_CUES = (
    re.compile(r"(?i)^\W*(e-?mail|mail|contact|write)\W*$"),
    re.compile(r"(?i)^\W*(ip|host|server|address)\W*$"),
    re.compile(r"(?i)^\W*(card|visa|mastercard|payment|iban)\W*$"),
    re.compile(r"(?i)^\W*(phone|tel|telephone|call|fax|mobile|cell)\W*$"),
)
_NUMERIC = re.compile(r"[0-9 ().+/-]+")
_AROUND_AT = re.compile(r"[\w.%+-]+ ?(?:@|\(at\)|\[at\]|\(@\)) ?[\w-]+(?: ?\. ?[\w-]+)+")
_FOUR_PARTS = re.compile(r"[0-9]{1,3}( ?[.,:] ?)[0-9]{1,3}(?:\1[0-9]{1,3}){2}")
_GROUPED = re.compile(r"[0-9]{4}([ ./-]+)[0-9]{4,6}(?:\1[0-9]{2,5}){1,3}")
_DIALLED = re.compile(r"(?:\+|00|\()[0-9]")


def _segment_features(segment: str, before: str) -> np.ndarray:
    """Features of a whole segment and of the word before it."""
    digits = _NOT_DIGIT.sub("", segment)
    n = len(digits)
    numeric = bool(_NUMERIC.fullmatch(segment))
    return np.array(
        [
            1.0,
            numeric,
            bool(_AROUND_AT.fullmatch(segment)),
            bool(_FOUR_PARTS.fullmatch(segment)),
            numeric and bool(_GROUPED.fullmatch(segment)),
            numeric and bool(_DIALLED.match(segment)),
            numeric and 9 <= n <= 12,
            numeric and 13 <= n <= 19,
            13 <= n <= 19 and _luhn(digits),
            n == 0,
            segment.count(" ") / _LONGEST,
            *(bool(cue.match(before)) for cue in _CUES),
        ],
        dtype=float,
    )


_FEATURES = len(_segment_features("", ""))


@dataclass
class Region:
    """Tokens around digits or '@', with the features of each segment (start, end) of up to `_LONGEST` tokens."""

    bounds: list[tuple[int, int]]
    segments: dict[tuple[int, int], np.ndarray]


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in "\"'<[{,;:!?":
        start += 1
    while start < end and text[end - 1] in "\"'>]},;:!?.":
        end -= 1
    return start, end


def _regions(text: str) -> Iterator[Region]:
    """Runs of tokens with a digit or '@', with a little context; long runs are cut into pieces."""
    last, tokens = 0, []
    for sign in _SIGNS.finditer(text):
        if sign.start() < last:
            continue
        start = sign.start()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = _TOKEN.match(text, start).end()
        if tokens and (start - tokens[-1][1] > 40 or len(tokens) >= 24):
            yield _region(text, tokens)
            tokens = []
        tokens.append((start, last))
    if tokens:
        yield _region(text, tokens)


def _region(text: str, tokens: list[tuple[int, int]]) -> Region:
    low = max(0, tokens[0][0] - 30)
    around = [m.span() for m in _TOKEN.finditer(text, low, tokens[-1][1] + 30)]
    first = next(i for i, t in enumerate(around) if t[1] > tokens[0][0])
    stop = next((i for i, t in enumerate(around) if t[0] >= tokens[-1][1]), len(around))
    bounds = around[max(0, first - _CONTEXT) : stop + _CONTEXT]
    segments = {}
    for i in range(len(bounds)):
        before = text[slice(*bounds[i - 1])] if i else ""
        for j in range(i + 1, min(i + _LONGEST, len(bounds)) + 1):
            a, b = _trimmed(text, bounds[i][0], bounds[j - 1][1])
            if b - a <= 80 and _SIGNS.search(text, a, b):
                segments[i, j] = _segment_features(text[a:b], before)
    return Region(bounds, segments)


def _sums(region: Region, scores: dict[tuple[int, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Log sums over all segmentations of the tokens before and after each position."""
    n = len(region.bounds)
    ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = behind[n] = 0.0
    by_end = sorted(scores, key=lambda s: s[1])
    k = 0
    for end in range(1, n + 1):
        ahead[end] = ahead[end - 1]
        while k < len(by_end) and by_end[k][1] == end:
            ahead[end] = np.logaddexp(ahead[end], ahead[by_end[k][0]] + np.logaddexp.reduce(scores[by_end[k]]))
            k += 1
    by_start = sorted(scores, key=lambda s: -s[0])
    k = 0
    for start in range(n - 1, -1, -1):
        behind[start] = behind[start + 1]
        while k < len(by_start) and by_start[k][0] == start:
            behind[start] = np.logaddexp(behind[start], behind[by_start[k][1]] + np.logaddexp.reduce(scores[by_start[k]]))
            k += 1
    return ahead, behind


def _probabilities(region: Region, weights: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    """For each segment, the probability of each kind over all segmentations of the region."""
    scores = {s: weights @ f for s, f in region.segments.items()}
    ahead, behind = _sums(region, scores)
    return {s: np.exp(ahead[s[0]] + v + behind[s[1]] - ahead[-1]) for s, v in scores.items()}


def _best_segments(region: Region, weights: np.ndarray) -> list[tuple[tuple[int, int], int]]:
    """The best segmentation: its entity segments with their kinds."""
    n, scores = len(region.bounds), {s: weights @ f for s, f in region.segments.items()}
    best, back = np.zeros(n + 1), [None] * (n + 1)
    for end in range(1, n + 1):
        best[end] = best[end - 1]
        for start in range(max(0, end - _LONGEST), end):
            if (start, end) in scores and best[start] + scores[start, end].max() > best[end]:
                best[end], back[end] = best[start] + scores[start, end].max(), (start, int(scores[start, end].argmax()))
    found, end = [], n
    while end:
        if back[end] is None:
            end -= 1
        else:
            start, kind = back[end]
            found.append(((start, end), kind))
            end = start
    return found


def _respelling(kind: str, own: str) -> str:
    if kind == "email":
        return own.replace("@", " @ ")
    if kind == "phone":
        return own.replace("+", "00", 1)
    if kind == "card":
        digits = _NOT_DIGIT.sub("", own)
        return ".".join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return own


def _respelt(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its base spans written in ways the patterns miss, and where they are then."""
    out, at, moved = "", 0, []
    for kind, a, b in sorted(spans, key=lambda s: s[1:]):
        if a >= at:
            out += text[at:a]
            own = _respelling(kind, text[a:b])
            moved.append((kind, len(out), len(out) + len(own)))
            out, at = out + own, b
    return out + text[at:], moved


def fit_segment_weights(texts: list[str], rounds: int = 6, rate: float = 0.5) -> np.ndarray:
    """Weights of the features for each kind, by stochastic ascent on the likelihood of the base spans."""
    examples = []
    for text in texts:
        spans = base_spans(text)
        for version, known in ((text, spans), _respelt(text, spans)) if spans else ((text, spans),):
            at = {(a, b): KINDS.index(kind) for kind, a, b in known}
            for region in _regions(version):
                true = {s: at[bounds] for s in region.segments if (bounds := _trimmed(version, region.bounds[s[0]][0], region.bounds[s[1] - 1][1])) in at}
                examples.append((region, true))
    weights = np.zeros((len(KINDS), _FEATURES))
    weights[:, 0] = -4.0
    order = np.random.default_rng(3)
    for turn in range(rounds):
        for i in order.permutation(len(examples)):
            region, true = examples[i]
            slope = np.zeros_like(weights)
            for segment, p in _probabilities(region, weights).items():
                slope -= np.outer(p, region.segments[segment])
            for segment, kind in true.items():
                slope[kind] += region.segments[segment]
            weights += rate / (1 + turn) * slope - 1e-5 * weights
    return weights


def find_spans(text: str, weights: np.ndarray, certainty: float = CERTAINTY) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans with those the random field adds where no base span lies."""
    base = base_spans(text)
    taken = sorted((a, b) for _, a, b in base)
    added = []
    for region in _regions(text):
        chosen = _best_segments(region, weights)
        sure = _probabilities(region, weights) if chosen else {}
        for segment, kind in chosen:
            a, b = _trimmed(text, region.bounds[segment[0]][0], region.bounds[segment[1] - 1][1])
            if sure[segment][kind] >= certainty and not any(x < b and a < y for x, y in taken):
                added.append((KINDS[kind], a, b))
    return base, sorted({*base, *added}, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Spans of personal data in every document.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the numbers of base
    spans; base_sha256, the digest of the base spans; and spans, all spans as
    kind:start:end in code points. A null text counts as empty. Repeated rows
    get equal results, an empty table gives an empty one, and other columns are
    ignored. The random field is trained on about `fit_documents` documents.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    signed = texts.where(F.col("text").rlike("[0-9@]"))
    share = min(1.0, fit_documents / max(signed.count(), 1))
    sample = saved(signed.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text"), "pii-sample")
    weights = fit_segment_weights([r["text"] for r in sample.orderBy("text").toLocalIterator()])

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def spans(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            base, every = find_spans(text, weights)
            kinds = [kind for kind, _, _ in base]
            rows.append((*(kinds.count(kind) for kind in KINDS), sha256(_written(base).encode()).hexdigest(), _written(every)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return texts.select("doc_id", spans("text").alias("of")).select("doc_id", "of.*")
