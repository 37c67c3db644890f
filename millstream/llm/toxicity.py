"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

A lexicon of words and word beginnings is learned from labelled documents.
Each text then becomes a few rates: lexicon hits, hits close to a second
person, capitals, punctuation and disguised spellings. The trees see nothing
else of a document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import saved, text_or_empty

# Labelled documents used for fitting, on average.
FIT_DOCUMENTS = 20_000
LEXICON_ENTRIES = 5_000
_STEM_LENGTHS = (4, 5, 6)
_SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
# Characters that stand for letters in disguised spellings.
_DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "", "-": "", ".": "", "_": ""})
_EDGES = re.compile(r"^\W+|\W+$")
_STRONG, _WEAK, _YOU, _CAPITAL, _SHOUTED, _MIXED, _DISGUISED = (1 << i for i in range(7))
_NEAR = 4


class _WordMarks(dict):
    """Marks of each word, worked out once."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self._lexicon = lexicon

    def _hit(self, word: str) -> int:
        odds = max([self._lexicon.get("=" + word, 0.0), *(self._lexicon.get(word[:n], 0.0) for n in _STEM_LENGTHS if len(word) >= n)])
        return _STRONG if odds >= 3 else _WEAK if odds > 0 else 0

    def __missing__(self, token: str) -> int:
        word = _EDGES.sub("", token)
        low = word.lower()
        marks = self._hit(low) | _YOU * (low in _SECOND_PERSON) | _CAPITAL * (low != word) | _SHOUTED * (len(word) > 2 and word.isupper())
        if word and not word.isalpha() and any(c.isalpha() for c in word):
            marks |= _MIXED
            if not marks & _STRONG and self._hit(low.translate(_DISGUISE)) == _STRONG:
                marks |= _STRONG | _DISGUISED
        self[token] = marks
        return marks


def _rates(text: str, known: _WordMarks) -> list[float]:
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    marks = np.fromiter(map(known.__getitem__, words), np.uint8, len(words))
    strong, you = np.flatnonzero(marks & _STRONG), np.flatnonzero(marks & _YOU)
    after = np.searchsorted(you, strong - _NEAR)
    near = int((np.append(you, 1 << 60)[after] <= strong + _NEAR).sum())
    share = [np.count_nonzero(marks & m) / n for m in (_STRONG, _WEAK, _CAPITAL, _SHOUTED, _MIXED, _DISGUISED)]
    return [*share, float(len(strong)), near / n, text.count("!") / size, text.count("?") / size, (text.count(",") + text.count(".")) / size]


def _features(text: Column, lexicon: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def rates(texts: pd.Series) -> pd.Series:
        known = _WordMarks(lexicon)
        out = []
        for text in texts:
            if len(known) > 400_000:
                known.clear()
            out.append(_rates(text, known))
        return pd.Series(out, dtype=object)

    return array_to_vector(rates(text))


def _lexicon(labelled: DataFrame, entries: int) -> dict[str, float]:
    """Words ('=word') and word beginnings found far more often in toxic than in other documents, with their log odds."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = F.flatten(F.transform(words, lambda w: F.array(F.concat(F.lit("="), w), *(F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in _STEM_LENGTHS))))
    # Copies of one text would pass off its chance words as typical.
    different = labelled.dropDuplicates(["text"])
    total = different.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    found = (
        different.select("toxic", F.explode(F.array_distinct(stems)).alias("stem"))
        .where("stem is not null and length(stem) > 2")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .withColumn("odds", F.log((F.col("bad") + 0.5) / (total[0] + 1)) - F.log((F.col("good") + 1.5) / (total[1] + 1)))
        .where((F.col("odds") > 2) & (F.col("bad") >= max(5, total[0] // 100)))
    )
    return {r["stem"]: r["odds"] for r in found.orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "stem").limit(entries).collect()}


def _raw_score(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """`rows` with `raw`, the trees' own probability of label 1."""
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


@dataclass
class ToxicityModel:
    """A fitted scorer. Without trees (the labels held a single class) `base` is every document's score."""

    lexicon: dict[str, float]
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """`row`, a struct of all columns of `docs`, and `score` from 0 to 1. A null text counts as empty."""
        rows = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
        if self.trees is None:
            return rows.select("row", F.lit(self.base).alias("score"))
        scored = self.calibration.transform(_raw_score(self.trees, rows.select("row", _features(F.col("text"), self.lexicon).alias("features"))))
        # A thousandth of the trees' own score keeps their order within a calibrated step.
        return scored.select("row", (0.999 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")) + 0.001 * F.col("raw")).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept back from fitting: one in five by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS, entries: int = LEXICON_ENTRIES) -> ToxicityModel:
    """Fits on about `fit_documents` labelled documents, chosen by a hash of their ids, none of them held out.

    Labels other than 0 and 1 are left aside.
    """
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_documents / max(usable.count(), 1))
    chosen = saved(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)), "toxicity-labels")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = saved(texts.join(chosen, "doc_id"), "toxicity-fit")
    bad, every = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if bad in (0, every):
        return ToxicityModel({}, float(bad > 0))
    lexicon = _lexicon(labelled, entries)
    calibrating = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) == 0
    features = _features(F.col("text"), lexicon).alias("features")
    rows = saved(labelled.select(F.col("toxic").cast("double").alias("label"), calibrating.alias("calibrating"), features), "toxicity-features")
    split = rows.groupBy("calibrating").agg(F.countDistinct("label").alias("classes")).where("classes = 2").count() == 2
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=5).fit(rows.where("not calibrating") if split else rows)
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated")
    return ToxicityModel(lexicon, bad / every, trees, calibration.fit(_raw_score(trees, rows.where("calibrating") if split else rows)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5 on) of every document.

    Null texts count as empty and are scored too. Repeated rows get equal
    scores. Without usable labels every score is 0; with a single class, that
    class. An empty table gives an empty result.
    """
    scored = fit_toxicity(docs, labels).score(docs).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents scored below 0.5, with all their columns."""
    return fit_toxicity(docs, labels).score(docs).where("score < 0.5").select("row.*")
