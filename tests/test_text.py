"""Tokenisers on lines built here, including the cases that tell them apart."""

from __future__ import annotations

from millstream.operators import text

LINES = [" a  b ", "", "   ", "a b", "x　y\tz", "p\x1cq", "c\xa0d", "Motor motor, motor"]


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_unicode_tokeniser(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "value string")
    assert _counts(text.word_count(df)) == {
        "a": 2, "b": 2, "x": 1, "y": 1, "z": 1, "p": 1, "q": 1, "c": 1, "d": 1,
        "Motor": 1, "motor,": 1, "motor": 1,
    }


def test_ascii_tokeniser(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "value string")
    assert _counts(text.word_count_ascii(df)) == {
        "": 2, "a": 2, "b": 2, "x　y": 1, "z": 1, "p\x1cq": 1, "c\xa0d": 1,
        "Motor": 1, "motor,": 1, "motor": 1,
    }


def test_tab_separated_lines(spark):
    df = spark.createDataFrame([("",), ("a b",)], "value string")
    lines = sorted(r.line for r in text.tab_separated(text.word_count_ascii(df)).collect())
    assert lines == ["\t1", "a\t1", "b\t1"]
