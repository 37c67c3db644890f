"""Text that is not exactly one JSON object, and values at the edge of what is a number. All rows are made up."""

import math

import pytest
from pyspark.sql import functions as F

from millstream.functions import json as J
from millstream.functions.time import is_iso_datetime

CASES = {
    '{"a":1}': ["a"], ' {"a":1, "b":{"c":[1,{}]}}\n': ["a", "b"], "{}": [], '{"a":[NaN,NaN]}': ["a"], '{"a":                    NaN}': ["a"], '{"a":"}{"}': ["a"],
    '{"a":1}}': None, '{"a":1} x}': None, '{"a":1},"b":1}': None, '{"a":1}]}': None, "{'a':1}": None, '{"a":1}{"b":2}': None, "[1]": None, "": None, "null": None, '{"a":INF}': None, '{"a":1},{"b":2}': None,
}


@pytest.mark.parametrize("text", CASES)
def test_only_one_whole_object_is_decoded(spark, text):
    row = spark.createDataFrame([(text,)], "text string").select(J.object_keys(J.decode_object(F.col("text")))).first()
    assert row[0] == CASES[text]


def test_signed_nan_and_trailing_line_breaks(spark):
    row = spark.createDataFrame([('{"a":"-nan","b":12345678901234567890}', "2025-07-10T00:00:00Z\n")], "text string, time string")
    obj = J.decode_object(F.col("text"))
    number, long, time = row.select(J.coerce_double(J.field(obj, "a")), J.python_text(J.field(obj, "b")), is_iso_datetime(F.col("time"))).first()
    assert math.isnan(number) and long == "12345678901234567890" and time is False


def test_any_single_json_value_is_json(spark):
    """The texts are made up; each holds one JSON value or only looks as if it did."""
    good = ['{"a":1}', "[1,2]", " 12 ", '"x"', "null", "NaN", '{"a":{"b":[1]}}']
    bad = ['{"a":1}{"b":2}', "[1,2] x", "1 2", "{'a':1}", "1,2", "", "+INF", '{"a":1', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string").select("text", J.is_json(F.col("text")).alias("ok")).collect()
    assert [r.text for r in rows if r.ok] == good


def test_last_of_repeated_keys_counts(spark):
    obj = J.decode_object(F.lit('{"a":1,"b":5,"a":2}'))
    row = spark.range(1).select(J.field(obj, "a").cast("int").alias("a"), J.field(obj, "b").cast("int").alias("b"), J.field(obj, "c").isNull().alias("c")).first()
    assert tuple(row) == (2, 5, True)
