"""Number text as built-in column expressions.

Spark prints a double the way the JVM does: the shortest digits that read
back as the same value, in positional form between 1e-3 and 1e7 and as
`1.0E7` outside it. Chat messages should print numbers as the Python
collector did, which switches to exponent form only below 1e-4 or from 1e16
and writes `1e+16`. `python_float_text` rewrites the JVM form into that one
without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rest(s: Column, start: Column) -> Column:
    """s from 1-based position `start` to its end."""
    return F.substring(s, start, F.length(s) + 1)


def _positional(digits: Column, exp: Column) -> Column:
    """Significant digits d1d2... with d1 at 10**exp, written positionally."""
    n = F.length(digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp + 1 - n, F.lit(0))), F.lit(".0"))
    split = F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), _rest(digits, exp + 2))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.greatest(-exp - 1, F.lit(0))), digits)
    return F.when(exp < 0, small).when(n <= exp + 1, whole).otherwise(split)


def python_float_text(d: Column) -> Column:
    """A double as Python's repr() prints a float: 95.0, 0.0001, 1e-05, 1e+16, nan, inf."""
    jvm = d.cast("string")
    mantissa = F.regexp_extract(jvm, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(jvm, r"E(-?\d+)$", 1).cast("int")
    stripped = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    sign = F.when(jvm.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    sci_mantissa = F.when(
        F.length(digits) > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), _rest(digits, F.lit(2)))
    ).otherwise(digits)
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(exp).cast("string"), 2, "0")
    )
    sci = F.concat(sign, sci_mantissa, F.lit("e"), exp_text)
    positional = F.concat(sign, _positional(digits, exp))
    rewritten = F.when((exp >= -4) & (exp < 16), positional).otherwise(sci)
    return (
        F.when(F.isnan(d), F.lit("nan"))
        .when(d == float("inf"), F.lit("inf"))
        .when(d == float("-inf"), F.lit("-inf"))
        .when(jvm.contains("E"), rewritten)
        .otherwise(jvm)
    )


def scrape_value_text(d: Column) -> Column:
    """A gauge value for the text exposition format: shortest round-trip digits, NaN, +Inf or -Inf."""
    return (
        F.when(F.isnan(d), F.lit("NaN"))
        .when(d == float("inf"), F.lit("+Inf"))
        .when(d == float("-inf"), F.lit("-Inf"))
        .otherwise(python_float_text(d))
    )
