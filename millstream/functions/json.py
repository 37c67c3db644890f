"""JSON message values as Spark column expressions.

A message value is decoded once into `map<string, variant>`. The JSON reader
accepts the bare NaN, Infinity and -Infinity tokens devices send, keeps each
value's JSON type, and keeps the last of repeated keys. Field presence is a
map lookup, so a field holding JSON null is present while a missing field is
not.

Coercion follows the collector's rules for numbers: an integer field takes a
JSON integer, truncates a JSON number with a fraction toward zero, reads true
and false as 1 and 0, and parses a string only when it is an optional sign and
digits. A double field also takes NaN and Infinity tokens and strings such as
"24.5", "1e3", "nan" or "-inf". Everything else is NULL. All of it runs as
built-in expressions, never as a Python function per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from millstream.functions.numbers import python_float_text

# JSON white space around a document.
_JSON_SPACE = "[ \\t\\n\\r]*"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*\z"
SIGNED_NAN_TEXT = r"(?i)^\s*[+-]nan\s*\z"
DOUBLE_TEXT = (
    r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*\z"
)

# A JSON string literal, written as an unrolled loop with possessive quantifiers so that
# long values never recurse in the regex engine.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Tokens that the reader takes for numbers although only NaN, Infinity and -Infinity are.
_SIGNED_TOKEN = r"[+-]INF|\+Infinity|[+-]NaN"


def utf8_text(value: Column) -> Column:
    """Message bytes as text, NULL when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _framed(text: Column, mark: Column) -> Column:
    """The text as the first of two elements of an array, the second an object with the key `mark`.

    Only if nothing but one value stands in the text does the second element
    come out where it was put.
    """
    return F.concat(F.lit("["), text, F.lit(',{"'), mark, F.lit('":0}]'))


def _end_mark(text: Column) -> Column:
    """A key that the text itself cannot hold by chance."""
    return F.concat(F.lit("end"), F.xxhash64(text).cast("string"))


def _has_odd_token(text: Column) -> Column:
    # Plain searches come first: patterns are slow on long texts, and few texts need them.
    suspect = reduce(Column.__or__, (text.contains(token) for token in ("+INF", "-INF", "+Infinity", "+NaN", "-NaN")))
    return suspect & text.rlike(_SIGNED_TOKEN) & F.regexp_replace(text, _JSON_STRING, '""').rlike(_SIGNED_TOKEN)


def is_json(text: Column) -> Column:
    """Whether `text` is exactly one JSON value of any type; false for NULL."""
    mark = _end_mark(text)
    both = F.from_json(_framed(text, mark), "array<variant>", {"allowSingleQuotes": "false"})
    ends = F.try_variant_get(F.get(both, F.lit(1)), "$", "map<string, int>")
    whole = (F.size(both) == 2) & F.get(both, F.lit(0)).isNotNull() & F.map_contains_key(ends, mark)
    return F.coalesce(whole & ~_has_odd_token(text), F.lit(False))


def decode_object(text: Column) -> Column:
    """The JSON object in `text` as map<string, variant>; NULL for anything that is not exactly one object.

    Repeated keys within nested objects need the session setting
    spark.sql.variant.allowDuplicateKeys.
    """
    mark = _end_mark(text)
    both = F.from_json(_framed(text, mark), "array<map<string, variant>>", {"allowSingleQuotes": "false"})
    whole = (F.size(both) == 2) & F.map_contains_key(F.get(both, F.lit(1)), mark)
    return F.when(whole & ~_has_odd_token(text) & text.rlike(f"^{_JSON_SPACE}\\{{"), F.get(both, F.lit(0)))


def read_fields(text: Column, names: list[str]) -> Column:
    """The text parsed once for `whole_fields`; store it as an attribute before use."""
    fields = "".join(f"`{name}`: variant, " for name in names)
    framed = F.concat(F.lit("["), text, F.lit(',{"_end":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(framed, f"array<struct<{fields}_end: bigint>>", {"allowSingleQuotes": "false"})


def whole_fields(text: Column, read: Column) -> Column:
    """The named fields of the JSON object in `text` as a struct of variants; NULL for anything but exactly one object.

    A missing field is NULL, a field holding JSON null is a variant of its own,
    and the last of repeated keys counts.
    """
    whole = (F.size(read) == 2) & (F.get(read, F.lit(1))["_end"] == F.xxhash64(text))
    return F.when(whole & ~_has_odd_token(text) & text.rlike(f"^{_JSON_SPACE}\\{{"), F.get(read, F.lit(0)))


def object_keys(obj: Column) -> Column:
    """Top-level field names in order of appearance."""
    return F.array_distinct(F.map_keys(obj))


def has_field(obj: Column, name: str) -> Column:
    return F.map_contains_key(obj, F.lit(name))


def field(obj: Column, name: str) -> Column:
    """A field as a variant, the last one where its key is repeated; NULL when absent."""
    place = F.array_position(F.reverse(F.map_keys(obj)), F.lit(name)).cast("int") - 1
    return F.get(F.reverse(F.map_values(obj)), place)


def json_type(v: Column) -> Column:
    """BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_json_string(v: Column, t: Column | None = None) -> Column:
    return (json_type(v) if t is None else t) == "STRING"


def is_json_boolean(v: Column, t: Column | None = None) -> Column:
    return (json_type(v) if t is None else t) == "BOOLEAN"


def is_json_number(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def as_string(v: Column, t: Column | None = None) -> Column:
    """A JSON string's text; NULL for any other JSON type."""
    return F.when(is_json_string(v, t), F.try_variant_get(v, "$", "string"))


def as_boolean(v: Column, t: Column | None = None) -> Column:
    """A JSON boolean; NULL for any other JSON type."""
    return F.when(is_json_boolean(v, t), F.try_variant_get(v, "$", "boolean"))


def coerce_long(v: Column, t: Column | None = None) -> Column:
    """Integer coercion: JSON integers, truncated JSON numbers, booleans, and digit strings.

    `t` is the value's JSON type when the caller has already computed it.
    """
    text = F.try_variant_get(v, "$", "string")
    return F.when(~is_json_string(v, t) | text.rlike(INTEGER_TEXT), F.try_variant_get(v, "$", "bigint"))


def coerce_double(v: Column, t: Column | None = None) -> Column:
    """Double coercion: JSON numbers and non-finite tokens, booleans, and numeric strings."""
    text = F.try_variant_get(v, "$", "string")
    number = F.when(~is_json_string(v, t) | text.rlike(DOUBLE_TEXT), F.try_variant_get(v, "$", "double"))
    return F.coalesce(number, F.when(is_json_string(v, t) & text.rlike(SIGNED_NAN_TEXT), F.lit(float("nan"))))


def json_text_of_key(v: Column) -> Column:
    """A JSON value as the collector writes a message key: its text, as str() would print it."""
    return (
        F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))
        .when(is_json_boolean(v), F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .when(json_type(v) == "BIGINT", F.try_variant_get(v, "$", "string"))
        .when(is_json_number(v), python_float_text(F.try_variant_get(v, "$", "double")))
        .when(is_json_null(v), F.lit("None"))
    )


def python_text(v: Column, t: Column | None = None) -> Column:
    """A JSON value as Python prints it inside a list: 1200, 95.0, 'text', True, None."""
    t = json_type(v) if t is None else t
    s = F.try_variant_get(v, "$", "string")
    escaped = F.replace(F.replace(s, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return (
        F.when(t == "STRING", F.concat(F.lit("'"), escaped, F.lit("'")))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .when((t == "BIGINT") | t.rlike(r"^DECIMAL\((19|[23]\d), ?0\)"), s)
        .when(is_json_number(v, t), python_float_text(F.try_variant_get(v, "$", "double")))
        .when(t == "VOID", F.lit("None"))
        .otherwise(F.to_json(v))
    )
