"""Word counts over lines of text.

Two tokenisers are offered because the two sample jobs disagree:

* `word_count` splits on Unicode white space, which includes tabs, U+00A0,
  U+3000 and the separators U+001C to U+001F, and never yields an empty word.
* `word_count_ascii` splits on runs of ASCII white space the way a JVM
  `String.split("\\s+")` does: an empty line yields one empty word, a line that
  starts with white space yields an empty word first, and trailing empty
  pieces are dropped, so a line of only white space yields nothing.

Both count with a hash aggregation that combines per task before the shuffle,
so frequent words cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space as Python's str.split() sees it: Java's Unicode \s plus U+001C..U+001F.
UNICODE_SPACE = r"(?U)[\s\x{1C}-\x{1F}]+"
ASCII_SPACE = r"[ \t\n\x{0B}\f\r]+"


def unicode_words(line: Column) -> Column:
    """Maximal runs of non-white-space characters; never an empty word."""
    return F.filter(F.split(line, UNICODE_SPACE), lambda w: w != "")


def ascii_words(line: Column) -> Column:
    """Pieces between runs of ASCII white space, keeping a leading empty piece and dropping trailing ones."""
    trimmed = F.regexp_replace(line, ASCII_SPACE + r"\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ASCII_SPACE))
    )


def count_words(lines: DataFrame, words: Column) -> DataFrame:
    exploded = lines.select(F.explode(words).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    return count_words(lines, unicode_words(F.col(column)))


def word_count_ascii(lines: DataFrame, column: str = "value") -> DataFrame:
    return count_words(lines, ascii_words(F.col(column)))


def tab_separated(counts: DataFrame) -> DataFrame:
    """word, a tab, then the count in decimal digits: one output line per word."""
    return counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string")).alias("line"))


# --- reference SQL (DuckDB, over a view `text_lines`) ---------------------------------
# RE2 has no Unicode \s, so the white space class is spelled out: ASCII white space,
# U+001C..U+001F, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.

_UNICODE_SPACE_RE2 = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
_ASCII_SPACE_RE2 = r"[ \t\n\x{0B}\x{0C}\r]+"

TEXT_SOURCE_SQL = "SELECT line AS value FROM text_lines"

WORD_COUNT_SQL = f"""SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '{_UNICODE_SPACE_RE2}')) AS word FROM text_lines) AS w
WHERE word <> '' GROUP BY word"""

WORD_COUNT_ASCII_SQL = f"""SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(CASE
        WHEN line = '' THEN ['']
        WHEN regexp_replace(line, '{_ASCII_SPACE_RE2}$', '') = '' THEN CAST([] AS VARCHAR[])
        ELSE regexp_split_to_array(regexp_replace(line, '{_ASCII_SPACE_RE2}$', ''), '{_ASCII_SPACE_RE2}') END) AS word
      FROM text_lines) AS w
GROUP BY word"""

WORD_COUNT_TEXT_OUTPUT_SQL = f"""SELECT word || chr(9) || CAST(count AS VARCHAR) AS line FROM ({WORD_COUNT_ASCII_SQL}) AS c"""
