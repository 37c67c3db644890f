"""Removal of lines that many documents share: menus, footers, licence lines.

Lines are normalised and hashed, the distinct documents of each hash are
counted, and every document loses its lines whose hash reaches the threshold,
except the first document that holds them. What is left is put together again
by position. Line texts never cross the network; their 128-bit hashes do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import join_counted, saved, text_or_empty

WHITE_SPACE = " \t\n\v\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case.

    Trimming a set of characters and replacing them one by one are slow, so
    only lines that need it take that way.
    """
    at_ends = reduce(Column.__or__, (line.startswith(c) | line.endswith(c) for c in WHITE_SPACE))
    stripped = F.when(at_ends, F.btrim(line, F.lit(WHITE_SPACE))).otherwise(line)
    ascii_only = F.octet_length(stripped) == F.char_length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, _UPPER, _UPPER.lower()))


def _split(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _without(lines: Column, places: Column) -> Column:
    """The lines at all places but the given ones, which are in order."""
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
    ends = F.concat(places, F.array(F.size(lines)))
    gaps = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["start"] + 1, g["end"] - g["start"])))


def without_repeated_lines(docs: DataFrame, min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """Each document's doc_id, text without repeated lines, n_lines before, and n_dropped.

    Lines end at a line feed only. A key of at least `min_length` characters
    in at least `min_documents` documents stays in the document with the
    smallest doc_id, there as often as it occurs, and goes from all others. A
    null or empty text is one empty line. Rows with the same doc_id count as
    one document; a row without doc_id keeps all lines and counts for nothing.
    Texts of any length are taken whole, other columns are left out.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("_version", F.xxhash64("text"))
    lines = texts.select("doc_id", "_version", F.posexplode(_split(F.col("text"))).alias("place", "line"))
    key = line_key(F.col("line"))
    keys = lines.select("doc_id", "_version", "place", F.when(F.char_length(key) >= min_length, F.unhex(F.md5(key))).alias("key"))
    keyed = saved(keys, "line-keys").where(F.col("key").isNotNull())
    holders = keyed.groupBy("key").agg(
        F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")
    )
    repeated = saved(holders.where(F.col("documents") >= min_documents).drop("documents"), "repeated-lines")
    dropped = join_counted(keyed, repeated, "key", "rows", "doc_id").where(F.col("doc_id") > F.col("first"))
    places = dropped.groupBy("doc_id", "_version").agg(F.sort_array(F.collect_set("place")).alias("places"))
    split = texts.join(places, ["doc_id", "_version"], "left").withColumn("lines", _split(F.col("text")))
    kept = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(_without(F.col("lines"), F.col("places")), "\n"))
    return split.select(
        "doc_id", kept.alias("text"), F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_dropped"),
    )
