"""URL filter lists as of the time a page was fetched.

Filter lists change: an entry is added on one day and taken off on another.
Each dated entry becomes an interval in which it held, and every capture is
judged by the entries that held when it was fetched. Only joins and column
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstream.llm.tables import saved

_ADDRESS = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)(?::[0-9]*)?([^?#\s]*)"


def _url_keys(url: Column) -> Column:
    """What a list entry may name to cover a URL: the host, each parent domain, and the host with each leading folder."""
    address = F.regexp_replace(url, r"^\s*([A-Za-z][A-Za-z0-9+.-]*:)", "")
    host = F.rtrim(F.lower(F.regexp_extract(address, _ADDRESS, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    folders = F.split(F.regexp_extract(address, _ADDRESS, 2), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(
        F.size(folders) > 2,
        F.transform(F.sequence(F.lit(2), F.size(folders) - 1), lambda i: F.concat(host, F.array_join(F.slice(folders, 1, i), "/"), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.concat(domains, paths))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """pattern, valid_from and valid_to (null: still holds) of every stretch in which an entry was listed.

    `entries` has pattern, changed_at and listed (true: added, false: taken
    off). Of several changes at one time, taking off wins. Entries with nulls
    are left aside.
    """
    changes = entries.where("pattern is not null and changed_at is not null and listed is not null")
    changes = changes.groupBy(F.lower("pattern").alias("pattern"), "changed_at").agg(F.min("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("pattern").orderBy("changed_at"))
    return changes.withColumn("valid_to", until).where("listed").select("pattern", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, blocked, and the longest pattern that blocked each capture.

    A pattern is a domain, which covers its subdomains, or a host with leading
    folders such as 'example.org/ads/'. A capture without a URL, host or time
    is never blocked. Repeated captures give repeated rows; other columns are
    ignored, and without entries nothing is blocked.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    held = saved(validity_intervals(entries), "list-intervals")
    keys = captures.where("fetched_at is not null").select("url", "fetched_at", F.explode(_url_keys(F.col("url"))).alias("pattern"))
    active = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = keys.join(held, "pattern").where(active)
    longest = F.max(F.struct(F.length("pattern").alias("size"), "pattern"))["pattern"]
    hits = saved(hits.groupBy("url", "fetched_at").agg(longest.alias("pattern")), "blocked-captures")
    return captures.join(hits, ["url", "fetched_at"], "left").select("page_id", "url", "fetched_at", F.col("pattern").isNotNull().alias("blocked"), "pattern")
