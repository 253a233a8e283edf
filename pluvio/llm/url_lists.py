"""URL filters as of the time of each capture.

A list's history holds one row for each time that a domain was added or removed. Each addition is valid until the next
row of the same domain and list; a capture is blocked if an entry for its host, or for a domain above it, was valid
when it was fetched.

Captures without a URL, a host or a fetch time are never blocked. Of several rows for a domain at the same time, a
removal counts last; repeated additions go on as one. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity(history: DataFrame) -> DataFrame:
    """domain, list, valid_from and valid_to (null while open) from `history` (domain, list, added, changed_at)."""
    order = Window.partitionBy("domain", "list").orderBy("changed_at", F.col("added").desc())
    return (history.filter("domain IS NOT NULL AND changed_at IS NOT NULL AND added IS NOT NULL")
            .withColumn("domain", F.lower("domain")).withColumn("until", F.lead("changed_at").over(order))
            .filter("added AND (until IS NULL OR until > changed_at)")
            .select("domain", "list", F.col("changed_at").alias("valid_from"), F.col("until").alias("valid_to")))


def filter_captures(captures: DataFrame, history: DataFrame, spread: int = 32) -> DataFrame:
    """Every capture (page_id, url, fetched_at) with `blocked` and `matches`, the entries valid when it was fetched.

    A host's entries are gathered once and joined to its captures as of their times. The captures of each host are dealt
    over `spread` join keys, so that a host with very many pages is no single task's work; only the few listed hosts
    are repeated for it.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = captures.select("page_id", "url", "fetched_at", host.alias("host"),
                           F.pmod(F.xxhash64("page_id", "url", "fetched_at"), F.lit(spread)).alias("part"))
    hosts = rows.filter("host != ''").select("host").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    entries = (hosts.withColumn("domain", F.explode(above)).join(validity(history), "domain").groupBy("host")
               .agg(F.array_sort(F.collect_list(F.struct("domain", "list", "valid_from", "valid_to"))).alias("entries"))
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long")))))
    valid = F.filter("entries", lambda e: (e["valid_from"] <= F.col("fetched_at")) & (
        e["valid_to"].isNull() | (e["valid_to"] > F.col("fetched_at"))))
    matches = F.coalesce(F.transform(valid, lambda e: F.concat_ws(":", e["list"], e["domain"])), F.array().cast("array<string>"))
    return rows.join(entries, ["host", "part"], "left").select(
        "page_id", "url", "fetched_at", matches.alias("matches")).withColumn("blocked", F.size("matches") > 0)
