"""Filtering captured pages by block lists as they stood when each page was fetched.

A list is a history: entries for hosts are added and removed on dates. Each addition becomes a
validity interval that ends with the next event of the same entry. A capture is then joined, as
of its fetch time, to the entries for its host and the domains above it. Replaying an old crawl
gives the decisions of its time, and a host listed later keeps its earlier pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host without user, port and a final dot; NULL if the URL has none."""
    host = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and every domain above it, the top-level one included."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(events: DataFrame) -> DataFrame:
    """``entry, valid_from, valid_until`` from ``entry, changed_at, listed``: the times during which
    an entry is on the list. ``valid_until`` is NULL for entries still listed.

    Events without an entry or date are ignored. Of events at the same moment, a removal wins.
    Adding a listed entry again changes nothing.
    """
    known = events.filter("entry IS NOT NULL AND changed_at IS NOT NULL")
    at_once = known.groupBy(F.lower("entry").alias("entry"), "changed_at").agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    in_time = Window.partitionBy("entry").orderBy("changed_at")
    turns = at_once.withColumn("_before", F.lag("listed", 1, False).over(in_time)).filter("listed <> _before")
    turns = turns.withColumn("valid_until", F.lead("changed_at").over(in_time))
    return turns.filter("listed").select("entry", F.col("changed_at").alias("valid_from"), "valid_until")


def filter_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """``page_id, fetched_at, host, blocked, entry, valid_from`` for every row of ``captures``
    (``page_id, url, fetched_at``).

    ``entry`` is the longest matching domain on the list at the fetch time. An interval includes
    its start and not its end. Captures without a host or a fetch time are not blocked. A page
    captured several times has a row, and a decision, for each time.

    Pages of one host share few combinations of host and hour, so those are matched instead of
    the captures: a host with a third of all pages costs one row per hour.
    """
    hour = F.date_trunc("hour", "fetched_at")
    pages = captures.select("page_id", host_of(F.col("url")).alias("host"), "fetched_at", hour.alias("hour"))
    keys = pages.filter("host IS NOT NULL AND hour IS NOT NULL").select("host", "hour").distinct()
    keys = keys.select("host", "hour", F.explode(domains_of(F.col("host"))).alias("entry"))
    overlaps = (F.col("valid_from") < F.col("hour") + F.expr("INTERVAL 1 HOUR")) & (
        F.col("valid_until").isNull() | (F.col("valid_until") > F.col("hour"))
    )
    active = keys.join(validity_intervals(events), "entry").filter(overlaps)
    active = active.groupBy("host", "hour").agg(F.collect_list(F.struct(F.length("entry").alias("size"), "entry", "valid_from", "valid_until")).alias("active"))
    at_fetch = F.filter(
        "active", lambda e: (e["valid_from"] <= F.col("fetched_at")) & (e["valid_until"].isNull() | (e["valid_until"] > F.col("fetched_at")))
    )
    match = F.array_max(at_fetch)
    found = pages.join(active, ["host", "hour"], "left").select("page_id", "fetched_at", "host", match.alias("match"))
    return found.select(
        "page_id", "fetched_at", "host", F.col("match").isNotNull().alias("blocked"),
        F.col("match.entry").alias("entry"), F.col("match.valid_from").alias("valid_from"),
    )
