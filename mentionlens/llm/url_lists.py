"""URL filtering by lists that change over time.

A list entry is added and removed on dates. Its events become intervals in
which it is active, and every captured page is judged by the entries active
when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# How many of the most common names are looked up before all others.
COMMON_NAMES = 10_000


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and last dot; null if it has none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def names_of(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def active_intervals(events: DataFrame) -> DataFrame:
    """Intervals ``since`` (included) to ``until`` (excluded, null if still
    active) of each ``list`` and ``domain``.

    ``events`` has ``list``, ``domain``, ``at`` and ``added`` (true or false).
    An event repeated changes nothing; of an addition and a removal at the same
    time the addition counts. Rows with a null in any of these are left out.
    """
    rows = events.select("list", F.lower("domain").alias("domain"), "at", "added").dropna()
    rows = rows.groupBy("list", "domain", "at").agg(F.max("added").alias("added"))
    order = Window.partitionBy("list", "domain").orderBy("at")
    changes = rows.withColumn("before", F.lag("added", 1, False).over(order)).where("added <> before")
    spans = changes.withColumn("until", F.lead("at").over(order)).where("added")
    return spans.select("list", "domain", F.col("at").alias("since"), "until")


def without_unlisted(named: DataFrame, events: DataFrame) -> DataFrame:
    """The rows of ``named`` without those whose ``domain`` is among the most
    common ones and in none of the ``events``.

    Nearly all hosts share names like ``com``, which lists seldom hold. Dropped
    here, they don't travel to the lists, where each would fill one task.
    """
    # Names break ties, so that a repeated task finds the same ones.
    common = named.groupBy("domain").count().orderBy(F.desc("count"), "domain").limit(COMMON_NAMES).select("domain")
    held = events.select(F.lower("domain").alias("domain")).join(F.broadcast(common), "domain", "left_semi").distinct()
    unlisted = common.join(F.broadcast(held), "domain", "left_anti")
    return named.join(F.broadcast(unlisted), "domain", "left_anti")


def judge(captures: DataFrame, key: str, url: str, fetched: str, events: DataFrame) -> DataFrame:
    """For each ``key`` and fetch time of ``captures``: ``host``, and ``matches``,
    the sorted list entries (list and domain) that were active for the host or
    a domain above it at that time; empty if none was.

    A capture without host or time matches nothing. Repeated rows are judged
    once. Hosts and times are reduced to distinct pairs before they meet the
    lists, so a host with very many pages costs as much as its fetch times.
    """
    rows = captures.select(F.col(key).alias("key"), F.col(fetched).alias("fetched"), host_of(F.col(url)).alias("host"))
    visits = rows.select("host", "fetched").dropna().distinct()
    named = visits.withColumn("domain", F.explode(names_of(F.col("host"))))
    spans = active_intervals(events)
    active = without_unlisted(named, events).join(spans, "domain").where("fetched >= since and (until is null or fetched < until)")
    entry = F.struct("list", "domain")
    found = active.groupBy("host", "fetched").agg(F.sort_array(F.collect_set(entry)).alias("matches"))
    nothing = F.array().cast(found.schema["matches"].dataType)
    judged = rows.distinct().join(found, ["host", "fetched"], "left")
    return judged.select("key", "fetched", "host", F.coalesce("matches", nothing).alias("matches"))
