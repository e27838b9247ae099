"""Judge each capture of a crawl by the URL lists that were in force when it was fetched.

Temporal join: the dated entries of the lists become intervals of validity, the intervals
that concern a host become consecutive spells with the lists in force, and an as-of join
finds for each capture the spell that holds its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The host in an address: after ``//`` and user info, up to a port, path, query or fragment.
HOST = (
    r"(?i)^[\x00-\x20]*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#\\]*@)?"
    r"(\[[^\]/?#\\]*\]|[^:/?#\\\x00-\x20]*)"
)


def host_of(url: Column) -> Column:
    """Host of ``url`` in lower case without a final dot; NULL where there is none.

    Crawled addresses often break the rules for URLs, such as by a space or ``|`` in the
    path or ``_`` in the host; their hosts are found too.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, HOST, 1)), r"\.+$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals during which a list names a domain.

    ``entries``: ``list``, ``domain``, ``listed`` (true: added, false: taken off) and
    ``at``.  An addition holds from its time until the next entry of its list and domain
    at a later time; of entries at one time, an addition wins.  Entries with a NULL say
    nothing.
    """
    changes = (
        entries.select("list", F.lower("domain").alias("domain"), "listed", "at")
        .dropna()
        .groupBy("list", "domain", "at")
        .agg(F.max("listed").alias("listed"))
    )
    later = Window.partitionBy("list", "domain").orderBy("at")
    return (
        changes.withColumn("until", F.lead("at").over(later))
        .where("listed")
        .select("list", "domain", F.col("at").alias("since"), "until")
    )


def host_spells(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Consecutive spells of each host in ``hosts`` (column ``host``) with the ``lists``
    that name it or a domain above it; times under no list are left out."""
    labels = lambda name: F.size(F.split(name, r"\."))
    # only as many last labels as some listed domain has, since malformed hosts can be very long
    depths = intervals.select(labels("domain").alias("depth")).distinct()
    named = (
        hosts.join(F.broadcast(depths), labels("host") >= F.col("depth"))
        .select("host", F.expr("substring_index(host, '.', -depth)").alias("domain"))
        .join(intervals, "domain")
        .select("host", "list", "since", "until")
    )
    edges = named.select("host", F.explode(F.array("since", "until")).alias("start"))
    spells = edges.dropna().distinct().withColumn(
        "end", F.lead("start").over(Window.partitionBy("host").orderBy("start"))
    )
    return (
        spells.join(named, "host")
        .where("since <= start and (until is null or until > start)")
        .groupBy("host", "start", "end")
        .agg(F.sort_array(F.collect_set("list")).alias("lists"))
    )


def filtered_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``lists`` (those in force for the host at the fetch time, maybe
    none) and ``blocked`` to every row of ``captures`` (``url``, ``fetched_at`` and any
    other columns; columns of these three names are replaced).

    Captures without a host or fetch time are under no list.  Repeated captures stay.
    """
    rows = captures.drop("host", "lists", "blocked").withColumn("host", host_of(F.col("url")))
    spells = host_spells(
        rows.select("host").dropna().distinct(), validity_intervals(entries)
    ).select(F.col("host").alias("spell_host"), "start", "end", F.col("lists").alias("in_force"))
    in_force = (
        (rows["host"] == spells["spell_host"])
        & (rows["fetched_at"] >= spells["start"])
        & (spells["end"].isNull() | (rows["fetched_at"] < spells["end"]))
    )
    lists = F.coalesce("in_force", F.array().cast("array<string>"))
    return rows.join(spells, in_force, "left").select(
        *[rows[f"`{c}`"] for c in rows.columns],
        lists.alias("lists"),
        (F.size(lists) > 0).alias("blocked"),
    )
