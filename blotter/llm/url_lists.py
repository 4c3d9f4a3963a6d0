"""Filtering captured pages by URL lists that change over time.

Each dated change of a list entry opens or closes a validity interval.  A
capture is judged by the entries that were active when it was fetched, not by
the list as it is today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes into intervals ``[valid_from, valid_to)``; null is open-ended.

    ``changes`` holds ``list_name``, ``entry``, ``changed_at`` and ``listed``
    (true: added, false: removed).  Changes without a list, entry, time or state are
    ignored, repeated ones count once, and of an addition and a removal at the
    same time the addition holds.  Entries match in lower case, without scheme,
    ``www.`` or closing slash.
    """
    per_entry = Window.partitionBy("list_name", "entry").orderBy("changed_at")
    states = (changes.where("list_name is not null and entry is not null and changed_at is not null and listed is not null")
              .select("list_name", _plain(F.col("entry")).alias("entry"), "changed_at", "listed")
              .groupBy("list_name", "entry", "changed_at").agg(F.max("listed").alias("listed"))
              .withColumn("before", F.lag("listed", 1, False).over(per_entry))
              .where("listed != before"))
    return (states.withColumn("valid_to", F.lead("changed_at").over(per_entry))
            .where("listed").select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def _plain(url: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*:)?(//)?([^/@]*@)?(www\.)?", ""),
                            r"(?<=^[^/]{0,255}):[0-9]+(?=/|$)|[?#].*$|/$", "")


def covering_entries(url: Column) -> Column:
    """Every entry that covers ``url``: its host, each parent domain, and each leading path of the host."""
    parts = F.split(_plain(url), "/")
    host = F.get(parts, F.lit(0))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.when(F.size(parts) > 1, F.transform(F.sequence(F.lit(2), F.size(parts)),
                                                  lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/")))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Which lists covered each capture when it was fetched.

    ``captures`` holds ``page_id``, ``url`` and ``fetched_at``; other columns
    are ignored.  Returns a row per distinct capture: those three, ``lists``
    (names in order), ``entries`` (how many entries matched) and ``blocked``.  Without a
    URL or time nothing matches.  The join is an equality join on
    the entry with the fetch time inside the interval, so a crowded host can be
    split between tasks.
    """
    key = ["page_id", "url", "fetched_at"]
    captures = captures.select(*key)
    asked = captures.withColumn("entry", F.explode_outer(covering_entries(F.col("url"))))
    intervals = validity_intervals(changes)
    active = ((asked["entry"] == intervals["entry"]) & (asked["fetched_at"] >= intervals["valid_from"])
              & (intervals["valid_to"].isNull() | (asked["fetched_at"] < intervals["valid_to"])))
    matched = asked.join(intervals, active, "left")
    return (matched.select(*(asked[c] for c in key), intervals["list_name"], intervals["entry"].alias("match"))
            .groupBy(*key)
            .agg(F.array_sort(F.collect_set("list_name")).alias("lists"),
                 F.count_distinct("list_name", "match").cast("bigint").alias("entries"))
            .withColumn("blocked", F.col("entries") > 0))
