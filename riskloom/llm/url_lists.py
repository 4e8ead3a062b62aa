"""Dated URL lists: every capture is judged by the entries that were active when it was fetched.

A list's history of additions and removals becomes validity intervals. Hosts
are looked up once each, however many captures they have, and a capture then
takes the intervals of its host that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of an address without user, port or final dot; null when there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, host, valid_from, valid_to) from dated additions and removals; an open end is null.

    Of several entries for one list, host and moment a removal counts. Entries without list, host
    or date are left out, and so are additions that change nothing for no time.
    """
    key = ["list_name", "host", "dated"]
    dated = entries.select("list_name", F.lower("host").alias("host"), "dated", (F.col("action") == "add").alias("listed"))
    moments = dated.dropna(subset=key).groupBy(*key).agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    following = F.lead("dated").over(Window.partitionBy("list_name", "host").orderBy("dated"))
    return moments.withColumn("valid_to", following).where("listed").select(
        "list_name", "host", F.col("dated").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture with the lists that named its host, or a domain above it, at fetch time.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; ``entries`` has ``list_name``, ``host``,
    ``action`` (``add`` or ``remove``) and ``dated``. An entry counts from its own moment on, up to
    the next entry for the same list and host. Returns ``page_id``, ``url``, ``fetched_at``,
    ``lists``, sorted, and ``blocked``. Captures without a host or a fetch time are on no list.
    Repeated captures are each judged; other columns are ignored.
    """
    seen = captures.select("page_id", "url", "fetched_at", url_host(F.col("url")).alias("host"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = seen.where("host IS NOT NULL").select("host").distinct().select("host", F.explode(above).alias("domain"))
    intervals = validity_intervals(entries).withColumnRenamed("host", "domain")
    histories = hosts.join(intervals, "domain").groupBy("host").agg(
        F.collect_list(F.struct("list_name", "valid_from", "valid_to")).alias("history"))
    active = F.filter("history", lambda x: (x.valid_from <= F.col("fetched_at")) & (
        x.valid_to.isNull() | (F.col("fetched_at") < x.valid_to)))
    names = F.array_sort(F.array_distinct(F.transform(active, lambda x: x.list_name)))
    judged = seen.join(histories, "host", "left").withColumn("lists", F.coalesce(names, F.array().cast("array<string>")))
    return judged.select("page_id", "url", "fetched_at", "lists", (F.size("lists") > 0).alias("blocked"))
