"""Filtering of captured pages by host lists that change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, an IPv6 address in its brackets; null without one."""
    host = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^\[/?#:]+)", 1)
    return F.when(host != "", F.rtrim(F.lower(host), F.lit(".")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the days on which each host is listed.

    ``entries`` has ``list, host, day, listed``: from that day on, the list holds the
    host or no longer does. Of several entries of a day, adding wins. Returns
    ``list, host, valid_from, valid_to``; the last day is not included, and is
    null while the host is still listed. Entries with a null are ignored.
    A host has at most one state per day, however many entries repeat it.
    """
    states = entries.dropna(subset=["list", "host", "day", "listed"]).groupBy(
        "list", F.lower("host").alias("host"), F.to_date("day").alias("day")).agg(F.max("listed").alias("listed"))
    days = Window.partitionBy("list", "host").orderBy("day")
    changes = states.withColumn("was", F.lag("listed").over(days)).where(~F.col("listed").eqNullSafe(F.col("was")))
    return changes.withColumn("valid_to", F.lead("day").over(days)).where("listed").select(
        "list", "host", F.col("day").alias("valid_from"), "valid_to")


def listed_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``capture`` (the input row), ``host``, ``lists`` that held the host when it was fetched, and ``blocked``.

    An entry covers its host and all hosts below it. A capture is judged by
    the entries in force on the day it was fetched, not by later ones. A URL
    without a host, or a capture without a time, is on no list. All rows come
    back, also repeated ones.

    Captures are reduced to different hosts and days before they meet the
    lists, so a host with a third of all captures brings one row per day.
    """
    keyed = captures.select(F.struct("*").alias("capture"), host_of(F.col(url_col)).alias("host"),
                            F.to_date(time_col).alias("day"))
    asked = keyed.select("host", "day").dropna().distinct()
    labels = F.split("host", r"\.", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = asked.select("host", "day", F.explode(above).alias("covering"))
    valid = validity_intervals(entries).withColumnRenamed("host", "covering")
    in_force = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    found = asked.join(valid, "covering").where(in_force).groupBy("host", "day").agg(
        F.array_sort(F.collect_set("list")).alias("lists"))
    return keyed.join(found, ["host", "day"], "left").select(
        "capture", "host", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("lists").isNotNull().alias("blocked"))
