"""Recovery: re-sent links in the root folder that fill a feed's missing dates.

A re-sent report rarely says which day it holds. A link's own content date wins;
otherwise the feed's links, newest first, take the feed's gaps, oldest first;
links beyond the gaps fall back to the mail date minus the lag (and minus the
rank for daily feeds). The pairing is by position, so every link keeps its rank
even when its download fails. Ranks are taken in two steps, over hours and then within one,
so a feed that holds most of the links is ranked by many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions.links import link_ext, link_prefix


def recovery_route(unrouted: DataFrame, links: DataFrame, ledger_records: DataFrame, feeds: DataFrame, pattern: str) -> DataFrame:
    """New object-store links of unrouted messages, mapped to a feed by the prefix in the URL.
    A null feed marks a reject (an unmapped prefix)."""
    known = ledger_records.select("url").distinct()
    cand = (
        unrouted.select("message_id", "received_at")
        .join(links.select("message_id", "url"), "message_id")
        .filter(F.col("url").rlike("(?i)" + pattern))
        .join(known, "url", "left_anti")
        .withColumn("prefix", link_prefix(F.col("url")))
    )
    f = F.broadcast(feeds.select(F.col("prefix"), "feed"))
    return cand.join(f, "prefix", "left").select("message_id", "url", "prefix", "feed", "received_at")


def newest_first_rank(links: DataFrame) -> DataFrame:
    """``links`` with their ``rank`` within each feed from 0: by received_at descending, message_id and url.

    Counts per feed and hour tell how many links of later hours come first; only the links of one hour are
    sorted together.
    """
    timed = links.withColumn("_hour", F.substring(F.col("received_at").cast("string"), 1, 13))
    hours = timed.groupBy("feed", "_hour").agg(F.count("*").alias("n")).groupBy("feed").agg(F.collect_list(F.struct("_hour", "n")).alias("hours"))
    later = F.aggregate(F.filter("hours", lambda h: h["_hour"] > F.col("at._hour")), F.lit(0).cast("bigint"), lambda t, h: t + h["n"])
    before = hours.select("feed", "hours", F.explode("hours").alias("at")).select("feed", F.col("at._hour").alias("_hour"), later.alias("_before"))
    within = Window.partitionBy("feed", "_hour").orderBy(F.desc("received_at"), F.asc("message_id"), F.asc("url"))
    return timed.withColumn("_n", F.row_number().over(within) - 1).join(before, ["feed", "_hour"]).select(
        *links.columns, (F.col("_n") + F.col("_before")).cast("int").alias("rank"))


def recovery_assign(
    routed: DataFrame, fetched: DataFrame, latest_dates: DataFrame, missing: DataFrame, feeds: DataFrame
) -> DataFrame:
    mapped = routed.filter(F.col("feed").isNotNull())
    newest = mapped.groupBy("feed", "url").agg(F.max(F.struct("received_at", "message_id")).alias("m")).select(
        "feed", "url", F.col("m.received_at").alias("received_at"), F.col("m.message_id").alias("message_id")
    )
    ranked = newest_first_rank(newest)
    # A feed has no more gaps than days since the cutoff.
    gaps = missing.groupBy("feed").agg(F.sort_array(F.collect_list("missing_date")).alias("days")).select(
        "feed", F.posexplode("days").alias("rank", "gap_date"))
    ok = fetched.select("url", "ok", "body_path")
    content = latest_dates.select(F.col("path").alias("body_path"), F.col("latest_date").alias("content_date"))
    f = F.broadcast(feeds.select("feed", "lag_days", "use_mail_date", (F.col("frequency") == "daily").alias("is_daily")))
    j = (
        ranked.join(ok, "url", "left")
        .join(content, "body_path", "left")
        .join(gaps, ["feed", "rank"], "left")
        .join(f, "feed", "left")
    )
    # Files of feeds dated by their mail hold birth, due or other dates.
    content_date = F.when(F.col("ok") & ~F.coalesce("use_mail_date", F.lit(False)), F.col("content_date"))
    fallback = F.date_sub(
        F.to_date("received_at"),
        F.coalesce("lag_days", F.lit(0)) + F.when(F.coalesce("is_daily", F.lit(True)), F.col("rank")).otherwise(0),
    )
    return j.select(
        "feed", "url", "rank",
        F.col("ok").alias("fetched"),
        content_date.alias("content_date"),
        F.coalesce(content_date, F.col("gap_date"), fallback).alias("ref_date"),
        F.when(content_date.isNotNull(), "content").when(F.col("gap_date").isNotNull(), "gap").otherwise("fallback").alias("date_source"),
        "received_at", "message_id",
    )


def cutoff_split(assigned: DataFrame, cutoff: date) -> DataFrame:
    status = F.when(F.col("ref_date") >= F.lit(cutoff), "recovered").otherwise("ignored_before_cutoff")
    return assigned.select("feed", "url", "ref_date", status.alias("status"))


def recover_gap_files(assigned: DataFrame, feeds: DataFrame, cutoff: date) -> DataFrame:
    f = F.broadcast(feeds.select("feed", "prefix"))
    j = assigned.join(f, "feed", "left")
    status = (
        F.when(~F.coalesce("fetched", F.lit(False)), "failed")
        .when(F.col("ref_date").isNull() | (F.col("ref_date") < F.lit(cutoff)), "ignored_before_cutoff")
        .otherwise("recovered")
    )
    named = j.withColumn("status", status).withColumn(
        "file_name",
        F.when(
            F.col("status") == "recovered",
            F.concat(F.col("prefix"), F.lit("-"), F.date_format("ref_date", "dd-MM-yyyy"), link_ext(F.col("url"))),
        ),
    )
    # Recovery overwrites: the file from the oldest message is the one left stored.
    first = (
        named.filter(F.col("status") == "recovered")
        .groupBy("feed", "file_name")
        .agg(F.min(F.struct("received_at", "message_id", "url")).alias("o"))
        .select("feed", "file_name", F.col("o.url").alias("stored_url"))
    )
    return named.join(first, ["feed", "file_name"], "left").select(
        "feed", "url", "ref_date", "date_source", "status", "file_name",
        F.coalesce(F.col("url") == F.col("stored_url"), F.lit(False)).alias("stored"),
    )
