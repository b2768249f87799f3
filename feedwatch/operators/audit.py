"""The coverage audit: late daily feeds, stale snapshot feeds, ledger attribution and KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.sources.ledger import write_day

ARRIVED = ["downloaded", "recovered"]
# Ledger records of these kinds never count as a daily arrival.
NON_DAILY_MARKERS = ["mensal", "retroativo"]


def _is_daily() -> Column:
    return F.col("frequency") == "daily"


def daily_sla(feeds: DataFrame, missing: DataFrame, as_of: date) -> DataFrame:
    agg = missing.groupBy("feed").agg(
        F.count("*").alias("missing_count"),
        F.min("missing_date").alias("first_missing"),
        F.max("missing_date").alias("last_missing"),
    )
    daily = feeds.filter(_is_daily()).select("feed", F.date_sub(F.lit(as_of), F.col("sla_lag_days")).alias("window_end"))
    n = F.coalesce("missing_count", F.lit(0)).cast("bigint")
    return daily.join(agg, "feed", "left").select(
        "feed", "window_end", n.alias("missing_count"), "first_missing", "last_missing",
        F.when(n == 0, "OK").otherwise("LATE").alias("status"),
    )


def snapshot_staleness(feeds: DataFrame, inventory: DataFrame, as_of: date, factor: float = 1.5) -> DataFrame:
    last = inventory.groupBy("feed").agg(F.max("data_date").alias("last_date"))
    days = F.datediff(F.lit(as_of), F.col("last_date"))
    limit = F.col("rag") * F.lit(factor)
    return feeds.filter(~_is_daily()).join(last, "feed", "left").select(
        "feed", "last_date", days.cast("int").alias("days_since"), limit.cast("double").alias("limit_days"),
        F.when(F.col("last_date").isNull(), "EMPTY").when(days > limit, "LATE").otherwise("OK").alias("status"),
    )


def any_overdue(sla: DataFrame, staleness: DataFrame) -> DataFrame:
    late = sla.select((F.col("status") == "LATE").alias("late")).unionByName(
        staleness.select(F.col("status").isin("LATE", "EMPTY").alias("late"))
    )
    return late.agg(
        F.coalesce(F.bool_or("late"), F.lit(False)).alias("overdue"),
        F.count_if("late").cast("bigint").alias("late_feeds"),
    )


def report_kpis(ledger_records: DataFrame, sla: DataFrame, staleness: DataFrame) -> DataFrame:
    links = ledger_records.agg(F.countDistinct("url").alias("ledger_links"))
    s = sla.agg(F.count_if(F.col("status") == "OK").alias("ok_d"), F.sum("missing_count").alias("miss"))
    t = staleness.agg(F.count_if(F.col("status") == "OK").alias("ok_s"), F.count_if(F.col("status") == "LATE").alias("late_s"))
    # Three one-row aggregates stacked and folded into one row.
    one = links.unionByName(s, allowMissingColumns=True).unionByName(t, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["ledger_links", "ok_d", "miss", "ok_s", "late_s"]]
    )
    return one.select(
        F.coalesce("ledger_links", F.lit(0)).cast("bigint").alias("ledger_links"),
        (F.coalesce("ok_d", F.lit(0)) + F.coalesce("ok_s", F.lit(0))).cast("bigint").alias("ok_feeds"),
        (F.coalesce("miss", F.lit(0)) + F.coalesce("late_s", F.lit(0))).cast("bigint").alias("delays"),
    )


def gap_preview(feeds: DataFrame, missing: DataFrame) -> DataFrame:
    """'OK', or the first three gaps as dd/MM then ' ... (+N datas)' for the rest."""
    gaps = missing.groupBy("feed").agg(F.sort_array(F.collect_list("missing_date")).alias("gaps"))
    shown = F.array_join(F.transform(F.slice("gaps", 1, 3), lambda d: F.date_format(d, "dd/MM")), ", ")
    rest = F.size("gaps") - 3
    preview = F.when(F.col("gaps").isNull() | (F.size("gaps") == 0), "OK").otherwise(
        F.concat(shown, F.when(rest > 0, F.concat(F.lit(" ... (+"), rest.cast("string"), F.lit(" datas)"))).otherwise(""))
    )
    return feeds.filter(_is_daily()).select("feed").join(gaps, "feed", "left").select("feed", preview.alias("preview"))


def audit_report(feeds: DataFrame, sla: DataFrame, staleness: DataFrame, summary: DataFrame, preview: DataFrame) -> DataFrame:
    d = sla.select("feed", F.col("status").alias("d_status"), "missing_count")
    s = staleness.select("feed", F.col("status").alias("s_status"), "days_since")
    status = F.coalesce("d_status", "s_status")
    detail = (
        F.when(status == "OK", "OK")
        .when(F.col("d_status") == "LATE", F.col("preview"))
        .when(F.col("s_status") == "LATE", F.concat(F.col("days_since").cast("string"), F.lit("d")))
        .when(status == "EMPTY", "Vazio")
    )
    return (
        feeds.select("feed", "frequency")
        .join(d, "feed", "left")
        .join(s, "feed", "left")
        .join(summary.select("feed", "last_date", "covers_as_of"), "feed", "left")
        .join(preview, "feed", "left")
        .select(
            "feed", "frequency", status.alias("status"),
            F.col("missing_count").cast("bigint").alias("missing_days"),
            F.when(F.col("s_status") != "EMPTY", F.col("days_since")).cast("int").alias("days_since"),
            "last_date", "covers_as_of", detail.alias("detail"),
        )
    )


def status_detail(feeds: DataFrame, report: DataFrame) -> DataFrame:
    return report.join(feeds.select("feed", "display_name"), "feed").select(
        "feed",
        F.col("display_name").alias("name"),
        "frequency",
        F.when(F.col("covers_as_of"), "Sim").otherwise("Não").alias("today"),
        F.coalesce(F.date_format("last_date", "dd/MM/yyyy"), F.lit("-")).alias("last_date_text"),
        F.col("detail").alias("status_text"),
    )


def _keyword_match(text: Column, keywords: Column, excludes: Column) -> Column:
    has = F.exists(keywords, lambda k: F.instr(text, F.lower(k)) > 0)
    blocked = F.exists(excludes, lambda k: F.instr(text, F.lower(k)) > 0)
    return has & ~blocked


def keyword_attribution(ledger: DataFrame, feeds: DataFrame) -> DataFrame:
    """Ledger records attributed to every feed whose keywords their search text holds, unless an
    exclude keyword is present. A broadcast of the fixed feed catalog, no shuffle of the ledger."""
    recs = ledger.filter("has_fields")
    f = F.broadcast(feeds.select("feed", "keywords", "exclude_keywords"))
    return recs.join(f, _keyword_match(recs.search_text, f.keywords, f.exclude_keywords)).select(
        "url", "feed", "status", "recency_at", write_day(recs).alias("write_day")
    )


def latest_link_per_feed(attribution: DataFrame, ledger_records: DataFrame) -> DataFrame:
    """Most recent attributed link per feed; the URL first written to the ledger wins a tie."""
    first = ledger_records.groupBy("url").agg(F.min(F.struct("run_id", "seq")).alias("first"))
    a = attribution.join(first, "url")
    order = F.struct("recency_at", (-F.col("first.run_id")).alias("r"), (-F.col("first.seq")).alias("s"))
    return a.groupBy("feed").agg(F.max_by(F.struct("url", "recency_at"), order).alias("w")).select(
        "feed", F.col("w.url").alias("url"), F.col("w.recency_at").alias("recency_at")
    )


def received_today(feeds: DataFrame, attribution: DataFrame, as_of: date) -> DataFrame:
    got = (
        attribution.filter(F.col("status").isin(ARRIVED) & (F.col("write_day") == F.lit(as_of)))
        .select("feed").distinct().withColumn("got", F.lit(True))
    )
    return feeds.filter(_is_daily()).select("feed").join(got, "feed", "left").select(
        "feed", F.coalesce("got", F.lit(False)).alias("received_today")
    )


def daily_arrival_filter(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Downloaded or recovered records of daily feeds, monthly and backfill records left out."""
    base = records.filter(
        F.col("status").isin(ARRIVED) & ~F.exists(F.array(*[F.lit(m) for m in NON_DAILY_MARKERS]), lambda m: F.instr(F.col("search_text"), m) > 0)
    )
    kw = F.broadcast(feeds.filter(_is_daily()).select(F.explode("keywords").alias("kw")).select(F.lower("kw").alias("kw")).distinct())
    return base.join(kw, F.instr(base.search_text, kw.kw) > 0, "left_semi")


def daily_quota(ledger: DataFrame, feeds: DataFrame, as_of: date, quota: int = 8) -> DataFrame:
    today = ledger.filter(write_day(ledger) == F.lit(as_of))
    n = daily_arrival_filter(today, feeds).agg(F.count("*").alias("arrivals"))
    return n.select(
        F.col("arrivals").cast("bigint"), F.lit(quota).cast("int").alias("quota"), (F.col("arrivals") >= quota).alias("quota_met")
    )


def pending_report(sla: DataFrame, staleness: DataFrame, missing: DataFrame, summary: DataFrame, latest: DataFrame) -> DataFrame:
    gaps = missing.groupBy("feed").agg(F.sort_array(F.collect_list("missing_date")).alias("missing"))
    late_daily = (
        sla.filter(F.col("status") == "LATE").select("feed")
        .join(gaps, "feed", "left")
        .join(summary.select("feed", "last_date"), "feed", "left")
        .select("feed", F.lit("missing").alias("kind"), "missing", F.lit(None).cast("int").alias("days_since"), "last_date")
    )
    stale = staleness.filter(F.col("status") == "LATE").select(
        "feed", F.lit("stale").alias("kind"), F.array().cast("array<date>").alias("missing"), "days_since", "last_date"
    )
    return late_daily.unionByName(stale).join(latest.select("feed", F.col("url").alias("latest_url")), "feed", "left")


def gap_causes(missing: DataFrame, dated: DataFrame, fetched: DataFrame, expiry: DataFrame, recovered: DataFrame) -> DataFrame:
    """Why each date of a daily feed is missing.

    'recoverable': a re-sent file fills it; 'not_sent': no link is dated so; 'file_lost': a link's file was fetched;
    'retry': a link still works; 'expired': none does.
    """
    links = (
        dated.select("feed", F.col("ref_date").alias("missing_date"), "url").distinct()
        .join(fetched.filter("ok").select("url", F.lit(True).alias("ok")), "url", "left")
        .join(expiry.filter("expired").select("url", "expired"), "url", "left")
        .groupBy("feed", "missing_date").agg(
            F.count("*").alias("link_count"), F.count_if(F.col("expired").isNull()).alias("live_links"), F.count("ok").alias("fetched"))
    )
    filled = recovered.filter("status = 'recovered'").select("feed", F.col("ref_date").alias("missing_date"), F.lit(True).alias("filled")).distinct()
    links_of, live = F.coalesce("link_count", F.lit(0)), F.coalesce("live_links", F.lit(0))
    cause = (
        F.when(F.col("filled"), "recoverable").when(links_of == 0, "not_sent").when(F.col("fetched") > 0, "file_lost")
        .when(live > 0, "retry").otherwise("expired")
    )
    return missing.join(links, ["feed", "missing_date"], "left").join(filled, ["feed", "missing_date"], "left").select(
        "feed", "missing_date", links_of.alias("link_count"), live.alias("live_links"), cause.alias("cause"))
