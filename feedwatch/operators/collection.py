"""Collection decisions: fetch or skip, the business date and canonical name of each file,
and which payload wins a name collision. Every decision is a row with a reason."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.dates import name_date
from feedwatch.functions.links import link_ext, link_prefix


def newest_message_per_link(routed: DataFrame) -> DataFrame:
    """One row per (feed, url): the link's newest message (received_at, then greater message_id)."""
    order = F.struct("received_at", "message_id")
    return routed.groupBy("feed", "url").agg(F.max(order).alias("m")).select(
        "feed", "url", F.col("m.message_id").alias("message_id"), F.col("m.received_at").alias("received_at")
    )


def refetch_decision(
    pairs: DataFrame, ledger: DataFrame, inventory: DataFrame, listing: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Fetch or skip each routed (feed, url), first matching rule wins (see ``reason``)."""
    hist = inventory.filter("in_history").select("feed", F.col("data_date").alias("_d"))
    L = ledger.select(
        "url",
        F.lit(True).alias("known"),
        F.coalesce("link_date", F.to_date("event_at")).alias("ledger_day"),
        F.col("file_name").alias("ledger_file"),
        name_date(F.col("file_name")).alias("ledger_name_date"),
    )
    files = listing.select("feed", F.col("file_name").alias("ledger_file")).distinct().withColumn("file_exists", F.lit(True))
    j = (
        pairs.select("feed", "url").distinct()
        .join(L, "url", "left")
        .join(hist.withColumnRenamed("_d", "ledger_day").withColumn("day_in_history", F.lit(True)), ["feed", "ledger_day"], "left")
        .join(
            hist.withColumnRenamed("_d", "ledger_name_date").withColumn("name_in_history", F.lit(True)),
            ["feed", "ledger_name_date"], "left",
        )
        .join(files, ["feed", "ledger_file"], "left")
        .join(F.broadcast(feeds.select("feed", "is_consolidated")), "feed", "left")
    )
    has_file = F.col("ledger_file").isNotNull()

    def act(action: str, reason: str):
        return F.struct(F.lit(action).alias("action"), F.lit(reason).alias("reason"))

    decision = (
        F.when(F.col("known").isNull(), act("fetch", "new"))
        .when(F.col("day_in_history"), act("skip", "history_date"))
        .when(has_file & F.col("name_in_history"), act("skip", "name_date_in_history"))
        .when(has_file & F.col("file_exists"), act("skip", "file_exists"))
        .when(has_file, act("fetch", "file_missing"))
        .when(~F.coalesce("is_consolidated", F.lit(False)), act("skip", "no_file"))
        .otherwise(act("fetch", "no_file_consolidated"))
    )
    return j.select("feed", "url", decision.alias("d")).select(
        "feed", "url", F.col("d.action").alias("action"), F.col("d.reason").alias("reason")
    )


def content_dates(fetched: DataFrame, latest_dates: DataFrame) -> DataFrame:
    """Latest content date of each successfully fetched url's stored body."""
    return fetched.filter("ok").join(
        latest_dates.select(F.col("path").alias("body_path"), "latest_date"), "body_path", "left"
    ).select("url", F.col("latest_date").alias("content_date"))


def reference_date(routed: DataFrame, fetched: DataFrame, latest_dates: DataFrame, feeds: DataFrame) -> DataFrame:
    """Business date of each routed link: its latest content date, else the mail date minus the lag."""
    links = newest_message_per_link(routed)
    f = F.broadcast(feeds.select("feed", "lag_days", "use_mail_date"))
    j = links.join(content_dates(fetched, latest_dates), "url", "left").join(f, "feed", "left")
    mail_date = F.date_sub(F.to_date("received_at"), F.coalesce("lag_days", F.lit(0)))
    use_content = ~F.coalesce("use_mail_date", F.lit(False)) & F.col("content_date").isNotNull()
    return j.select(
        "feed", "url", "message_id", "content_date",
        mail_date.alias("mail_date"),
        F.when(use_content, F.col("content_date")).otherwise(mail_date).alias("ref_date"),
        F.when(use_content, "content").otherwise("mail").alias("date_source"),
        "received_at",
    )


def skip_consolidated(dated: DataFrame, fetched: DataFrame, inventory: DataFrame) -> DataFrame:
    """Fetched files whose (feed, ref_date) the feed's history does not already hold."""
    ok = fetched.filter("ok").select("url")
    hist = inventory.filter("in_history").select("feed", F.col("data_date").alias("ref_date"))
    return dated.join(ok, "url", "left_semi").join(hist, ["feed", "ref_date"], "left_anti").select(
        "feed", "url", "ref_date", "message_id", "received_at"
    )


def canonical_name(feed_prefix, url, ref_date):
    """``<prefix>-DD-MM-YYYY<ext>``; the feed's prefix beats the link's."""
    return F.concat(F.coalesce(feed_prefix, link_prefix(url)), F.lit("-"), F.date_format(ref_date, "dd-MM-yyyy"), link_ext(url))


def canonical_names(dated: DataFrame, feeds: DataFrame) -> DataFrame:
    f = F.broadcast(feeds.select("feed", "prefix"))
    return dated.filter(F.col("ref_date").isNotNull()).join(f, "feed", "left").select(
        "feed", "url", canonical_name(F.col("prefix"), F.col("url"), F.col("ref_date")).alias("file_name")
    )


def resolve_name_collisions(kept: DataFrame, names: DataFrame, listing: DataFrame) -> DataFrame:
    """One payload per (feed, file_name): an existing landed file wins, else the newest mail's link."""
    c = kept.join(names, ["feed", "url"])
    existing = listing.filter(F.col("feed").isNotNull()).select("feed", "file_name").distinct().withColumn("exists", F.lit(True))
    # Winner per name as a partial aggregate: greatest received_at, then message_id, then least url.
    best = c.groupBy("feed", "file_name").agg(F.max(F.struct("received_at", "message_id")).alias("top"))
    top = c.join(best, ["feed", "file_name"]).filter(
        (F.col("received_at") == F.col("top.received_at")) & (F.col("message_id") == F.col("top.message_id"))
    ).groupBy("feed", "file_name").agg(F.min("url").alias("win_url"))
    j = c.join(top, ["feed", "file_name"], "left").join(existing, ["feed", "file_name"], "left")
    wins = ~F.coalesce("exists", F.lit(False)) & (F.col("url") == F.col("win_url"))
    return j.select(
        "feed", "file_name", "url", wins.alias("wins"),
        F.when(F.col("exists"), "existing").otherwise("link").alias("winner"),
    )


def collect_reports(
    candidates: DataFrame,
    decisions: DataFrame,
    fetched: DataFrame,
    dated: DataFrame,
    names: DataFrame,
    kept: DataFrame,
    collisions: DataFrame,
    window_start: datetime,
) -> DataFrame:
    """Final outcome of every collection candidate: known, failed, skipped, collision or downloaded."""
    j = (
        candidates.select("feed", "url").distinct()
        .join(decisions, ["feed", "url"], "left")
        .join(fetched.select("url", F.col("ok").alias("_ok")), "url", "left")
        .join(dated.select("feed", "url", "ref_date"), ["feed", "url"], "left")
        .join(names, ["feed", "url"], "left")
        .join(kept.select("feed", "url").withColumn("_kept", F.lit(True)), ["feed", "url"], "left")
        .join(collisions.select("feed", "url", "wins"), ["feed", "url"], "left")
    )
    fetched_col = F.when(F.col("action") == "fetch", F.col("_ok"))
    got = F.coalesce(fetched_col, F.lit(False))
    status = (
        F.when(F.col("action") == "skip", "known")
        .when(~got, "failed")
        .when((F.col("ref_date") < F.lit(window_start.date())) | F.col("_kept").isNull(), "skipped")
        .when(~F.coalesce("wins", F.lit(True)), "collision")
        .otherwise("downloaded")
    )
    return j.select(
        "feed", "url", "action",
        fetched_col.alias("fetched"),
        F.when(got, F.col("ref_date")).alias("ref_date"),
        F.when(got, F.col("file_name")).alias("file_name"),
        status.alias("status"),
    )
