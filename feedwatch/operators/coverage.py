"""Coverage inventory: which business dates each feed holds, and which it lacks.

Sources of coverage are the consolidated history tables and the landed report
files. Everything after the per-file date harvest is of the order of
feeds x days, so calendars are generated with ``sequence`` per feed and
compared with anti joins rather than loops.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.dates import br_date, name_date

APPOINTMENT_FEED = "Agendamentos"


def history_dates(closing_history: DataFrame, appointment_history: DataFrame, appointment_feed: str = APPOINTMENT_FEED) -> DataFrame:
    """(feed, source, data_date) of both history tables; rows without a real date add nothing."""
    closing = closing_history.select(
        "feed", F.lit("closing_history").alias("source"), F.to_date("closing_at").alias("data_date")
    )
    appt = appointment_history.select(
        F.lit(appointment_feed).alias("feed"),
        F.lit("appointment_history").alias("source"),
        br_date(F.col("appointment_date")).alias("data_date"),
    )
    return closing.unionByName(appt).filter(F.col("data_date").isNotNull()).distinct()


def content_files(feeds: DataFrame, manifest: DataFrame) -> DataFrame:
    """Paths of the files whose content gives coverage: landed files of daily feeds."""
    daily = F.broadcast(feeds.filter(F.col("frequency") == "daily").select("feed"))
    return manifest.filter(~F.col("is_history")).join(daily, "feed", "left_semi").select("path")


def file_sources(feeds: DataFrame, manifest: DataFrame, dates: DataFrame) -> DataFrame:
    """(feed, source, source_type, data_date) of landed files.

    Daily feeds take the dates inside the file ('daily_content'), or the date in
    the file name when the content has none ('daily'). Other feeds take only the
    name date, so a birth-date column never counts as coverage.
    """
    files = manifest.filter(F.col("feed").isNotNull() & ~F.col("is_history")).select(
        "feed", F.col("path").alias("source"), name_date(F.col("file_name")).alias("name_date")
    )
    daily = F.broadcast(feeds.select("feed", (F.col("frequency") == "daily").alias("is_daily")))
    files = files.join(daily, "feed", "left")
    content = (
        files.filter("is_daily")
        .join(dates.withColumnRenamed("path", "source"), "source")
        .select("feed", "source", F.lit("daily_content").alias("source_type"), "data_date")
    )
    by_name = (
        files.join(content.select("source").distinct(), "source", "left_anti")
        .select("feed", "source", F.lit("daily").alias("source_type"), F.col("name_date").alias("data_date"))
        .filter(F.col("data_date").isNotNull())
    )
    return content.unionByName(by_name)


def source_coverage(history: DataFrame, files: DataFrame) -> DataFrame:
    hist = history.select("feed", "source", F.lit("history").alias("source_type"), "data_date")
    return hist.unionByName(files).distinct()


def refresh_inventory(coverage: DataFrame) -> DataFrame:
    """One row per covered (feed, data_date): whether history gives it and how many sources do."""
    return coverage.groupBy("feed", "data_date").agg(
        F.bool_or(F.col("source_type") == "history").alias("in_history"),
        F.countDistinct("source").alias("source_count"),
    )


def inventory_export(coverage: DataFrame) -> DataFrame:
    """Per feed: sorted covered dates, sorted history dates and the number of distinct sources."""
    per_date = refresh_inventory(coverage)
    dates = per_date.groupBy("feed").agg(
        F.sort_array(F.collect_list("data_date")).alias("dates"),
        F.sort_array(F.collect_list(F.when(F.col("in_history"), F.col("data_date")))).alias("history_dates"),
    )
    sources = coverage.groupBy("feed").agg(F.countDistinct("source").alias("source_count"))
    return dates.join(sources, "feed")


def coverage_summary(feeds: DataFrame, inventory: DataFrame, as_of: date) -> DataFrame:
    agg = inventory.groupBy("feed").agg(
        F.count("*").alias("date_count"),
        F.count_if("in_history").alias("history_date_count"),
        F.max("data_date").alias("last_date"),
        F.bool_or(F.col("data_date") == F.lit(as_of)).alias("covers_as_of"),
    )
    return feeds.select("feed").join(agg, "feed", "left").select(
        "feed",
        F.coalesce("date_count", F.lit(0)).cast("bigint").alias("date_count"),
        F.coalesce("history_date_count", F.lit(0)).cast("bigint").alias("history_date_count"),
        "last_date",
        F.coalesce("covers_as_of", F.lit(False)).alias("covers_as_of"),
    )


def expected_days(feeds: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Each daily feed's calendar [cutoff, as_of - sla_lag_days]; an end before the cutoff gives none."""
    daily = feeds.filter(F.col("frequency") == "daily").select(
        "feed", F.date_sub(F.lit(as_of), F.col("sla_lag_days")).alias("window_end")
    )
    return daily.filter(F.col("window_end") >= F.lit(cutoff)).select(
        "feed", F.explode(F.sequence(F.lit(cutoff), F.col("window_end"))).alias("day")
    )


def missing_dates(feeds: DataFrame, inventory: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    days = expected_days(feeds, cutoff, as_of)
    covered = inventory.select("feed", F.col("data_date").alias("day"))
    return days.join(covered, ["feed", "day"], "left_anti").select("feed", F.col("day").alias("missing_date"))


def missing_business_dates(missing: DataFrame, holidays: DataFrame) -> DataFrame:
    weekday = F.dayofweek("missing_date").between(2, 6)
    hol = holidays.select(F.col("holiday").alias("missing_date")).distinct()
    return missing.filter(weekday).join(F.broadcast(hol), "missing_date", "left_anti").select("feed", "missing_date")


def coverage_calendar(feeds: DataFrame, coverage: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Feed-by-day grid from the cutoff to as_of: covered, by which source types, and expected."""
    grid = feeds.select(
        "feed",
        (F.col("frequency") == "daily").alias("is_daily"),
        F.date_sub(F.lit(as_of), F.col("sla_lag_days")).alias("window_end"),
        F.explode(F.sequence(F.lit(cutoff), F.lit(as_of))).alias("day"),
    )
    types = (
        coverage.filter(F.col("data_date").between(F.lit(cutoff), F.lit(as_of)))
        .groupBy("feed", F.col("data_date").alias("day"))
        .agg(F.sort_array(F.collect_set("source_type")).alias("source_types"))
    )
    return grid.join(types, ["feed", "day"], "left").select(
        "feed", "day",
        F.col("source_types").isNotNull().alias("covered"),
        F.coalesce("source_types", F.array().cast("array<string>")).alias("source_types"),
        (F.col("is_daily") & (F.col("day") <= F.col("window_end"))).alias("expected"),
    )
