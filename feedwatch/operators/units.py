"""Coverage by unit. The audit looks at a feed as a whole, so one unit's missing report hides behind the others'."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.operators.coverage import expected_days


def unit_of(path: Column) -> Column:
    """The folder after ``/landing/`` in a file's path; null elsewhere."""
    return F.nullif(F.regexp_extract(path, r"^/landing/([^/]+)/", 1), F.lit(""))


def unit_days(feeds: DataFrame, manifest: DataFrame, cutoff: date, as_of: date) -> DataFrame:
    """Every unit with each daily feed and expected day (``unit, feed, day``)."""
    units = manifest.filter(F.col("feed").isNotNull() & ~F.col("is_history")).select(unit_of(F.col("path")).alias("unit")).filter("unit IS NOT NULL").distinct()
    # The calendar is as long as the days since the cutoff times the feeds of the catalog.
    return units.crossJoin(F.broadcast(expected_days(feeds, cutoff, as_of)))


def unit_coverage(coverage: DataFrame) -> DataFrame:
    """Distinct (unit, feed, day, source) of landed files."""
    files = coverage.filter("source_type <> 'history'")
    return files.select(unit_of(F.col("source")).alias("unit"), "feed", F.col("data_date").alias("day"), "source").filter("unit IS NOT NULL").distinct()


def _history_days(coverage: DataFrame) -> DataFrame:
    """Days in history, which isn't kept per unit and so covers all of them."""
    return coverage.filter("source_type = 'history'").select("feed", F.col("data_date").alias("day")).distinct()


def unit_gaps(grid: DataFrame, coverage: DataFrame) -> DataFrame:
    """Expected days that neither a unit's own files nor history cover, and whether another unit delivered."""
    delivered = unit_coverage(coverage)
    missing = grid.join(delivered, ["unit", "feed", "day"], "left_anti").join(_history_days(coverage), ["feed", "day"], "left_anti")
    others = delivered.select("feed", "day").distinct().withColumn("others_cover", F.lit(True))
    return missing.join(others, ["feed", "day"], "left").select(
        "unit", "feed", F.col("day").alias("missing_date"), F.coalesce("others_cover", F.lit(False)).alias("others_cover"))


def delivery_punctuality(grid: DataFrame, coverage: DataFrame, listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per unit, feed and month: days delivered on time and late, days known from history only, and missing ones."""
    arrived = listings.groupBy(F.col("path").alias("source")).agg(F.min("mtime").alias("mtime"))
    arrival = unit_coverage(coverage).join(arrived, "source").groupBy("unit", "feed", "day").agg(F.to_date(F.min("mtime")).alias("arrival"))
    history = _history_days(coverage).withColumn("in_history", F.lit(True))
    days = grid.join(arrival, ["unit", "feed", "day"], "left").join(history, ["feed", "day"], "left").join(F.broadcast(feeds.select("feed", "sla_lag_days")), "feed")
    delay = F.date_diff("arrival", F.date_add("day", F.col("sla_lag_days")))
    came = F.col("arrival").isNotNull()
    return days.withColumn("delay", delay).groupBy("unit", "feed", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("expected_days"), F.count_if(came & (F.col("delay") <= 0)).alias("on_time"), F.count_if(came & (F.col("delay") > 0)).alias("late"),
        F.count_if(~came & F.col("in_history").isNotNull()).alias("history_only"), F.count_if(~came & F.col("in_history").isNull()).alias("missing"),
        F.max(F.when(F.col("delay") > 0, F.col("delay"))).cast("int").alias("worst_delay"))


def incomplete_days(coverage: DataFrame, counts: DataFrame, feeds: DataFrame) -> DataFrame:
    """How many rows each unit's delivered day has, against the median of the same weekday.

    ``counts`` has each file's rows by business date (``path, data_date, n``).
    Of several deliveries of a day, the fullest counts. A day that only a file name gives has no rows.
    """
    dated = F.broadcast(feeds.filter((F.col("frequency") == "daily") & F.col("date_column").isNotNull()).select("feed"))
    counts = counts.select(F.col("path").alias("source"), F.col("data_date").alias("day"), "n")
    delivered = unit_coverage(coverage).join(dated, "feed", "left_semi").join(counts, ["source", "day"], "left")
    days = delivered.groupBy("unit", "feed", "day").agg(F.max(F.coalesce("n", F.lit(0))).alias("row_count")).withColumn("weekday", F.dayofweek("day"))
    usual = days.filter("row_count > 0").groupBy("unit", "feed", "weekday").agg(F.median("row_count").alias("usual_rows"))
    return days.join(usual, ["unit", "feed", "weekday"], "left").select(
        "unit", "feed", F.col("day").alias("data_date"), "row_count", "usual_rows", (F.col("row_count") / F.col("usual_rows")).alias("share"))
