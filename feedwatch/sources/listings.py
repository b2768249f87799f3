"""Folder listings of landing and history folders, and what the inventory reads from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.dates import name_date

REPORT_EXTENSIONS = [".csv", ".xlsx"]


def latest_listing(listings: DataFrame) -> DataFrame:
    """Rows of the most recent listing (greatest listed_at)."""
    last = listings.agg(F.max("listed_at").alias("listed_at"))
    return listings.join(F.broadcast(last), "listed_at")


def first_listing(listings: DataFrame) -> DataFrame:
    first = listings.agg(F.min("listed_at").alias("listed_at"))
    return listings.join(F.broadcast(first), "listed_at")


def _report_files(listing: DataFrame) -> DataFrame:
    name = F.lower(F.col("file_name"))
    ext = F.regexp_extract(name, r"(\.[^.]*)$", 1)
    return (
        listing.filter(ext.isin(REPORT_EXTENSIONS) & ~F.col("file_name").startswith("."))
        .withColumn("ext", ext)
        .dropDuplicates(["path"])
    )


def file_manifest(listings: DataFrame) -> DataFrame:
    """Report files (.csv, .xlsx, dot-files skipped) of the latest listing, nested folders included."""
    return _report_files(latest_listing(listings)).select(
        "path", "feed", "file_name", "ext", "mtime", "length", "is_history"
    )


def changed_files(listings: DataFrame) -> DataFrame:
    """Compare the previous and the latest listing: new, changed, unchanged or deleted per path."""
    prev = _report_files(first_listing(listings)).select("path", F.col("mtime").alias("prev_mtime"))
    cur = _report_files(latest_listing(listings)).select("path", "mtime")
    j = prev.join(cur, "path", "full_outer")
    change = (
        F.when(F.col("prev_mtime").isNull(), "new")
        .when(F.col("mtime").isNull(), "deleted")
        .when(F.col("prev_mtime") != F.col("mtime"), "changed")
        .otherwise("unchanged")
    )
    return j.select("path", change.alias("change"), "prev_mtime", "mtime")


def filename_dates(listings: DataFrame) -> DataFrame:
    """The first DD-MM-YYYY written in each listed file name, null when not a real date."""
    return (
        listings.select("path", "file_name")
        .dropDuplicates(["path"])
        .select("path", "file_name", name_date(F.col("file_name")).alias("name_date"))
    )


def history_scan(feeds: DataFrame, listings: DataFrame) -> DataFrame:
    """Each configured history file of each feed: whether it exists, and which one is written."""
    present = latest_listing(listings).select(F.col("path").alias("history_path")).distinct()
    parts = feeds.select(
        "feed", F.posexplode("history_paths").alias("position", "history_path"), F.size("history_paths").alias("n")
    )
    return parts.join(present.withColumn("exists", F.lit(True)), "history_path", "left").select(
        "feed",
        F.col("position").cast("int").alias("position"),
        "history_path",
        F.coalesce("exists", F.lit(False)).alias("exists"),
        (F.col("position") == F.col("n") - 1).alias("is_target"),
    )


def feed_universe(feeds: DataFrame, listings: DataFrame) -> DataFrame:
    """Feeds known to the inventory: an existing history file, or at least one listed report file."""
    hist = history_scan(feeds, listings).filter("exists").select("feed").distinct().withColumn("has_history", F.lit(True))
    files = file_manifest(listings).filter(F.col("feed").isNotNull()).select("feed").distinct().withColumn("has_files", F.lit(True))
    return (
        hist.join(files, "feed", "full_outer")
        .select(
            "feed",
            F.coalesce("has_history", F.lit(False)).alias("has_history"),
            F.coalesce("has_files", F.lit(False)).alias("has_files"),
        )
    )
