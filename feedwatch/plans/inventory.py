"""The coverage inventory kept between runs, so that a run reads only files that are new or changed.

A snapshot holds, for each landed file of one folder listing, its modification time and the business dates it
covers; a file that covers none has one row without a date. Snapshots are kept under their listing's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.config import path_exists
from feedwatch.operators import coverage
from feedwatch.plans.context import FeedRun

SNAPSHOT = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("mtime", T.TimestampNTZType()), T.StructField("feed", T.StringType()),
    T.StructField("source_type", T.StringType()), T.StructField("data_date", T.DateType()), T.StructField("reused", T.BooleanType()),
    T.StructField("listing", T.StringType()),
])


def newest_snapshot(run: FeedRun, folder: str) -> DataFrame:
    """The stored snapshot of the latest listing; empty before the first one."""
    if not path_exists(run.spark, folder):
        return run.spark.createDataFrame([], SNAPSHOT)
    every = run.spark.read.schema(SNAPSHOT).parquet(folder)
    return every.filter(F.col("listing") == F.lit(every.agg(F.max("listing")).first()[0]))


def refreshed_files(run: FeedRun, previous: DataFrame) -> DataFrame:
    """The snapshot of the run's listing. Files that ``previous`` holds with the same feed and time keep their
    dates; only the lines of all others are read, and only for daily feeds."""
    files = run.manifest.filter(F.col("feed").isNotNull() & ~F.col("is_history"))
    keys = ["path", "mtime", "feed"]
    kept = files.select(*keys).join(previous.drop("reused", "listing"), keys).withColumn("reused", F.lit(True))
    unread = files.join(previous.select(*keys).distinct(), keys, "left_anti")
    dates = run.over_files(coverage.content_files(run.feeds, unread)).file_dates
    found = coverage.file_sources(run.feeds, unread, dates).withColumnRenamed("source", "path").drop("feed")
    read = unread.select(*keys).join(found, "path", "left").withColumn("reused", F.lit(False))
    return kept.unionByName(read).select("path", "mtime", "feed", "source_type", "data_date", "reused")


def refresh_snapshot(run: FeedRun, folder: str) -> DataFrame:
    """Store the snapshot of the run's listing in ``folder``, from the newest one there, and return it. A run that is
    repeated replaces its own snapshot."""
    stamp = run.listing.agg(F.date_format(F.max("listed_at"), "yyyyMMdd-HHmmss")).first()[0]
    new = refreshed_files(run, newest_snapshot(run, folder)).withColumn("listing", F.lit(stamp or ""))
    # Written and read back first: the rows may come from the partition that they replace.
    new = run.stored(new, "snapshot")
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("listing").parquet(folder)
    return new


def inventory(run: FeedRun, snapshot: DataFrame) -> DataFrame:
    """Covered (feed, data_date) as in a full refresh, and how many of the sources were not read again."""
    files = snapshot.filter(F.col("data_date").isNotNull()).select("feed", F.col("path").alias("source"), "source_type", "data_date", "reused")
    history = run.history_sources.withColumn("source_type", F.lit("history")).withColumn("reused", F.lit(False))
    return files.unionByName(history).groupBy("feed", "data_date").agg(
        F.bool_or(F.col("source_type") == "history").alias("in_history"),
        F.countDistinct("source").alias("source_count"),
        F.countDistinct(F.when(F.col("reused"), F.col("source"))).alias("reused_count"),
    )
