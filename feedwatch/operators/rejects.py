"""One channel for everything that the jobs reject: rows, files and links, each with its source and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["stage", "source", "reason", "sheet", "line_no", "url"]


def _channel(df: DataFrame, stage: str) -> DataFrame:
    kinds = {"sheet": "string", "line_no": "bigint", "url": "string"}
    for name, kind in kinds.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(kind))
    return df.withColumn("stage", F.lit(stage)).select(*COLUMNS)


def checked_files(manifest: DataFrame, feeds: DataFrame) -> DataFrame:
    """Files that should have dated rows: those of the restatement inbox, and of feeds with a date column."""
    dated = F.broadcast(feeds.filter(F.col("date_column").isNotNull()).select("feed", F.lit(True).alias("dated")))
    files = manifest.filter(~F.col("is_history")).join(dated, "feed", "left")
    return files.filter(F.col("feed").isNull() | F.col("dated")).select("path", "ext", F.col("feed").isNull().alias("inbox"))


def rejected_rows(files: DataFrame, dated: DataFrame, too_long: DataFrame) -> DataFrame:
    """Rows without a business date, and lines of inbox files with more fields than their header. A line may be both."""
    undated = dated.filter(F.col("reason").isNotNull()).join(files.select("path"), "path", "left_semi").select("path", "sheet", "line_no", "reason")
    long = too_long.join(files.filter("inbox").select("path"), "path", "left_semi").select("path", F.lit("").alias("sheet"), "line_no", F.lit("too_long").alias("reason"))
    return _channel(undated.unionByName(long).withColumnRenamed("path", "source"), "row")


def rejected_files(files: DataFrame, headers: DataFrame, classified: DataFrame, dates: DataFrame) -> DataFrame:
    """Whole files that give nothing, with the first reason that holds."""
    found = headers.groupBy("path").agg((F.count("header_line_no") > 0).alias("has_header"))
    known = classified.filter(F.col("feed").isNotNull()).select("path", F.lit(True).alias("classified"))
    dated = dates.select("path").distinct().withColumn("dated", F.lit(True))
    joined = files.join(found, "path", "left").join(known, "path", "left").join(dated, "path", "left")
    reason = (
        F.when(F.col("has_header").isNull(), "no_lines")
        .when(F.col("inbox") & (F.col("ext") == ".csv") & F.col("classified").isNull(), "unclassified")
        .when(~F.col("has_header"), "no_date_column")
        .when(F.col("dated").isNull(), "no_dated_row")
    )
    return _channel(joined.select(F.col("path").alias("source"), reason.alias("reason")).filter(F.col("reason").isNotNull()), "file")


def rejected_links(recovery_routes: DataFrame) -> DataFrame:
    """Links of unrouted mail whose prefix belongs to no feed."""
    links = recovery_routes.filter(F.col("feed").isNull()).select(F.col("prefix").alias("source"), "url").distinct()
    return _channel(links.withColumn("reason", F.lit("unknown_prefix")), "link")


def quarantine_report(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("stage", "source", "reason").agg(F.count("*").alias("rejects"))
