"""Closing a month: rows of landed daily files move into the closing history, each date once.

Daily files hold what history gets only when a restatement arrives. A date that history holds already is left
as it is, so a second run moves nothing and no date is counted twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions import csvtext
from feedwatch.operators.restatement import CLOSING_FEEDS, closing_fields
from feedwatch.sources.report_files import decoded_lines, workbook_ingest
from feedwatch.sources.tables import CLOSING_COLUMNS


def daily_files(manifest: DataFrame, feeds: list[str] = CLOSING_FEEDS) -> DataFrame:
    """Landed files of ``feeds``, by default those that closing history keeps."""
    return manifest.filter(~F.col("is_history") & F.col("feed").isin(feeds)).select("path", "feed", "file_name")


def daily_cells(files: DataFrame, lines: DataFrame, dialect: DataFrame, headers: DataFrame, dated: DataFrame) -> DataFrame:
    """Data rows of ``files``: ``path, line_no, reject, feed, file_name, data_date, header, cells``; empty cells are null.

    ``dated`` has the files' data lines with their ``data_date``. Of a workbook only the first sheet counts.
    ``reject`` tells why a row can't move to a history: it has no date, or more fields than the header.
    """
    later = workbook_ingest(lines).filter(~F.col("first_sheet")).select("path", "sheet").distinct()
    found = headers.filter(F.col("header_line_no").isNotNull()).select("path", "sheet", F.col("header_line_no").alias("line_no"), "delimiter")
    top = decoded_lines(lines.join(found, ["path", "sheet", "line_no"]), dialect).select(
        "path", "sheet", "delimiter", csvtext.split_fields(F.col("text"), F.col("delimiter")).alias("header"))
    rows = dated.join(later, ["path", "sheet"], "left_anti").join(top, ["path", "sheet"]).join(files, "path")
    cells = F.transform(csvtext.split_fields(F.col("text"), F.col("delimiter")), lambda c: F.nullif(c, F.lit("")))
    split = rows.select("path", "line_no", "feed", "file_name", "data_date", "header", cells.alias("cells"))
    reject = F.when(F.size("cells") > F.size("header"), "too_long").when(F.col("data_date").isNull(), "undated")
    return split.select("path", "line_no", reject.alias("reject"), "feed", "file_name", "data_date", "header", "cells")


def daily_rows(files: DataFrame, lines: DataFrame, dialect: DataFrame, headers: DataFrame, dated: DataFrame) -> DataFrame:
    """The rows of :func:`daily_cells` in the closing history's columns, with ``path, line_no, reject``."""
    return daily_cells(files, lines, dialect, headers, dated).select(
        "path", "line_no", "reject", "feed", F.col("data_date").cast("timestamp_ntz").alias("closing_at"),
        *[c.alias(k) for k, c in closing_fields(F.col("header"), F.col("cells")).items()], F.col("file_name").alias("source_file"))


def rows_to_move(rows: DataFrame, history: DataFrame, as_of: date) -> DataFrame:
    """Distinct daily rows of closed months whose (feed, date) history lacks."""
    held = history.select("feed", F.to_date("closing_at").alias("day")).distinct()
    closed = rows.filter(F.col("reject").isNull() & (F.col("closing_at") < F.lit(as_of.replace(day=1)).cast("timestamp_ntz")))
    return closed.withColumn("day", F.to_date("closing_at")).join(held, ["feed", "day"], "left_anti").select(*CLOSING_COLUMNS).distinct()


def redundant_files(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Daily files that may go: every row is dated, and ``history`` holds the dates of all of them."""
    held = history.select("feed", F.to_date("closing_at").alias("day")).distinct().withColumn("held", F.lit(True))
    days = rows.groupBy("path", "feed", F.to_date("closing_at").alias("day")).agg(F.count("reject").alias("rejects"))
    return days.join(held, ["feed", "day"], "left").groupBy("path").agg(
        F.bool_and(F.col("held").isNotNull() & (F.col("rejects") == 0)).alias("all_held")).filter("all_held").select("path")


def reporting_totals(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows and amount of each (feed, date), from history where it holds the date and else from the daily ``rows``.

    Equal rows count once, as they do when a month is closed; so closing it changes nothing but ``origin``.
    """
    daily = rows.filter(F.col("reject").isNull()).select(*CLOSING_COLUMNS, F.lit("daily").alias("origin"))
    kept = history.filter(F.col("closing_at").isNotNull()).select(*CLOSING_COLUMNS, F.lit("history").alias("origin"))
    totals = daily.unionByName(kept).distinct().groupBy("feed", F.to_date("closing_at").alias("data_date"), "origin").agg(
        F.count("*").alias("row_count"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("total_amount"))
    best = F.max_by(F.struct("origin", "row_count", "total_amount"), F.col("origin")).alias("t")  # 'history' sorts after 'daily'
    return totals.groupBy("feed", "data_date").agg(best).select("feed", "data_date", "t.*")
