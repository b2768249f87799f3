"""Report and history workbooks: rows under the header that names the feed's date column.

Cells hold what the workbook stores: dates are mostly serial numbers, days since 1899-12-30 with the time
of day as a fraction, and sometimes text. People edit these sheets, so a header may stand a few rows down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.functions import csvtext
from feedwatch.functions.dates import with_business_date
from feedwatch.functions.text import strip_ws
from feedwatch.operators.restatement import CLOSING_FEEDS, closing_fields
from feedwatch.sources.report_files import HEADER_SEARCH_LINES, file_head, workbook_ingest
from feedwatch.sources.tables import CLOSING_COLUMNS

#: Serial numbers of 1900-03-01, before which spreadsheets count a day that never was, and of 10000-01-01.
FIRST_SERIAL, END_SERIAL = 61, 2_958_466


def workbook_lines(history_lines: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Sheet rows of all workbooks; of a path that both tables hold, only those of the history."""
    landed = report_lines.filter(F.col("sheet") != "").join(history_lines.select("path").distinct(), "path", "left_anti")
    return history_lines.unionByName(landed)


def sheet_rows(lines: DataFrame, listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rows after each sheet's header: the first of its first six rows with a cell that is the feed's date column.

    Returns ``path, sheet, line_no, feed, header, cells, raw_value``. Sheets without a feed, a configured date
    column or a header give none.
    """
    dated = F.broadcast(feeds.filter(F.col("date_column").isNotNull()).select("feed", F.lower(strip_ws(F.col("date_column"))).alias("wanted")))
    files = listing.select("path", "feed").dropDuplicates(["path"]).join(dated, "feed")
    cells = F.split(csvtext.decode(F.col("line"), F.lit("utf-8")), "\t", -1)
    head = file_head(lines.join(files.select("path"), "path", "left_semi"), HEADER_SEARCH_LINES).join(files, "path")
    head = head.select("path", "sheet", "line_no", "feed", "wanted", cells.alias("header"))
    place = F.array_position(F.transform("header", lambda c: F.lower(strip_ws(c))), F.col("wanted"))
    found = head.withColumn("place", place.cast("int")).filter("place > 0").groupBy("path", "sheet").agg(
        F.min_by(F.struct("feed", "header", "place", F.col("line_no").alias("header_line_no")), "line_no").alias("h")).select("path", "sheet", "h.*")
    rows = lines.join(found, ["path", "sheet"]).filter(F.col("line_no") > F.col("header_line_no"))
    return rows.select("path", "sheet", "line_no", "feed", "header", "place", cells.alias("cells")).withColumn(
        "raw_value", F.get("cells", F.col("place") - 1)).drop("place")


def with_stored_date(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``data_date`` that ``raw_value`` stands for and its ``date_kind``: 'serial' or 'text'."""
    value = strip_ws(F.col("raw_value"))
    is_serial = F.coalesce(value.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.lit(False))
    days = F.substring_index(value, ".", 1).try_cast("bigint")
    serial = F.when(days.between(FIRST_SERIAL, END_SERIAL - 1), F.date_add(F.lit("1899-12-30").cast("date"), days.cast("int")))
    staged = with_business_date(rows.withColumn("_serial", is_serial), "raw_value", "_text_date")
    date = F.when(F.col("_serial"), serial).otherwise(F.col("_text_date"))
    return staged.withColumn("data_date", date).withColumn(
        "date_kind", F.when(F.col("data_date").isNotNull(), F.when(F.col("_serial"), "serial").otherwise("text"))).drop("_serial", "_text_date")


def first_sheet_rows(history_lines: DataFrame, listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Dated rows of the first sheet of each history workbook of ``feeds``."""
    first = workbook_ingest(history_lines).filter("first_sheet").select("path", "sheet").distinct()
    return with_stored_date(sheet_rows(history_lines.join(first, ["path", "sheet"], "left_semi"), listing, feeds))


def closing_workbook_rows(history_lines: DataFrame, listing: DataFrame, feeds: DataFrame) -> DataFrame:
    """Closed accounts of the history workbooks in the closing history's columns, each distinct row once.

    Only a workbook's first sheet counts. Rows of empty cells are left out; undated rows stay.
    """
    rows = first_sheet_rows(history_lines, listing, feeds.filter(F.col("feed").isin(CLOSING_FEEDS)))
    filled = rows.withColumn("cells", F.transform("cells", _filled)).filter(F.exists("cells", lambda c: c.isNotNull()))
    fields = closing_fields(F.col("header"), F.col("cells"))
    return filled.select("feed", F.col("data_date").cast("timestamp_ntz").alias("closing_at"), *[c.alias(k) for k, c in fields.items()],
                         F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file")).select(*CLOSING_COLUMNS).distinct()


def _filled(cell: Column) -> Column:
    return F.nullif(cell, F.lit(""))


def compare_with_history(workbooks: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of either side by feed and date: ``in_workbook`` and ``in_table`` tell where each distinct row is."""
    columns = [c for c in CLOSING_COLUMNS if c not in ("closing_at", "source_file")]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*columns, F.to_date("closing_at").alias("data_date"), F.lit(name).alias("side")).distinct()

    return side(workbooks, "workbook").unionByName(side(history, "table")).groupBy(*columns, "data_date").agg(
        F.bool_or(F.col("side") == "workbook").alias("in_workbook"), F.bool_or(F.col("side") == "table").alias("in_table"))


def differences_by_date(compared: DataFrame) -> DataFrame:
    """Per feed and date: rows on one side only and on both, and each side's amount."""
    book, table = F.col("in_workbook"), F.col("in_table")
    amount = F.coalesce("amount", F.lit(0.0))
    return compared.groupBy("feed", "data_date").agg(
        F.count_if(book & ~table).alias("workbook_only"), F.count_if(table & ~book).alias("table_only"), F.count_if(book & table).alias("on_both"),
        F.sum(F.when(book, amount).otherwise(0.0)).alias("workbook_amount"), F.sum(F.when(table, amount).otherwise(0.0)).alias("table_amount"))
