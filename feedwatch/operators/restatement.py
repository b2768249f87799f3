"""Restated exports merged into consolidated history.

A restatement file replaces whole business dates: for every (feed, date) it
holds in a closed month, the history rows of that date are dropped and the
file's rows take their place; whole-row duplicates then go. Open months (the
current one and later) are not history yet and are routed to export files.
When several files hold one date, the most recently modified file wins the
date whole, so the result does not depend on the order files are read in.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.dates import name_date, with_business_date
from feedwatch.functions.text import strip_ws
from feedwatch.sources.tables import CLOSING_COLUMNS

CLOSING_FEEDS = ["Consolidado de servicos", "Consolidado de produtos", "Consolidado de pacotes", "Formas de Pagamento"]

# History column <- header names (trimmed, case ignored), first present wins.
CLOSING_FIELD_HEADERS = {
    "entry_id": ["Id do Horario", "Id"],
    "closing_at": ["DataHora do Fechamento de Contas"],
    "item": ["Servico", "Item do Fechamento de Contas", "Tipo Forma Pagamento"],
    "professional_id": ["Id Profissional"],
    "customer": ["Cliente"],
    "amount": ["Valor"],
    "quantity": ["Quantidade", "Sessoes", "Parcelas"],
}


def inbox_files(listing: DataFrame, folder: str | None = None) -> DataFrame:
    """Restatement inbox: listed files with no feed whose name ends in .csv."""
    f = listing.filter(F.col("feed").isNull() & F.lower("file_name").endswith(".csv"))
    if folder:
        f = f.filter(F.col("path").startswith(folder))
    return f.select("path", "file_name", "mtime").dropDuplicates(["path"])


def _header_names(header: Column) -> Column:
    return F.transform(header, lambda h: F.lower(strip_ws(h)))


def cell(header_names: Column, cells: Column, *names: str) -> Column:
    """The cell under the first of ``names`` present in the header (trimmed, case ignored)."""
    out = [
        F.get(cells, (F.array_position(header_names, n.lower()) - 1).cast("int"))
        for n in names
    ]
    present = [F.array_position(header_names, n.lower()) > 0 for n in names]
    expr = None
    for p, v in zip(present, out):
        expr = F.when(p, v) if expr is None else expr.when(p, v)
    return expr


def batch_rows(inbox: DataFrame, rows: DataFrame, classified: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rows of classified inbox files with the raw value and business date of the feed's date column."""
    f = F.broadcast(feeds.select("feed", "date_column", "date_mode", "prefix", "history_paths"))
    j = (
        rows.join(inbox.select("path", "file_name", "mtime"), "path")
        .join(classified.filter(F.col("feed").isNotNull()), "path")
        .join(f, "feed")
    )
    names = _header_names(F.col("header"))
    pos = F.array_position(names, F.lower(strip_ws(F.col("date_column"))))
    raw = F.when(pos > 0, F.get(F.col("cells"), (pos - 1).cast("int")))
    staged = j.select(
        "path", "file_name", "mtime", "line_no", "feed", "header", "cells", "date_mode", "prefix", "history_paths",
        (pos > 0).alias("has_date_column"),
        raw.alias("raw_date"),
    )
    return with_business_date(staged, "raw_date", "data_date")


def _month(c: Column) -> Column:
    return F.trunc(c, "month")


def month_route(batch: DataFrame, as_of: date) -> DataFrame:
    dated = batch.filter(F.col("data_date").isNotNull()).withColumn("month", _month(F.col("data_date")))
    return dated.groupBy("path", "feed", "month").agg(F.count("*").alias("row_count")).select(
        "path", "feed", "month",
        F.when(F.col("month") < F.lit(as_of.replace(day=1)), "history").otherwise("export").alias("route"),
        "row_count",
    )


def month_batches(batch: DataFrame) -> DataFrame:
    dated = batch.filter(F.col("data_date").isNotNull()).withColumn("month", _month(F.col("data_date")))
    per_month = dated.groupBy("path", "feed", "month").agg(
        F.count("*").alias("row_count"),
        F.countDistinct("data_date").alias("date_count"),
        F.max("data_date").alias("latest_date"),
    )
    months = dated.groupBy("path").agg(F.countDistinct("month").alias("month_count"))
    return per_month.join(months, "path")


def history_date_format(batch: DataFrame) -> DataFrame:
    """Each dated batch row's date in its feed's history form."""
    dated = batch.filter(F.col("data_date").isNotNull())
    hm = F.regexp_extract(F.col("raw_date"), r"(\d{1,2}):(\d{2})", 0)
    hh = F.regexp_extract(F.col("raw_date"), r"(\d{1,2}):(\d{2})", 1).try_cast("int")
    mm = F.regexp_extract(F.col("raw_date"), r"(\d{1,2}):(\d{2})", 2)
    pm = F.upper(F.col("raw_date")).rlike(r"\bPM\b")
    am = F.upper(F.col("raw_date")).rlike(r"\bAM\b")
    hour = F.when(pm & (hh < 12), hh + 12).when(am & (hh == 12), 0).otherwise(hh)
    valid = (hm != "") & (hour < 24) & (mm.cast("int") < 60)
    time = F.when(valid, F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), mm)).otherwise("00:00")
    value = (
        F.when(F.col("date_mode") == "timestamp", F.concat(F.date_format("data_date", "yyyy-MM-dd"), F.lit(" 00:00:00")))
        .when(F.col("date_mode") == "str_date_br", F.date_format("data_date", "dd/MM/yyyy"))
        .when(F.col("date_mode") == "str_datetime_br", F.concat(F.date_format("data_date", "dd/MM/yyyy"), F.lit(" "), time))
        .otherwise(F.col("raw_date"))
    )
    return dated.select("path", "line_no", "date_mode", value.alias("history_value"))


def open_month_export(batch: DataFrame, as_of: date) -> DataFrame:
    dated = batch.filter(F.col("data_date").isNotNull()).withColumn("month", _month(F.col("data_date")))
    open_rows = dated.filter(F.col("month") >= F.lit(as_of.replace(day=1)))
    agg = open_rows.groupBy("feed", "month").agg(
        F.count("*").alias("row_count"), F.max("data_date").alias("latest_date"), F.first("prefix").alias("prefix")
    )
    return agg.select(
        "feed", "month",
        F.concat(F.col("prefix"), F.lit("-"), F.date_format("latest_date", "dd-MM-yyyy"), F.lit(".csv")).alias("file_name"),
        "row_count", "latest_date",
    )


def run_summary(inbox: DataFrame, lines: DataFrame, rows: DataFrame, headers: DataFrame, classified: DataFrame,
                feeds: DataFrame, as_of: date) -> DataFrame:
    with_lines = inbox.join(lines.select("path").distinct(), "path", "left_semi")
    f = F.broadcast(feeds.select("feed", "date_column", "history_paths"))
    names = _header_names(F.col("header"))
    base = (
        with_lines.select("path")
        .join(classified, "path", "left")
        .join(headers.select("path", "header"), "path", "left")
        .join(f, "feed", "left")
        .withColumn("date_pos", F.array_position(names, F.lower(strip_ws(F.col("date_column")))))
    )
    r = rows.join(base.select("path", "date_pos"), "path")
    raw = F.when(F.col("date_pos") > 0, F.get(F.col("cells"), (F.col("date_pos") - 1).cast("int")))
    d = with_business_date(r.select("path", raw.alias("raw")), "raw", "data_date")
    month = _month(F.col("data_date"))
    stats = d.groupBy("path").agg(
        F.count("*").alias("row_count"),
        F.count("data_date").alias("dated_count"),
        F.countDistinct(month).alias("month_count"),
        F.bool_or(month < F.lit(as_of.replace(day=1))).alias("has_closed"),
    )
    j = base.join(stats, "path", "left")
    ok = (
        F.col("feed").isNotNull()
        & F.coalesce(F.col("date_pos") > 0, F.lit(False))
        & (F.coalesce("dated_count", F.lit(0)) > 0)
        & (~F.coalesce("has_closed", F.lit(False)) | (F.coalesce(F.size("history_paths"), F.lit(0)) > 0))
    )
    return j.select(
        "path", "feed",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("dated_count", F.lit(0)).cast("bigint").alias("dated_count"),
        F.coalesce("month_count", F.lit(0)).cast("bigint").alias("month_count"),
        ok.alias("ok"), ok.alias("archive"),
    )


def restated_file_ledger(summary: DataFrame, routes: DataFrame, exports: DataFrame, inbox: DataFrame, feeds: DataFrame, manual_prefix: str) -> DataFrame:
    """Ledger entry of each restatement file that succeeded: which history workbook or export file took its latest
    month. Of files that share a name, the path last in byte order counts."""
    latest = routes.groupBy("path", "feed").agg(F.max(F.struct("month", "route")).alias("m")).select("path", "feed", "m.month", "m.route")
    last_path = F.element_at("history_paths", -1)
    workbook = feeds.select("feed", F.when(F.size("history_paths") > 0, F.regexp_extract(last_path, r"([^/]+)$", 1)).alias("workbook"))
    files = (
        summary.filter("ok").select("path").join(inbox.select("path", F.col("file_name").alias("listed_name")), "path")
        .join(latest, "path").join(F.broadcast(workbook), "feed", "left")
        .join(exports.select("feed", "month", "file_name"), ["feed", "month"], "left")
        .select("path", F.concat(F.lit(manual_prefix), F.col("listed_name")).alias("url"),
                F.when(F.col("route") == "history", F.col("workbook")).otherwise(F.col("file_name")).alias("file_name"))
    )
    return files.groupBy("url").agg(F.max(F.struct("path", "file_name")).alias("f")).select(
        "url", F.lit("downloaded").alias("status"), F.col("f.file_name").alias("file_name"))


def amount_value(c: Column) -> Column:
    """A number whose decimal mark is a comma if it has one; points are then thousands marks."""
    v = strip_ws(c)
    dec = F.when(F.instr(v, ",") > 0, F.replace(F.replace(v, F.lit("."), F.lit("")), F.lit(","), F.lit("."))).otherwise(v)
    return dec.try_cast("double")


def named_fields(header: Column, cells: Column, headers: dict[str, list[str]]) -> dict[str, Column]:
    """Fields from a row's cells, by the header names that each may have."""
    names = _header_names(header)
    return {k: cell(names, cells, *v) for k, v in headers.items()}


def closing_fields(header: Column, cells: Column) -> dict[str, Column]:
    """The closing history's fields from a row's cells, typed."""
    picked = named_fields(header, cells, {k: v for k, v in CLOSING_FIELD_HEADERS.items() if k != "closing_at"})
    return picked | {
        "professional_id": strip_ws(picked["professional_id"]).try_cast("bigint"),
        "amount": amount_value(picked["amount"]),
        "quantity": strip_ws(picked["quantity"]).try_cast("int"),
    }


def schema_align(batch: DataFrame) -> DataFrame:
    """Restated closing-account rows projected onto the closing history's columns and types."""
    b = batch.filter(F.col("feed").isin(CLOSING_FEEDS))
    fields = closing_fields(F.col("header"), F.col("cells"))
    closing_at = cell(_header_names(F.col("header")), F.col("cells"), *CLOSING_FIELD_HEADERS["closing_at"])
    picked = b.select("path", "line_no", "feed", "file_name", "mtime", closing_at.alias("_closing_at"), *[c.alias(k) for k, c in fields.items()])
    dated = with_business_date(picked, "_closing_at", "_closing_day")
    return dated.select(
        "path", "line_no", "feed", F.col("_closing_day").cast("timestamp_ntz").alias("closing_at"),
        "entry_id", "item", "professional_id", "customer", "amount", "quantity", F.col("file_name").alias("source_file"), "mtime",
    )


def closed_rows(aligned: DataFrame, as_of: date) -> DataFrame:
    """Batch rows dated before the current month, with their ``data_date``."""
    return aligned.filter(
        F.col("closing_at").isNotNull() & (F.col("closing_at") < F.lit(as_of.replace(day=1)).cast("timestamp_ntz"))
    ).withColumn("data_date", F.to_date("closing_at"))


def counted_batch(aligned: DataFrame, as_of: date) -> DataFrame:
    """Closed-month batch rows of the file that wins each (feed, date)."""
    return winning_rows(closed_rows(aligned, as_of))


def winning_rows(closed: DataFrame) -> DataFrame:
    """Rows of the file that wins each (feed, date): the greatest (mtime, path) that holds it."""
    win = closed.groupBy("feed", "data_date").agg(F.max(F.struct("mtime", "path")).alias("w")).select(
        "feed", "data_date", F.col("w.path").alias("path")
    )
    return closed.join(win, ["feed", "data_date", "path"], "left_semi")


def history_merge(history: DataFrame, counted: DataFrame) -> DataFrame:
    """History without the batch's dates, plus the counted batch rows; whole-row duplicates removed."""
    b = counted.select("feed", "data_date").distinct()
    kept = history.withColumn("data_date", F.to_date("closing_at")).join(b, ["feed", "data_date"], "left_anti")
    merged = kept.select(*CLOSING_COLUMNS).unionByName(counted.select(*CLOSING_COLUMNS))
    return merged.dropDuplicates(CLOSING_COLUMNS)


def restatement_impact(history: DataFrame, counted: DataFrame, merged: DataFrame) -> DataFrame:
    b = counted.groupBy("feed", "data_date").agg(F.count("*").alias("batch_rows"), F.first("path").alias("source_path"))
    before = (
        history.withColumn("data_date", F.to_date("closing_at"))
        .join(b.select("feed", "data_date"), ["feed", "data_date"], "left_semi")
        .groupBy("feed", "data_date").agg(F.count("*").alias("rows_before"))
    )
    after = (
        merged.withColumn("data_date", F.to_date("closing_at"))
        .join(b.select("feed", "data_date"), ["feed", "data_date"], "left_semi")
        .groupBy("feed", "data_date").agg(F.count("*").alias("rows_after"))
    )
    return b.join(before, ["feed", "data_date"], "left").join(after, ["feed", "data_date"], "left").select(
        "feed", "data_date",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        "batch_rows",
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        "source_path",
    )


def purge_candidates(batch: DataFrame, listing: DataFrame, feeds: DataFrame, as_of: date, min_months: int = 3) -> DataFrame:
    """Landed daily files made redundant by a restatement spanning at least ``min_months`` months.
    Only dates written to history (closed months) qualify. Deleting is left to the caller."""
    dated = batch.filter(F.col("data_date").isNotNull()).withColumn("month", _month(F.col("data_date")))
    wide = dated.groupBy("path").agg(F.countDistinct("month").alias("months")).filter(F.col("months") >= min_months)
    written = (
        dated.join(wide, "path", "left_semi")
        .filter(F.col("month") < F.lit(as_of.replace(day=1)))
        .select(F.col("path").alias("batch_path"), "feed", F.col("data_date").alias("name_date"))
        .distinct()
    )
    lf = F.broadcast(feeds.select("feed", "landing_folder"))
    files = (
        listing.filter(F.col("feed").isNotNull() & F.lower("file_name").endswith(".csv"))
        .join(lf, "feed")
        .filter(F.regexp_extract("path", r"^/landing/[^/]+/([^/]+)/[^/]+$", 1) == F.col("landing_folder"))
        .filter(F.regexp_extract("path", r"([^/]+)$", 1) == F.col("file_name"))
        .select("feed", "path", name_date(F.col("file_name")).alias("name_date"))
        .filter(F.col("name_date").isNotNull())
        .distinct()
    )
    return written.join(files, ["feed", "name_date"]).select("batch_path", "feed", "path", "name_date")
