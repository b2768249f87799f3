"""Histories of appointments and expenses, brought up to date from restated exports.

As for closed accounts, a restated export replaces whole dates of closed months, and of several files that hold a
date the last modified one counts. Each date comes from one source, so that a second run changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.dates import with_business_date
from feedwatch.operators.classify import APPOINTMENTS, EXPENSES
from feedwatch.operators.restatement import amount_value, named_fields, winning_rows
from feedwatch.sources.tables import APPOINTMENT_HISTORY

APPOINTMENT_COLUMNS = [f.name for f in APPOINTMENT_HISTORY.fields]

# History column <- header name (trimmed, case ignored).
APPOINTMENT_HEADERS = {
    "appointment_id": ["Id do Agendamento"],
    "start_time": ["Hora"],
    "professional": ["Profissional da Vez"],
    "service": ["Servico"],
    "status": ["Status"],
    "customer": ["Cliente"],
}
EXPENSE_HEADERS = {
    "expense_code": ["Codigo Despesa"],
    "description": ["Descricao"],
    "supplier": ["Fornecedor"],
    "status": ["Situacao"],
    "amount": ["Valor"],
}


def closed_batch(batch: DataFrame, feed: str, as_of: date) -> DataFrame:
    """Restated rows of ``feed`` dated before the current month, each date from one file."""
    return winning_rows(batch.filter((F.col("feed") == feed) & (F.col("data_date") < F.lit(as_of.replace(day=1)))))


def _appointments(rows: DataFrame) -> DataFrame:
    fields = named_fields(F.col("header"), F.col("cells"), APPOINTMENT_HEADERS)
    return rows.select("data_date", F.date_format("data_date", "dd/MM/yyyy").alias("appointment_date"), *[c.alias(k) for k, c in fields.items()])


def written_dates(history: DataFrame) -> DataFrame:
    """``appointment_date, data_date``: the date that each distinct text in the appointment history stands for."""
    return with_business_date(history.select("appointment_date").distinct(), "appointment_date", "data_date")


def update_appointments(history: DataFrame, dates: DataFrame, batch: DataFrame, daily: DataFrame, as_of: date) -> DataFrame:
    """The appointment history with restated dates replaced and the dates it lacks taken from ``daily`` files.

    ``dates`` are its :func:`written_dates`. Its other rows stay as written, those without a readable date as well.
    Each distinct row stands once.
    """
    restated = _appointments(closed_batch(batch, APPOINTMENTS, as_of))
    days = restated.select("data_date").distinct()
    kept = history.join(dates, "appointment_date", "left").join(days, "data_date", "left_anti")
    held = dates.select("data_date").union(days).distinct()
    closed = daily.filter(F.col("reject").isNull() & (F.col("data_date") < F.lit(as_of.replace(day=1))))
    added = _appointments(closed).join(held, "data_date", "left_anti")
    return restated.unionByName(kept).unionByName(added).select(*APPOINTMENT_COLUMNS).distinct()


def expense_history(workbook_rows: DataFrame, batch: DataFrame, as_of: date) -> DataFrame:
    """Expenses of the history workbooks, with the dates that restated exports hold taken from these.

    ``workbook_rows`` have ``path, header, cells, data_date``; undated ones stay. Rows of empty cells are left out,
    and rows of a file with the same cells count once, also where only trailing empty cells differ.
    """
    restated = closed_batch(batch, EXPENSES, as_of).select("path", "header", "cells", "data_date")
    kept = workbook_rows.select(*restated.columns).join(restated.select("data_date").distinct(), "data_date", "left_anti")
    cells = F.transform("cells", lambda c: F.nullif(c, F.lit("")))
    rows = restated.unionByName(kept).withColumn("cells", cells)
    last = F.array_max(F.transform("cells", lambda c, i: F.when(c.isNotNull(), i + 1)))
    filled = rows.withColumn("last", last).filter("last IS NOT NULL").withColumn("cells", F.slice("cells", 1, F.col("last")))
    fields = named_fields(F.col("header"), F.col("cells"), EXPENSE_HEADERS)
    return filled.dropDuplicates(["path", "cells"]).select(
        fields["expense_code"].alias("expense_code"), F.col("data_date").alias("due_date"), fields["description"].alias("description"),
        fields["supplier"].alias("supplier"), amount_value(fields["amount"]).alias("amount"), fields["status"].alias("status"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("source_file"))


def rejected_batch_rows(batch: DataFrame, too_long: DataFrame, classified: DataFrame, feed: str) -> DataFrame:
    """``path, line_no, reject``: restated rows of ``feed`` without a date or with more fields than their header."""
    undated = batch.filter((F.col("feed") == feed) & F.col("data_date").isNull()).select("path", "line_no", F.lit("undated").alias("reject"))
    files = classified.filter(F.col("feed") == feed).select("path")
    return undated.unionByName(too_long.join(files, "path", "left_semi").select("path", "line_no", F.lit("too_long").alias("reject")))
