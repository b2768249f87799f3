"""Totals for reports, and the histories of appointments and expenses. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from feedwatch import jobs
from feedwatch.operators import month_close, other_histories
from feedwatch.operators.classify import APPOINTMENTS, EXPENSES
from feedwatch.operators.restatement import CLOSING_FEEDS
from feedwatch.sources.tables import APPOINTMENT_HISTORY, CLOSING_HISTORY, Tables
from helpers import rows_of

D = dt.date
AS_OF = D(2026, 6, 10)
BATCH = "feed string, path string, mtime timestamp_ntz, line_no long, data_date date, header array<string>, cells array<string>"
DAILY = "reject string, data_date date, header array<string>, cells array<string>"


def test_closing_a_month_changes_only_the_origin_of_totals(spark):
    def row(day, entry, amount, source):
        return (CLOSING_FEEDS[0], day and dt.datetime(2026, *day), entry, None, None, None, amount, None, source)

    history = spark.createDataFrame([row((5, 1), "1", 2.0, "h"), row((5, 1), "1", 2.0, "h"), row(None, "2", 9.0, "h")], CLOSING_HISTORY)
    landed = [row((5, 1), "7", 50.0, "a"), row((5, 2), "3", None, "a"), row((5, 2), "3", None, "a"), row((5, 2), "4", 1.5, "b"), row((6, 3), "5", 4.0, "a")]
    rows = spark.createDataFrame(landed, CLOSING_HISTORY).withColumn("reject", F.lit(None).cast("string"))
    undated = spark.createDataFrame([row(None, "6", 8.0, "a")], CLOSING_HISTORY).withColumn("reject", F.lit("undated"))
    rows = rows.unionByName(undated)
    before = rows_of(month_close.reporting_totals(rows, history))
    feed = CLOSING_FEEDS[0]
    assert before == [(feed, D(2026, 5, 1), "history", 1, 2.0), (feed, D(2026, 5, 2), "daily", 2, 1.5), (feed, D(2026, 6, 3), "daily", 1, 4.0)]
    after = rows_of(month_close.reporting_totals(rows, history.unionByName(month_close.rows_to_move(rows, history, AS_OF))))
    assert [r[2] for r in after] == ["history", "history", "daily"] and [r[:2] + r[3:] for r in after] == [r[:2] + r[3:] for r in before]


def test_each_appointment_date_comes_from_one_source(spark):
    header, older, newer = ["Data", " id do agendamento", "Cliente"], dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)

    def cells(day, name):
        return [day, name, None]

    batch = spark.createDataFrame([
        (APPOINTMENTS, "/z", older, 1, D(2026, 3, 1), header, cells("1", "old")), (APPOINTMENTS, "/a", newer, 1, D(2026, 3, 1), header, cells("1", "new")),
        (APPOINTMENTS, "/a", newer, 2, D(2026, 6, 1), header, cells("1", "open month")), (APPOINTMENTS, "/a", newer, 3, None, header, cells("-", "undated")),
        (EXPENSES, "/e", newer, 1, D(2026, 3, 2), header, cells("1", "expense"))], BATCH)
    daily = spark.createDataFrame([
        (None, D(2026, 3, 1), header, cells("1", "restated")), (None, D(2026, 3, 2), header, cells("2", "held")), (None, D(2026, 3, 3), header, cells("3", "added")),
        (None, D(2026, 3, 3), header, cells("3", "added")), (None, D(2026, 6, 2), header, cells("4", "open")), ("too_long", D(2026, 3, 4), header, cells("5", "long"))], DAILY)
    history = spark.createDataFrame([(i, d, None, None, None, None, None) for i, d in (
        ("gone", "01/03/2026"), ("stays", "2026-03-02"), ("stays", "2026-03-02"), ("odd", "31/02/2026"), ("none", None))], APPOINTMENT_HISTORY)
    got = other_histories.update_appointments(history, other_histories.written_dates(history), batch, daily, AS_OF)
    assert {(r.appointment_id, r.appointment_date) for r in got.collect()} == {
        ("new", "01/03/2026"), ("stays", "2026-03-02"), ("odd", "31/02/2026"), ("none", None), ("added", "03/03/2026")} and got.count() == 5
    assert rows_of(other_histories.update_appointments(got, other_histories.written_dates(got), batch, daily, AS_OF)) == rows_of(got)


def test_expenses_of_workbooks_and_exports(spark):
    header, day = ["Codigo Despesa", "Data de Vencimento", "VALOR ", "Obs"], D(2026, 3, 1)
    books = spark.createDataFrame([
        ("/h/x.xlsx", header, ["1", "a", "2.5"], D(2026, 3, 2)), ("/h/x.xlsx", header, ["1", "a", "2.5", ""], D(2026, 3, 2)),
        ("/h/x.xlsx", header, ["1", "a", "2.5", "other"], D(2026, 3, 2)), ("/i/x.xlsx", header, ["1", "a", "2.5"], D(2026, 3, 2)),
        ("/h/x.xlsx", header, ["2", "replaced"], day), ("/h/x.xlsx", header, ["3", "-"], None), ("/h/x.xlsx", header, ["", ""], None)],
        "path string, header array<string>, cells array<string>, data_date date")
    batch = spark.createDataFrame([(EXPENSES, "/in/r.csv", dt.datetime(2026, 6, 1), 1, day, header, ["4", "b", "1.234,5", None])], BATCH)
    got = other_histories.expense_history(books, batch, AS_OF)
    same = ("1", D(2026, 3, 2), None, None, 2.5, None, "x.xlsx")
    assert rows_of(got) == sorted([same, same, same, ("3", None, None, None, None, None, "x.xlsx"), ("4", day, None, None, 1234.5, None, "r.csv")], key=repr)


def test_histories_of_a_sample(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    totals = jobs.reporting_totals(spark, base)
    assert {r.origin for r in totals.select("origin").distinct().collect()} == {"history", "daily"}
    assert totals.count() == totals.select("feed", "data_date").distinct().count()
    appointments = jobs.update_appointments(spark, base)
    assert appointments.columns == other_histories.APPOINTMENT_COLUMNS
    undated = Tables(spark, base).appointment_history.filter("appointment_date IS NULL").distinct()
    assert rows_of(appointments.filter("appointment_date IS NULL")) == rows_of(undated)
    expenses = jobs.expense_history(spark, base)
    assert {r.source_file for r in expenses.collect()} >= {"historico_despesas_2024.xlsx", "historico_despesas_2025.xlsx"}
