"""Closing a month, open-month exports and the causes of gaps. All rows are made up for the tests."""

import csv
import datetime as dt
import io

from feedwatch import jobs
from feedwatch.config import new_work_dir
from feedwatch.operators import audit, month_close
from feedwatch.operators.restatement import CLOSING_FEEDS
from feedwatch.plans import sinks
from feedwatch.plans.context import FeedRun
from feedwatch.sources.tables import CLOSING_HISTORY, REPORT_LINES, Tables
from helpers import rows_of

FEED, D = CLOSING_FEEDS[0], dt.date


def test_daily_rows_move_once(spark, data_dir):
    text = {"/a": ["DataHora do Fechamento de Contas;Id;Valor", "04/05/2026 10:00;1;2,5", "04/05/2026;1;2,5", "05/05/2026;;3", "01/06/2026;3;1", "04/05/2026;4;5;6"],
            "/b": ["Data do Fechamento,DataHora do Fechamento de Contas,Id", "06/05/2026,x,9"]}
    lines = spark.createDataFrame([(p, "", i, bytearray(x.encode())) for p, t in text.items() for i, x in enumerate(t)], REPORT_LINES)
    files = spark.createDataFrame([("/a", FEED, "a.csv"), ("/b", FEED, "b.csv")], "path string, feed string, file_name string")
    run = FeedRun(spark, data_dir, tables=Tables(spark, data_dir).replaced(report_lines=lines))
    rows = run.stored(month_close.daily_rows(files, lines, run.dialect, run.headers, run.rows), "test-rows")
    assert {(r.path, r.line_no): r.reject for r in rows.filter("reject IS NOT NULL").collect()} == {("/a", 5): "too_long"}
    held = [(FEED, dt.datetime(2026, 5, 6), "0", None, None, None, 1.0, None, "h.xlsx")]
    history = spark.createDataFrame(held, CLOSING_HISTORY)
    moved = month_close.rows_to_move(rows, history, D(2026, 6, 10))
    assert rows_of(moved) == sorted([(FEED, dt.datetime(2026, 5, 4), "1", None, None, None, 2.5, None, "a.csv"),
                                     (FEED, dt.datetime(2026, 5, 5), None, None, None, None, 3.0, None, "a.csv")], key=repr)
    after = history.unionByName(moved)
    assert month_close.rows_to_move(rows, after, D(2026, 6, 10)).count() == 0
    assert [r.path for r in month_close.redundant_files(rows, after).collect()] == ["/b"]


def test_closed_month_of_a_sample(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    moved = jobs.close_month(spark, base)
    history = Tables(spark, base).closing_history
    days = {(r.feed, r.closing_at.date()) for r in moved.collect()}
    assert days and not days & {(r.feed, r.closing_at.date()) for r in history.filter("closing_at IS NOT NULL").collect()}
    assert all(d < D(2026, 6, 1) for _, d in days)


def test_exports_of_files_with_different_headers(spark):
    """Two files of one month: other delimiters, column order and columns, and one name that stands twice."""
    newer, older = dt.datetime(2026, 6, 2), dt.datetime(2026, 6, 1)
    batch = spark.createDataFrame([
        ("/n", 1, newer, ["Data", "Item", "Item"], ["01/06/2026", "a,b", 'say "x"']), ("/n", 2, newer, ["Data", "Item", "Item"], ["02/06/2026", None, "c"]),
        ("/o", 1, older, ["Valor", "Data"], ["1;5", "03/06/2026"])], "path string, line_no long, mtime timestamp_ntz, header array<string>, cells array<string>"
    ).selectExpr("*", "'f' AS feed", "DATE'2026-06-01' AS data_date", "'x' AS file_name")
    exports = spark.createDataFrame([("f", D(2026, 6, 1), "f-03-06-2026.csv")], "feed string, month date, file_name string")
    dialect = spark.createDataFrame([("/n", ","), ("/o", ";")], "path string, load_delimiter string")
    dest = new_work_dir(spark, "exports-test")
    sinks.write_open_month_exports(batch, exports, dialect, dest)
    written = "\n".join(r.value for r in spark.read.text(f"{dest}/file_name=f-03-06-2026.csv").collect())
    assert list(csv.reader(io.StringIO(written), delimiter=",")) == [
        ["Data", "Item", "Item", "Valor"], ["01/06/2026", "a,b", 'say "x"', ""], ["02/06/2026", "", "c", ""], ["03/06/2026", "", "", "1;5"]]


def test_causes_of_gaps(spark):
    missing = spark.createDataFrame([("f", D(2026, 6, d)) for d in range(1, 7)], "feed string, missing_date date")
    dated = spark.createDataFrame([("f", D(2026, 6, d), u) for d, u in ((1, "a"), (2, "b"), (3, "c"), (3, "d"), (3, "d"), (4, "e"))], "feed string, ref_date date, url string")
    fetched = spark.createDataFrame([("b", True), ("c", False)], "url string, ok boolean")
    expiry = spark.createDataFrame([("c", True), ("d", False), ("e", True)], "url string, expired boolean")
    recovered = spark.createDataFrame([("f", D(2026, 6, 1), "recovered"), ("f", D(2026, 6, 5), "failed")], "feed string, ref_date date, status string")
    got = {r.missing_date.day: tuple(r)[2:] for r in audit.gap_causes(missing, dated, fetched, expiry, recovered).collect()}
    assert got == {1: (1, 1, "recoverable"), 2: (1, 1, "file_lost"), 3: (2, 1, "retry"), 4: (1, 0, "expired"), 5: (0, 0, "not_sent"), 6: (0, 0, "not_sent")}
