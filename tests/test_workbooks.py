"""History workbooks against a plain reading of the same rows, and their import."""

import datetime as dt
import re

from pyspark.sql import functions as F

from feedwatch import jobs
from feedwatch.functions.dates import business_date
from feedwatch.operators.restatement import CLOSING_FEEDS
from feedwatch.sources import workbooks
from feedwatch.sources.tables import CLOSING_COLUMNS, LANDED_FILES, REPORT_LINES, Tables
from helpers import rows_of

FEEDS = "feed string, date_column string, frequency string"


def test_serials_against_a_plain_reading(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    t = Tables(spark, base)
    column = {r.feed: r.date_column for r in t.feed_catalog.collect()}
    feed_of = {r.path: r.feed for r in t.landed_files.filter(F.col("listed_at") == t.landed_files.agg(F.max("listed_at")).first()[0]).collect()}
    sheets: dict = {}
    history = t.history_lines.collect()
    kept = {r.path for r in history}
    for r in history + [r for r in t.report_lines.filter("sheet <> ''").collect() if r.path not in kept]:
        sheets.setdefault((r.path, r.sheet), []).append((r.line_no, bytes(r.line).decode().split("\t")))
    expected, texts = {}, {}
    for (path, sheet), rows in sheets.items():
        wanted = column.get(feed_of.get(path))
        rows.sort(key=lambda r: r[0])
        places = [(i, [c.strip().lower() for c in cells].index(wanted.lower())) for i, (_, cells) in enumerate(rows[:6])
                  if wanted and wanted.lower() in [c.strip().lower() for c in cells]]
        for line_no, cells in rows[places[0][0] + 1 :] if places else []:
            at = places[0][1]
            raw = cells[at] if at < len(cells) else None
            key = (path, sheet, line_no)
            if raw is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", raw.strip()):
                days = int(raw.strip().split(".")[0])
                day = dt.date(1899, 12, 30) + dt.timedelta(days) if 61 <= days < 2958466 else None
                expected[key] = (raw, day, "serial" if day else None)
            else:
                texts[key] = raw
    parsed = spark.createDataFrame([(*k, v) for k, v in texts.items()], "path string, sheet string, line_no long, raw string")
    for r in parsed.withColumn("d", business_date(F.col("raw"))).collect():
        expected[r.path, r.sheet, r.line_no] = (r.raw, r.d, "text" if r.d else None)
    got = {(r.path, r.sheet, r.line_no): (r.raw_value, r.data_date, r.date_kind) for r in jobs.workbook_date_serials(spark, base).collect()}
    assert got == expected and {v[2] for v in got.values()} == {"serial", "text", None}


def test_import_of_one_workbook(spark):
    """Invented rows: a header below a title, short rows, empty rows, and a second sheet that doesn't count."""
    feed, path = CLOSING_FEEDS[0], "/history/s/h.xlsx"
    feeds = spark.createDataFrame([(feed, "DataHora do Fechamento de Contas", "daily")], FEEDS)
    listing = spark.createDataFrame([(dt.datetime(2026, 6, 1), feed, path, "h.xlsx", dt.datetime(2026, 6, 1), 1, True)], LANDED_FILES)
    text = ["Historico", "Id do Horario\t DATAHORA do Fechamento de Contas \tServico\tValor\tQuantidade", "7\t45306.75\tCorte \t1234.5\t2", "7\t45306.1\tCorte \t1234.5\t2",
            "8\t60\tCorte\tx\t", "9", "\t\t\t\t", "10\t05/01/2026\t\t1.234,5\t1"]
    lines = [(path, "A", i, bytearray(x.encode())) for i, x in enumerate(text)] + [(path, "B", 0, bytearray(text[1].encode())), (path, "B", 1, bytearray(b"1\t45306\tx\t1\t1"))]
    rows = workbooks.closing_workbook_rows(spark.createDataFrame(lines, REPORT_LINES), listing, feeds)
    day = dt.datetime(2024, 1, 15)
    assert rows.columns == CLOSING_COLUMNS and rows_of(rows) == sorted([
        (feed, day, "7", "Corte ", None, None, 1234.5, 2, "h.xlsx"), (feed, None, "8", "Corte", None, None, None, None, "h.xlsx"),
        (feed, None, "9", None, None, None, None, None, "h.xlsx"), (feed, dt.datetime(2026, 1, 5), "10", None, None, None, 1234.5, 1, "h.xlsx")], key=repr)


def test_imported_history_agrees_with_itself(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    imported = jobs.import_history_workbooks(spark, base)
    same = workbooks.differences_by_date(workbooks.compare_with_history(imported, imported.union(imported)))
    assert same.filter("workbook_only > 0 OR table_only > 0 OR workbook_amount <> table_amount").count() == 0 < same.count()
    differences = jobs.compare_history_workbooks(spark, base)
    distinct = Tables(spark, base).closing_history.withColumn("closing_at", F.to_date("closing_at")).drop("source_file").distinct()
    assert differences.agg(F.sum(F.col("table_only") + F.col("on_both"))).first()[0] == distinct.count()
