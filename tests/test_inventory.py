"""The incremental inventory equals a full refresh and reads new and changed files only."""

import datetime as dt

from pyspark.sql import functions as F

from feedwatch import jobs
from feedwatch.config import DEFAULT, new_work_dir
from feedwatch.plans import inventory
from feedwatch.plans.context import FeedRun
from feedwatch.sources.tables import LANDED_FILES, REPORT_LINES, Tables
from helpers import rows_of

DAILY = "Consolidado de servicos"
D1, D2 = dt.datetime(2026, 6, 3, 6), dt.datetime(2026, 6, 10, 6)


def test_equals_full_refresh(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = jobs.refresh_inventory_incremental(spark, base)
    assert rows_of(got.drop("reused_count")) == rows_of(jobs.refresh_inventory(spark, base))
    assert got.agg(F.sum("reused_count")).first()[0] > 0


def _file(listed_at: dt.datetime, name: str, mtime: dt.datetime, feed: str = DAILY) -> tuple:
    return (listed_at, feed, f"/landing/u/{name}", name, mtime, 10, False)


def _lines(name: str, *dates: str) -> list[tuple]:
    text = ["DataHora do Fechamento de Contas;Valor", *(f"{d};1" for d in dates)]
    return [(f"/landing/u/{name}", "", i, bytearray(t.encode())) for i, t in enumerate(text)]


def test_only_new_and_changed_files_are_read(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    tables = tables.replaced(closing_history=tables.closing_history.limit(0), appointment_history=tables.appointment_history.limit(0))
    folder = new_work_dir(spark, "inventory-test")

    def run(files: list, lines: list) -> FeedRun:
        listing, body = spark.createDataFrame(files, LANDED_FILES), spark.createDataFrame(lines, REPORT_LINES)
        return FeedRun(spark, tables.base, DEFAULT, tables.replaced(landed_files=listing, report_lines=body))

    first = [_file(D1, n, D1) for n in ("same.csv", "changed.csv", "deleted.csv", "empty-02-06-2026.csv")]
    before = run(first, _lines("same.csv", "2026-06-01") + _lines("changed.csv", "2026-06-01", "2026-06-02") + _lines("deleted.csv", "2026-05-05"))
    inventory.refresh_snapshot(before, folder)

    second = [_file(D2, "same.csv", D1), _file(D2, "empty-02-06-2026.csv", D1), _file(D2, "changed.csv", D2), _file(D2, "new.csv", D2)]
    # The unchanged file's lines are gone: its dates can only come from the snapshot.
    after = run(second, _lines("changed.csv", "2026-06-03") + _lines("new.csv", "2026-06-03", "2026-06-01"))
    expected = [(dt.date(2026, 6, 1), 2, 1), (dt.date(2026, 6, 2), 1, 1), (dt.date(2026, 6, 3), 2, 0)]
    for _ in range(2):  # a run that is repeated changes no date
        got = inventory.inventory(after, inventory.refresh_snapshot(after, folder)).collect()
        assert sorted((r.data_date, r.source_count) for r in got) == [e[:2] for e in expected]
    assert inventory.newest_snapshot(after, folder).select("path").distinct().count() == 4
    counts = inventory.inventory(after, inventory.refreshed_files(after, inventory.refreshed_files(before, inventory.newest_snapshot(before, f"{folder}-none"))
                                                                  .withColumn("listing", F.lit("")))).collect()
    assert sorted((r.data_date, r.source_count, r.reused_count) for r in counts) == expected
