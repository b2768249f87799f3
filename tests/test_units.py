"""Coverage by unit and the channel of rejects: laws on a sample, and small invented cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwatch.operators import rejects, units
from feedwatch.plans.context import FeedRun

D = dt.date


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return FeedRun(spark, f"{data_dir}/sf0.001")


def test_laws_of_unit_gaps(run):
    gaps = units.unit_gaps(run.unit_days, run.coverage).collect()
    names = {r.unit for r in gaps}
    alone = {(r.unit, r.feed, r.missing_date) for r in gaps if not r.others_cover}
    everywhere = {(u, r.feed, r.missing_date) for r in run.missing.collect() for u in names}
    assert everywhere and everywhere <= alone
    months = units.delivery_punctuality(run.unit_days, run.coverage, run.t.landed_files, run.feeds).collect()
    assert all(r.on_time + r.late + r.history_only + r.missing == r.expected_days for r in months)
    assert all((r.worst_delay or 0) > 0 if r.late else r.worst_delay is None for r in months)
    assert sum(r.missing for r in months) == len(gaps)


def test_units(spark):
    """Unit a lacks the 2nd, which b delivered late; the 3rd is in history only; nobody has the 4th."""
    feeds = spark.createDataFrame([("f", "daily", 1, "Data"), ("g", "weekly", 0, None)], "feed string, frequency string, sla_lag_days int, date_column string")
    files = [("/landing/a/f/1.csv", 1, 2), ("/landing/b/f/1.csv", 1, 2), ("/landing/b/f/2.csv", 2, 6)]
    manifest = spark.createDataFrame([(p, "f", False) for p, _, _ in files], "path string, feed string, is_history boolean")
    listing = spark.createDataFrame([(p, dt.datetime(2026, 6, m, 5)) for p, _, m in files] + [("/landing/b/f/2.csv", dt.datetime(2026, 6, 9))], "path string, mtime timestamp_ntz")
    coverage = spark.createDataFrame([("f", p, "daily_content", D(2026, 6, d)) for p, d, _ in files] + [("f", "closing_history", "history", D(2026, 6, 3))],
                                     "feed string, source string, source_type string, data_date date")
    grid = units.unit_days(feeds, manifest, D(2026, 6, 1), D(2026, 6, 5))
    got = {(r.unit, r.missing_date.day, r.others_cover) for r in units.unit_gaps(grid, coverage).collect()}
    assert got == {("a", 2, True), ("a", 4, False), ("b", 4, False)}
    months = {r.unit: tuple(r)[3:] for r in units.delivery_punctuality(grid, coverage, listing, feeds).collect()}
    assert months == {"a": (4, 1, 0, 1, 2, None), "b": (4, 1, 1, 1, 1, 3)}
    counts = spark.createDataFrame([("/landing/b/f/1.csv", D(2026, 6, 1), 8)], "path string, data_date date, n long")
    full = {(r.unit, r.data_date.day): (r.row_count, r.usual_rows, r.share) for r in units.incomplete_days(coverage, counts, feeds).collect()}
    assert full == {("a", 1): (0, None, None), ("b", 1): (8, 8.0, 1.0), ("b", 2): (0, None, None)}


def test_every_reject_is_in_the_channel(run):
    """Rejects of each stage, counted from that stage's own output."""
    report = {(r.stage, r.source, r.reason): r.rejects for r in rejects.quarantine_report(run.rejects).collect()}
    files = {r.path: r for r in rejects.checked_files(run.manifest, run.feeds).collect()}
    expected: dict = {}
    for r in run.rows.select("path", "raw_value", "data_date").filter("data_date IS NULL").collect():
        if r.path in files:
            raw = (r.raw_value or "").strip()
            reason = "missing" if not raw else "divider" if set(raw) <= set("- \t") else "unparsable"
            expected["row", r.path, reason] = expected.get(("row", r.path, reason), 0) + 1
    for r in run.ingest[1].collect():
        if files.get(r.path) and files[r.path].inbox:
            expected["row", r.path, "too_long"] = expected.get(("row", r.path, "too_long"), 0) + 1
    lines = {r.path for r in run.lines.select("path").distinct().collect()}
    headers = {r.path for r in run.headers.filter("header_line_no IS NOT NULL").collect()}
    feeds, dated = {r.path for r in run.classified.filter("feed IS NOT NULL").collect()}, {r.path for r in run.file_dates.collect()}
    for p, f in files.items():
        reason = ("no_lines" if p not in lines else "unclassified" if f.inbox and f.ext == ".csv" and p not in feeds
                  else "no_date_column" if p not in headers else None if p in dated else "no_dated_row")
        if reason:
            expected["file", p, reason] = 1
    for r in run.recovery_routes.filter(F.col("feed").isNull()).groupBy("prefix").agg(F.countDistinct("url").alias("n")).collect():
        expected["link", r.prefix, "unknown_prefix"] = r.n
    assert report == expected and {k[0] for k in report} >= {"row", "file"}
