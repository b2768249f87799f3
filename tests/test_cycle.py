"""The ledger and landing folder that one cycle leaves for the next."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedwatch.config import DEFAULT, new_work_dir
from feedwatch.plans import cycle, sinks
from feedwatch.plans.context import FeedRun
from feedwatch.sources import ledger
from feedwatch.sources.tables import REPORT_LINES, Tables

D = dt.date
OUTCOME = "feed string, url string, ref_date date, file_name string, status string"


def test_ledger_after_a_cycle(spark):
    earlier = spark.createDataFrame([(u, "downloaded", f"{u}.csv", D(2026, 1, 1)) for u in ("known", "failed", "again", "both", "m")],
                                    "url string, status string, file_name string, link_date date")
    restated = spark.createDataFrame([("m", "downloaded", "history.xlsx"), ("both", "downloaded", "history.xlsx")], "url string, status string, file_name string")
    recovered = spark.createDataFrame([
        ("a", "both", D(2026, 6, 1), None, "ignored_before_cutoff"), ("a", "r", D(2026, 6, 2), "r.csv", "recovered"), ("a", "failed", None, None, "failed")], OUTCOME)
    collected = spark.createDataFrame([
        ("a", "known", None, None, "known"), ("a", "again", D(2026, 6, 3), "x.csv", "skipped"), ("b", "new", D(2026, 6, 4), "b.csv", "downloaded"),
        ("a", "new", D(2026, 6, 5), "a.csv", "downloaded"), ("A", "new", D(2026, 6, 6), "c.csv", "collision"), ("a", "failed", None, None, "failed")], OUTCOME)
    got = ledger.ledger_after_cycle(earlier, ledger.cycle_writes(restated, recovered, collected)).collect()
    assert {r.url: (r.status, r.file_name, r.link_date, r.writer) for r in got} == {
        "known": ("downloaded", "known.csv", D(2026, 1, 1), "earlier"),
        "failed": ("downloaded", "failed.csv", D(2026, 1, 1), "earlier"),
        "m": ("downloaded", "history.xlsx", None, "restated"),
        "both": ("ignored_before_cutoff", None, D(2026, 6, 1), "recover"),
        "r": ("recovered", "r.csv", D(2026, 6, 2), "recover"),
        "again": ("skipped", None, D(2026, 6, 3), "collect"),
        "new": ("downloaded", "a.csv", D(2026, 6, 5), "collect"),
    }


def test_a_payload_replaces_one_of_its_name(spark):
    dest = new_work_dir(spark, "landing-test")
    lines = spark.createDataFrame([(p, "", i, bytearray(b"x" * n)) for p, n in (("/1", 3), ("/2", 5), ("/3", 7)) for i in range(n)], REPORT_LINES)

    def payload(url: str, name: str):
        return spark.createDataFrame([("f", D(2026, 6, 1), name, url, f"/{url}")], "feed string, ref_date date, file_name string, url string, body_path string")

    for url, name in (("1", "f-01-06-2026.csv"), ("3", "f-01-06-2026.xlsx"), ("2", "f-01-06-2026.csv")):
        sinks.landing_write(payload(url, name), lines, dest, DEFAULT.as_of_ts)
    got = sinks.landed_listing(spark, dest, DEFAULT.as_of_ts).collect()
    assert {r.file_name: r.length for r in got} == {"f-01-06-2026.csv": 5 * 6, "f-01-06-2026.xlsx": 7 * 8}


@pytest.fixture(scope="module")
def two_cycles(spark, data_dir):
    """What a first cycle would record, and the state after it and after a second one."""
    base, state = f"{data_dir}/sf0.001", new_work_dir(spark, "two-cycles")
    planned = FeedRun(spark, base).writes.collect()
    tables = []
    for _ in range(2):
        cycle.run_cycle(spark, base, state)
        tables.append({r.url: r for r in spark.read.parquet(f"{state}/ledger").collect()})
    return base, state, planned, tables


def test_two_cycles_share_one_state(spark, two_cycles):
    base, state, planned, (first, second) = two_cycles
    assert first.keys() == {r.url for r in planned}
    # What the first cycle downloaded is known to the second one and keeps its record.
    downloaded = {u for u, r in first.items() if r.status in ("downloaded", "recovered") and not u.startswith("manual:")}
    assert downloaded and all(second[u] == first[u] for u in downloaded)
    now = FeedRun(spark, base, DEFAULT, cycle.with_state(Tables(spark, base), state))
    urls = {r.url for r in now.ledger.select("url").collect()}
    assert urls >= {r.url for r in FeedRun(spark, base).ledger.select("url").collect()} | first.keys()
    stored = spark.read.parquet(f"{state}/inventory").filter(F.col("path").contains("/landing/") & F.col("path").startswith(state))
    assert stored.filter("reused").count() == stored.count() > 0


def test_history_is_published_once(spark, two_cycles):
    base, state, _, _ = two_cycles
    run = FeedRun(spark, base)
    assert sinks.read_history(spark, f"{state}/closing_history").distinct().count() == run.merged.distinct().count()
