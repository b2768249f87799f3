"""End-to-end rule scenarios on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from feedwatch.operators import audit, coverage, recovery, restatement
from feedwatch.sources import fetch, ledger
from feedwatch.sources import report_files as rf

D = dt.date
AS_OF = D(2026, 6, 10)
CUTOFF = D(2026, 6, 1)


def feeds_df(spark, rows):
    schema = "feed string, display_name string, frequency string, rag double, sla_lag_days int, lag_days int"
    return spark.createDataFrame(rows, schema)


def inventory_df(spark, pairs):
    return spark.createDataFrame([(f, d, False, 1) for f, d in pairs], "feed string, data_date date, in_history boolean, source_count long")


def days(a, b, skip=()):
    out, d = [], a
    while d <= b:
        if d not in skip:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def test_audit_scenario(spark):
    feeds = feeds_df(spark, [
        ("a", "A", "daily", 1.0, 2, 2),
        ("b", "B", "daily", 1.0, 1, 1),
        ("c", "C", "weekly", 7.0, 1, 0),
        ("d", "D", "weekly", 7.0, 1, 0),
        ("e", "E", "monthly", 30.0, 1, 0),
    ])
    inv = inventory_df(spark, [("a", d) for d in days(D(2026, 6, 1), D(2026, 6, 8))]
                       + [("b", d) for d in days(D(2026, 6, 1), D(2026, 6, 9), skip=(D(2026, 6, 3), D(2026, 6, 6)))]
                       + [("c", D(2026, 5, 31)), ("d", D(2026, 5, 30))])
    missing = coverage.missing_dates(feeds, inv, CUTOFF, AS_OF)
    assert sorted(tuple(r) for r in missing.collect()) == [("b", D(2026, 6, 3)), ("b", D(2026, 6, 6))]
    holidays = spark.createDataFrame([], "holiday date, kind string")
    assert [tuple(r) for r in coverage.missing_business_dates(missing, holidays).collect()] == [("b", D(2026, 6, 3))]
    sla = audit.daily_sla(feeds, missing, AS_OF)
    stale = audit.snapshot_staleness(feeds, inv, AS_OF)
    summary = coverage.coverage_summary(feeds, inv, AS_OF)
    report = audit.audit_report(feeds, sla, stale, summary, audit.gap_preview(feeds, missing))
    got = {r.feed: (r.status, r.detail, r.days_since) for r in report.collect()}
    assert got == {
        "a": ("OK", "OK", None),
        "b": ("LATE", "03/06, 06/06", None),
        "c": ("OK", "OK", 10),
        "d": ("LATE", "11d", 11),
        "e": ("EMPTY", "Vazio", None),
    }
    records = spark.createDataFrame([("u1",), ("u2",), ("u2",)], "url string")
    kpi = audit.report_kpis(records, sla, stale).first()
    assert (kpi.ledger_links, kpi.ok_feeds, kpi.delays) == (2, 2, 3)
    assert audit.any_overdue(sla, stale).first().overdue is True


def test_gap_preview_counts_the_rest(spark):
    feeds = feeds_df(spark, [("b", "B", "daily", 1.0, 1, 1), ("z", "Z", "daily", 1.0, 1, 1)])
    missing = spark.createDataFrame([("b", d) for d in days(D(2026, 6, 1), D(2026, 6, 5))], "feed string, missing_date date")
    got = {r.feed: r.preview for r in audit.gap_preview(feeds, missing).collect()}
    assert got == {"b": "01/06, 02/06, 03/06 ... (+2 datas)", "z": "OK"}


def test_consolidation_scenario(spark):
    cols = "feed string, closing_at timestamp_ntz, entry_id string, item string, professional_id long, customer string, amount double, quantity int, source_file string"

    def ts(d):
        return dt.datetime(d.year, d.month, d.day) if d else None

    hist = spark.createDataFrame(
        [("s", ts(D(2026, 4, 1)), "a", "i", 1, "c", 1.0, 1, "h"),
         ("s", ts(D(2026, 4, 1)), "b", "i", 1, "c", 1.0, 1, "h"),
         ("s", ts(D(2026, 4, 2)), "c", "i", 1, "c", 1.0, 1, "h"),
         ("s", None, "z", "i", 1, "c", 1.0, 1, "h")], cols)
    batch_rows = [
        (D(2026, 4, 1), "d"), (D(2026, 4, 1), "d"), (D(2026, 5, 5), "e"), (D(2026, 6, 2), "f"), (D(2026, 6, 4), "g"),
    ]
    aligned = spark.createDataFrame(
        [("p", i, "s", ts(d), e, "i", 1, "c", 1.0, 1, "b.csv", dt.datetime(2026, 6, 9)) for i, (d, e) in enumerate(batch_rows)],
        "path string, line_no long, " + cols + ", mtime timestamp_ntz",
    )
    counted = restatement.counted_batch(aligned, AS_OF)
    merged = restatement.history_merge(hist, counted)
    got = sorted(((r.closing_at.date() if r.closing_at else None, r.entry_id) for r in merged.collect()), key=repr)
    assert got == sorted([(D(2026, 4, 1), "d"), (D(2026, 4, 2), "c"), (D(2026, 5, 5), "e"), (None, "z")], key=repr)
    # Merging the same batch again changes nothing.
    again = restatement.history_merge(merged, counted)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_latest_file_wins_a_date(spark):
    cols = "path string, line_no long, feed string, closing_at timestamp_ntz, entry_id string, item string, professional_id long, customer string, amount double, quantity int, source_file string, mtime timestamp_ntz"
    t = dt.datetime(2026, 4, 1)
    rows = [("old", 0, "s", t, "x", "i", 1, "c", 1.0, 1, "old", dt.datetime(2026, 6, 1)),
            ("new", 0, "s", t, "y", "i", 1, "c", 1.0, 1, "new", dt.datetime(2026, 6, 2))]
    counted = restatement.counted_batch(spark.createDataFrame(rows, cols), AS_OF)
    assert [r.entry_id for r in counted.collect()] == ["y"]


def test_recovery_pairs_links_with_gaps(spark):
    feeds = spark.createDataFrame([("b", 1, "daily", False)], "feed string, lag_days int, frequency string, use_mail_date boolean")
    received = dt.datetime(2026, 6, 10, 8)
    routed = spark.createDataFrame(
        [(10 + i, f"u{i}", "p", "b", received - dt.timedelta(minutes=i)) for i in range(3)],
        "message_id long, url string, prefix string, feed string, received_at timestamp_ntz",
    )
    fetched = spark.createDataFrame(
        [("u0", False, None), ("u1", True, "/x/u1"), ("u2", True, "/x/u2")], "url string, ok boolean, body_path string"
    )
    latest = spark.createDataFrame([("/x/u1", None), ("/x/u2", None)], "path string, latest_date date")
    missing = spark.createDataFrame([("b", D(2026, 6, 3)), ("b", D(2026, 6, 6))], "feed string, missing_date date")
    got = {r.url: (r.rank, r.ref_date, r.date_source) for r in recovery.recovery_assign(routed, fetched, latest, missing, feeds).collect()}
    assert got == {
        "u0": (0, D(2026, 6, 3), "gap"),
        "u1": (1, D(2026, 6, 6), "gap"),
        "u2": (2, D(2026, 6, 7), "fallback"),
    }


def test_recovered_files_dated_by_their_mail(spark):
    """A file of birth dates fills a gap instead of taking the latest birthday; a link never tried stays unknown."""
    feeds = spark.createDataFrame([("staff", 0, "weekly", True), ("sales", 0, "daily", False)],
                                  "feed string, lag_days int, frequency string, use_mail_date boolean")
    received = dt.datetime(2026, 6, 10, 8)
    routed = spark.createDataFrame([(1, "a", "p", "staff", received), (2, "b", "p", "sales", received), (3, "c", "p", "sales", received)],
                                   "message_id long, url string, prefix string, feed string, received_at timestamp_ntz")
    fetched = spark.createDataFrame([("a", True, "/a"), ("b", True, "/b")], "url string, ok boolean, body_path string")
    latest = spark.createDataFrame([("/a", D(1980, 1, 1)), ("/b", D(2026, 6, 1))], "path string, latest_date date")
    missing = spark.createDataFrame([("staff", D(2026, 6, 3))], "feed string, missing_date date")
    assigned = recovery.recovery_assign(routed, fetched, latest, missing, feeds)
    got = {r.url: (r.fetched, r.content_date, r.ref_date, r.date_source) for r in assigned.collect()}
    assert got == {"a": (True, None, D(2026, 6, 3), "gap"), "b": (True, D(2026, 6, 1), D(2026, 6, 1), "content"),
                   "c": (None, None, D(2026, 6, 9), "fallback")}
    named = recovery.recover_gap_files(assigned, feeds.withColumn("prefix", F.col("feed")), D(2026, 1, 1))
    assert {r.url: r.status for r in named.collect()} == {"a": "recovered", "b": "recovered", "c": "failed"}


def test_ranks_span_hours(spark):
    start = dt.datetime(2026, 6, 10, 8)
    rows = [(f, f"u{i % 7}{i}", i % 5, start + dt.timedelta(minutes=25 * (i % 11))) for i in range(80) for f in "ab"[: 1 + i % 2]]
    got = recovery.newest_first_rank(spark.createDataFrame(rows, "feed string, url string, message_id long, received_at timestamp_ntz")).collect()
    for f in "ab":
        mine = sorted((r for r in rows if r[0] == f), key=lambda r: (-r[3].timestamp(), r[2], r[1]))
        assert {r.url: r.rank for r in got if r.feed == f} == {r[1]: i for i, r in enumerate(mine)}


def test_fetch_policy(spark):
    at = dt.datetime(2026, 6, 1)
    log = spark.createDataFrame([
        ("ok2", 1, at, None, "ReadTimeout", None, None), ("ok2", 2, at, 200, None, 10, "/b"),
        ("exp", 1, at, 403, "HTTP 403", None, None), ("exp", 2, at, 200, None, 5, "/c"),
        ("empty", 1, at, 200, "vazio", 0, None),
        ("four", 1, at, 503, "HTTP 503", None, None), ("four", 2, at, 503, "HTTP 503", None, None),
        ("four", 3, at, 503, "HTTP 503", None, None), ("four", 4, at, 200, None, 9, "/d"),
    ], "url string, attempt int, attempted_at timestamp_ntz, http_status int, error string, size long, body_path string")
    got = {r.url: (r.ok, r.attempts, r.size, r.error) for r in fetch.fetch_outcomes(log).collect()}
    assert got == {
        "ok2": (True, 2, 10, None),
        "exp": (False, 1, None, "HTTP 403"),
        "empty": (False, 1, None, "empty body"),
        "four": (False, 3, None, "HTTP 503"),
    }


def test_ledger_latest_write_wins_whole(spark):
    cols = "url string, run_id long, seq long, status string, at string, updated_at string, last_seen_at string, link_date string, file string, file_name string, subject string, assunto string, file_size long"
    rows = [
        ("u", 1, 0, "downloaded", "2026-06-01T10:00:00", None, None, None, "f.csv", None, "S", None, 10),
        ("u", 2, 0, None, "", None, "2026-06-02 11:00:00.5", None, None, None, None, None, None),
        ("u", 2, 0, None, "", None, "2026-06-02 11:00:00.5", None, None, None, None, None, None),
        ("manual://drive/x.csv", 1, 1, "downloaded", "bad", None, None, "2026-06-01", None, "x.csv", None, "Assunto", None),
    ]
    cur = {r.url: r for r in ledger.ledger_import(spark.createDataFrame(rows, cols)).collect()}
    u = cur["u"]
    assert (u.run_id, u.status, u.file_name, u.event_at) == (2, None, None, None)
    assert u.recency_at == dt.datetime(2026, 6, 2, 11, 0, 0, 500000)
    m = cur["manual://drive/x.csv"]
    assert (m.is_manual, m.subject, m.event_at, m.recency_at, m.link_date) == (
        True, "Assunto", None, dt.datetime(2000, 1, 1), D(2026, 6, 1))
    assert m.search_text == "manual://drive/x.csvx.csvassunto"


def test_header_search_and_csv_rows(spark):
    # A made-up export: a preamble, a quoted delimiter, a divider, a short and an over-long row.
    lines = [
        b"Relatorio gerado em 10/06/2026", b"Unidade: Matriz",
        b"Id;Data;Valor", b"----;----;----", b'1;"02/06/2026";"3;5"', b"2;2026-06-03", b"3;04/06/2026;1;extra", b"",
    ]
    df = spark.createDataFrame([("/f.csv", "", i, bytearray(b)) for i, b in enumerate(lines)],
                               "path string, sheet string, line_no long, line binary")
    dialect = rf.csv_dialect_profile(df)
    d = dialect.first()
    assert (d.encoding, d.has_bom, d.load_delimiter, d.scan_delimiter) == ("utf-8", False, ";", None)
    headers = rf.header_locate(df, dialect)
    h = headers.first()
    assert (h.header_line_no, h.delimiter, h.date_column) == (2, ";", "Data")
    rows = rf.data_rows(df, dialect, headers)
    split = {r.line_no: (r.data_date, r.reason) for r in rf.invalid_date_split(rows).collect()}
    assert split == {
        3: (None, "divider"), 4: (D(2026, 6, 2), None), 5: (D(2026, 6, 3), None), 6: (D(2026, 6, 4), None), 7: (None, "missing"),
    }
    prof = rf.file_date_profile(rows, headers).first()
    assert (prof.row_count, prof.valid_count, prof.valid_pct) == (3, 3, 100.0)
    got, rejects = rf.csv_ingest(df, dialect)
    assert {r.line_no for r in rejects.collect()} == {2, 3, 4, 5, 6}
    # The first line is the header, so only the one-field preamble line fits under it.
    assert [r.line_no for r in got.collect()] == [1]


def test_history_write_touches_only_batch_dates(spark, tmp_path):
    from feedwatch.plans import sinks

    cols = "feed string, closing_at timestamp_ntz, entry_id string, item string, professional_id long, customer string, amount double, quantity int, source_file string"
    t1, t2, t3 = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2), dt.datetime(2026, 5, 7)
    hist = spark.createDataFrame(
        [("s", t1, "a", "i", 1, "c", 1.0, 1, "h"), ("s", t2, "b", "i", 1, "c", 1.0, 1, "h"),
         ("s", t2, "b", "i", 1, "c", 1.0, 1, "h"), ("s", t3, "c", "i", 1, "c", 1.0, 1, "h"),
         ("s", None, "z", "i", 1, "c", 1.0, 1, "h")], cols)
    batch = spark.createDataFrame(
        [("s", t1, "d", "i", 1, "c", 2.0, 1, "b"), ("s", t1, "d", "i", 1, "c", 2.0, 1, "b")], cols)
    dest = str(tmp_path / "history")
    sinks.publish_history(hist, dest)
    first = sinks.history_write(spark, batch, dest).collect()
    got = sorted(((r.closing_at, r.entry_id) for r in first), key=repr)
    # The batch date holds the batch rows once; other dates keep their rows, duplicates included.
    assert got == sorted([(t1, "d"), (t2, "b"), (t2, "b"), (t3, "c"), (None, "z")], key=repr)
    # Writing the same batch again changes nothing.
    again = sinks.history_write(spark, batch, dest).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, first), key=repr)
