"""Named jobs: each takes a SparkSession and the folder holding the input tables, and returns
the job's result as a DataFrame (nothing is collected). Jobs that also write outputs do so
under the session's shared work folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.config import DEFAULT, RunConfig, new_work_dir
from feedwatch.operators import audit, classify, coverage, links, monitoring, month_close, other_histories, recovery
from feedwatch.operators import rejects, restatement, routing, units
from feedwatch.plans import inventory
from feedwatch.plans.context import FeedRun
from feedwatch.sources import ledger, listings, mail, workbooks
from feedwatch.sources import report_files as rf


def _run(spark: SparkSession, base: str, config: RunConfig) -> FeedRun:
    return FeedRun(spark, base, config)


# ---- mail, routing and links -------------------------------------------------------------

def message_scan(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).scan


def ingest_window(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return mail.ingest_window(r.t.mail_messages, config.window_start).select(
        "message_id", "account", "folder", "subject", "received_at"
    )


def normalize_subjects(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return routing.normalize_subjects(_run(spark, base, config).t.mail_messages)


def subject_feed_key(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return routing.subject_feed_key(_run(spark, base, config).t.mail_messages)


def route_messages(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).routes


def unrouted_messages(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).unrouted


def extract_links(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).links


def object_link_filter(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return links.object_link_filter(r.links, config.link_pattern).select("message_id", "url")


def link_prefixes(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return links.link_prefixes(_run(spark, base, config).links)


def link_extensions(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return links.link_extensions(_run(spark, base, config).links)


def link_expiry(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).expiry


def new_links(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).fresh_links


def latest_backfill_message(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).backfill_links


def subject_labels(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return routing.subject_labels(r.feeds, config.subject_tags, config.auto_mail_suffix)


def feed_lags(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return routing.feed_lags(_run(spark, base, config).feeds)


def approx_daily_link_volume(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return monitoring.approx_daily_link_volume(_run(spark, base, config).routed)


# ---- listings and report files -----------------------------------------------------------

def file_manifest(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).manifest


def changed_files(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return listings.changed_files(_run(spark, base, config).t.landed_files)


def filename_dates(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return listings.filename_dates(_run(spark, base, config).t.landed_files)


def history_scan(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return listings.history_scan(r.feeds, r.t.landed_files)


def feed_universe(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return listings.feed_universe(r.feeds, r.t.landed_files)


def csv_dialect_profile(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).dialect.select("path", "encoding", "has_bom", "load_delimiter", "scan_delimiter")


def header_locate(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).headers.select("path", "sheet", "header_line_no", "delimiter", "date_column")


def csv_ingest(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    rows, _ = _run(spark, base, config).ingest
    return rows


def workbook_ingest(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return rf.workbook_ingest(_run(spark, base, config).lines)


def normalize_dates(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return rf.normalize_dates(_run(spark, base, config).rows)


def invalid_date_split(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return rf.invalid_date_split(_run(spark, base, config).rows)


def date_column_detect(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    h = r.csv_headers.select("path", F.transform("header", lambda x: F.trim(x)).alias("hdr"))
    detected = F.get("hdr", (F.array_position(F.transform("hdr", lambda x: F.instr(F.lower(x), config.date_token) > 0), True) - 1).cast("int"))
    feed_of = r.listing.filter(F.col("feed").isNotNull()).select("path", "feed").dropDuplicates(["path"])
    conf = r.feeds.select("feed", "date_column")
    j = h.join(feed_of, "path", "left").join(conf, "feed", "left")
    configured = F.when(
        F.exists("hdr", lambda x: F.lower(x) == F.lower(F.trim("date_column"))), F.trim("date_column")
    )
    return j.select(
        "path", detected.alias("detected"), configured.alias("configured"),
        F.coalesce(configured, detected).alias("date_column"),
    )


def file_dates(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).file_dates


def file_latest_date(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).latest_dates


def file_date_profile(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return rf.file_date_profile(r.rows, r.headers)


def file_format_census(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return rf.file_format_census(r.lines, r.dialect, r.headers)


def classify_by_schema(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).classified


def _csv_paths(r: FeedRun) -> DataFrame:
    return (
        rf.csv_lines(r.lines).select("path").distinct()
        .withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))
    )


def classify_by_name_or_content(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return classify.classify_by_name_or_content(_csv_paths(r), r.lines, store=r.file_table)


# ---- coverage and audit ------------------------------------------------------------------

def source_coverage(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).coverage


def refresh_inventory(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).inventory


def refresh_inventory_incremental(spark: SparkSession, base: str, config: RunConfig = DEFAULT, snapshots: str | None = None) -> DataFrame:
    """The inventory of the latest listing, reading only files that are new or changed since the stored snapshot.

    ``snapshots`` is the folder where runs keep them. Without one, the earliest listing is read in full first, as
    the run at its time would have done.
    """
    r = _run(spark, base, config)
    if snapshots is None:
        snapshots = new_work_dir(spark, "inventory")
        earlier = r.t.replaced(landed_files=listings.first_listing(r.t.landed_files))
        inventory.refresh_snapshot(FeedRun(spark, base, config, earlier), snapshots)
    return inventory.inventory(r, inventory.refresh_snapshot(r, snapshots))


def inventory_export(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return coverage.inventory_export(_run(spark, base, config).coverage)


def coverage_summary(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).summary


def missing_dates(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).missing


def missing_business_dates(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return coverage.missing_business_dates(r.missing, r.t.holiday_calendar)


def coverage_calendar(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return coverage.coverage_calendar(r.feeds, r.coverage, config.cutoff, config.as_of)


def daily_sla(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).sla


def snapshot_staleness(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).staleness


def any_overdue(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return audit.any_overdue(r.sla, r.staleness)


def report_kpis(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return audit.report_kpis(r.t.ledger_records, r.sla, r.staleness)


def gap_preview(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).preview


def audit_report(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).report


def status_detail(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return audit.status_detail(r.feeds, r.report)


def pending_report(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return audit.pending_report(r.sla, r.staleness, r.missing, r.summary, r.latest_link)


def ledger_harmonize(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).ledger_writes.select(
        "url", "run_id", "seq", "status", "event_at", "recency_at", "link_date", "file_name", "subject", "search_text"
    )


def ledger_import(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).ledger.select(
        "url", "run_id", "seq", "status", "event_at", "recency_at", "link_date", "file_name", "subject",
        "file_size", "search_text", "is_manual",
    )


def restated_file_ledger(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Ledger entry of each restated file: the history workbook or export file that took its latest month."""
    return _run(spark, base, config).restated_files


def ledger_after_cycle(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """The link ledger as the next run finds it, and which step of this cycle wrote each record."""
    r = _run(spark, base, config)
    return ledger.ledger_after_cycle(r.ledger, r.writes)


def keyword_attribution(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).attribution.select("url", "feed", "status", "recency_at")


def latest_link_per_feed(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).latest_link


def received_today(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return audit.received_today(r.feeds, r.attribution, config.as_of)


def daily_quota(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return audit.daily_quota(r.ledger, r.feeds, config.as_of, config.daily_quota)


def collection_run_summary(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return monitoring.collection_run_summary(_run(spark, base, config).ledger_writes)


# ---- units, rejects and workbooks ---------------------------------------------------------

def unit_gaps(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Days on which a single unit's daily report is missing, and whether other units delivered theirs."""
    r = _run(spark, base, config)
    return units.unit_gaps(r.unit_days, r.coverage)


def delivery_punctuality(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Per unit, feed and month, how many daily reports came on time, late or never."""
    r = _run(spark, base, config)
    return units.delivery_punctuality(r.unit_days, r.coverage, r.t.landed_files, r.feeds)


def incomplete_days(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """How full each delivered day is, compared with the unit's usual volume on that weekday."""
    r = _run(spark, base, config).over_daily_files()
    return units.incomplete_days(r.coverage, r.dated_row_counts, r.feeds)


def gap_causes(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Why each date of a daily feed is missing: whether to retry, recover or ask for the report again."""
    r = _run(spark, base, config)
    dated = r.dated  # first, since the inventory then takes its dates from there
    return audit.gap_causes(r.missing, dated, r.fetched, r.expiry, r.recovered)


def _daily_closing_rows(r: FeedRun) -> DataFrame:
    files = r.stored(month_close.daily_files(r.manifest), "daily-files")
    some = r.over_files(files)
    return r.stored(month_close.daily_rows(files, some.lines, some.dialect, some.headers, some.rows), "daily-rows")


def close_month(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Rows of landed daily files that closing history lacks for closed months. The daily rows with their rejects, and
    the files that history makes redundant once it has these rows, are written to the work folder."""
    r = _run(spark, base, config)
    rows = _daily_closing_rows(r)
    moved = r.stored(month_close.rows_to_move(rows, r.t.closing_history, config.as_of), "closed-month")
    r.stored(month_close.redundant_files(rows, r.t.closing_history.unionByName(moved)), "redundant-files")
    return moved


def reporting_totals(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Daily rows and amount of closed accounts, over history and daily files, each date counted from one of them."""
    r = _run(spark, base, config)
    return month_close.reporting_totals(_daily_closing_rows(r), r.t.closing_history)


def update_appointments(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """The appointment history after restated exports and closed months' daily files. It is written to the work folder,
    and so are the rows that can't enter it."""
    r = _run(spark, base, config)
    files = r.stored(month_close.daily_files(r.manifest, [classify.APPOINTMENTS]), "appointment-files")
    some = r.over_files(files)
    daily = r.stored(month_close.daily_cells(files, some.lines, some.dialect, some.headers, some.rows), "appointment-rows")
    rejects = other_histories.rejected_batch_rows(r.batch, r.restated.ingest[1], r.restated.classified, classify.APPOINTMENTS)
    r.stored(rejects.unionByName(daily.filter("reject IS NOT NULL").select("path", "line_no", "reject")), "rejected-appointments")
    history = r.t.appointment_history
    dates = r.stored(other_histories.written_dates(history), "appointment-dates")
    return r.stored(other_histories.update_appointments(history, dates, r.batch, daily, config.as_of), "appointment-history")


def expense_history(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Expenses of the history workbooks and restated exports. The history is written to the work folder, and so is the
    number of undated rows of each file."""
    r = _run(spark, base, config)
    books = r.stored(workbooks.first_sheet_rows(r.t.history_lines, r.listing, r.feeds.filter(F.col("feed") == classify.EXPENSES)), "expense-workbooks")
    expenses = r.stored(other_histories.expense_history(books, r.batch, config.as_of), "expense-history")
    undated = books.select("path", "data_date").unionByName(r.batch.filter(F.col("feed") == classify.EXPENSES).select("path", "data_date"))
    r.stored(undated.filter("data_date IS NULL").groupBy("path").agg(F.count("*").alias("undated_rows")), "undated-expenses")
    return expenses


def quarantine_report(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Everything the jobs reject, counted by stage, source and reason. The rejects themselves are written to the
    work folder."""
    return rejects.quarantine_report(_run(spark, base, config).rejects)


def workbook_date_serials(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """The date in each workbook row, stored as a serial number or as text."""
    r = _run(spark, base, config)
    rows = workbooks.sheet_rows(workbooks.workbook_lines(r.t.history_lines, r.lines), r.listing, r.feeds)
    return workbooks.with_stored_date(rows).select("path", "sheet", "line_no", "feed", "raw_value", "data_date", "date_kind")


def import_history_workbooks(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Closed accounts of the history workbooks, in the closing history's columns."""
    r = _run(spark, base, config)
    return workbooks.closing_workbook_rows(r.t.history_lines, r.listing, r.feeds)


def compare_history_workbooks(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """On which dates the history workbooks and the closing history disagree. The rows found on one side only are
    written to the work folder."""
    r = _run(spark, base, config)
    imported = workbooks.closing_workbook_rows(r.t.history_lines, r.listing, r.feeds)
    compared = r.stored(workbooks.compare_with_history(imported, r.t.closing_history), "history-comparison")
    return workbooks.differences_by_date(compared)


# ---- collection and recovery -------------------------------------------------------------

def fetch_objects(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).fetched.select("url", "ok", "attempts", "size", "body_path", "error")


def refetch_decision(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).decisions


def reference_date(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).dated.select(
        "feed", "url", "message_id", "content_date", "mail_date", "ref_date", "date_source"
    )


def skip_consolidated(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).kept.select("feed", "url", "ref_date")


def canonical_names(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).names


def resolve_name_collisions(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).collisions


def collect_reports(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).collected


def link_funnel(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return monitoring.link_funnel(r.feeds, r.routes, r.routed, r.fresh_links, r.fetched, r.kept)


def duplicate_deliveries(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return monitoring.duplicate_deliveries(_run(spark, base, config).dated)


def fetch_failure_report(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return monitoring.fetch_failure_report(r.routed, r.fetched, r.expiry)


def recovery_route(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).recovery_routes.select("message_id", "url", "prefix", "feed")


def recovery_assign(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).assigned.select(
        "feed", "url", "rank", "fetched", "content_date", "ref_date", "date_source"
    )


def cutoff_split(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return recovery.cutoff_split(_run(spark, base, config).assigned, config.cutoff)


def recover_gap_files(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).recovered


# ---- restatement and history -------------------------------------------------------------

def month_route(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return restatement.month_route(_run(spark, base, config).batch, config.as_of)


def month_batches(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return restatement.month_batches(_run(spark, base, config).batch)


def history_date_format(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return restatement.history_date_format(_run(spark, base, config).batch)


def open_month_export(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return restatement.open_month_export(_run(spark, base, config).batch, config.as_of)


def run_summary(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).restatement_summary


def schema_align(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).aligned.drop("mtime")


def history_merge(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return _run(spark, base, config).merged


def restatement_impact(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return restatement.restatement_impact(r.t.closing_history, r.counted, r.merged)


def purge_candidates(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    return restatement.purge_candidates(r.batch, r.listing, r.feeds, config.as_of, config.min_purge_months)


def history_quality_profile(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    return monitoring.history_quality_profile(_run(spark, base, config).t.closing_history)


def manual_import(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    r = _run(spark, base, config)
    files = (
        r.listing.filter(F.col("path").startswith(config.restatement_folder) & F.lower("file_name").endswith(".csv"))
        .select("path", "file_name").dropDuplicates(["path"])
    )
    lines = r.lines.filter(F.col("path").startswith(config.restatement_folder))
    feed = classify.classify_by_name_or_content(files, lines, store=r.file_table)
    return files.join(feed, "path", "left").select(
        "path", "file_name", "feed",
        F.concat(F.lit(config.manual_prefix), F.col("file_name")).alias("ledger_url"),
        F.when(F.col("feed").isNotNull(), "downloaded").otherwise("rejected").alias("status"),
    )

