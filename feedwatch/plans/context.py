"""One cycle's plan: the input tables, the run clock, and every shared intermediate result.

Intermediates are lazy DataFrames built once per :class:`FeedRun` and reused by
every job of the cycle, so a report that needs coverage, the ledger and the
routed links plans each of them once. Nothing here runs until a job's result
is written or collected.
"""

from __future__ import annotations

from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.config import DEFAULT, RunConfig, new_work_dir
from feedwatch.operators import audit, classify, collection, coverage, links, recovery, rejects, restatement, routing, units
from feedwatch.sources import fetch, ledger, listings, mail
from feedwatch.sources import report_files as rf
from feedwatch.sources.tables import Tables


def shared(fn):
    """A cycle-wide intermediate read by several steps: computed once, written as a Parquet
    table in the shared checkpoint folder and read back, which cuts its lineage. Later plans
    start from a small scan instead of re-planning the whole derivation, and a lost executor
    does not force a recomputation. All of these are per file, per link or per (feed, day),
    far smaller than the line and mail tables they summarise.

    A written table, unlike ``checkpoint()``, keeps its measured size: joins of the line and
    mail tables with it broadcast it only when it is under the broadcast threshold and
    otherwise shuffle both sides. (A checkpointed table has no size estimate, so the planner
    would take the other side, all lines, as the one small enough to broadcast.) Its scans
    are pruned to the columns a consumer reads."""

    @wraps(fn)
    def build(self):
        df = fn(self)
        return self.stored(df, fn.__name__) if self.materialize else df

    return cached_property(build)


def per_file(fn):
    """A shared table of files that lines are joined with."""

    @wraps(fn)
    def build(self):
        return self.file_table(fn(self), fn.__name__)

    return cached_property(build)


class FeedRun:
    def __init__(
        self,
        spark: SparkSession,
        base: str,
        config: RunConfig = DEFAULT,
        tables: Tables | None = None,
        materialize: bool = True,
    ):
        self.spark = spark
        self.config = config
        self.t = tables or Tables(spark, base)
        # Streaming micro-batches build short-lived runs; they skip the written tables.
        self.materialize = materialize

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written to the shared work folder and read back."""
        path = new_work_dir(self.spark, f"shared-{name}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def file_table(self, files: DataFrame, name: str) -> DataFrame:
        """A table of files, stored and marked for its joins with lines."""
        return rf.per_file(self.stored(files, name)) if self.materialize else files

    def over_files(self, paths: DataFrame) -> FeedRun:
        """A run over the report lines of some files alone; no other file is parsed for it."""
        lines = self.lines.join(self.file_table(paths.select("path"), "files"), "path", "left_semi")
        return FeedRun(self.spark, self.t.base, self.config, self.t.replaced(report_lines=lines), self.materialize)

    def over_daily_files(self) -> FeedRun:
        """A run over the lines of daily feeds' files alone."""
        return self.over_files(coverage.content_files(self.feeds, self.manifest))

    # ---- catalog -----------------------------------------------------------------
    @cached_property
    def feeds(self) -> DataFrame:
        return self.t.feed_catalog

    # ---- mail and links ----------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        return mail.distinct_messages(self.t.mail_messages)

    @cached_property
    def scan(self) -> DataFrame:
        return mail.message_scan(self.t.mail_messages, self.feeds, self.config.root_folder)

    @cached_property
    def routes(self) -> DataFrame:
        return routing.route_messages(self.scan, self.t.mail_messages, self.feeds)

    @shared
    def links(self) -> DataFrame:
        return links.extract_links(self.t.mail_messages, self.config.link_pattern)

    @shared
    def routed(self) -> DataFrame:
        """(feed, message_id, received_at, url) of every routed message's HTML links."""
        return links.routed_links(self.routes, self.links)

    @cached_property
    def window_routed(self) -> DataFrame:
        start = F.lit(self.config.window_start).cast("timestamp_ntz")
        return self.routed.filter(F.col("received_at") >= start)

    @cached_property
    def backfill_links(self) -> DataFrame:
        return links.latest_backfill_message(self.window_routed, self.feeds)

    @cached_property
    def collect_candidates(self) -> DataFrame:
        """Object-store links of routed mail in the window; backfill feeds keep their newest message only."""
        regular = self.window_routed.join(self.feeds.filter(~F.col("is_backfill")).select("feed"), "feed")
        allowed = regular.select("feed", "message_id", "url").unionByName(self.backfill_links)
        return links.object_link_filter(allowed, self.config.link_pattern).select("feed", "url").distinct()

    @cached_property
    def fresh_links(self) -> DataFrame:
        return links.new_links(self.routed, self.t.ledger_records)

    @cached_property
    def expiry(self) -> DataFrame:
        return links.link_expiry(self.links, self.config.now_utc)

    # ---- report files ------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        return self.t.report_lines

    @per_file
    def dialect(self) -> DataFrame:
        return rf.csv_dialect_profile(self.lines, self.file_table)

    @per_file
    def headers(self) -> DataFrame:
        return rf.header_locate(self.lines, self.dialect, self.config.date_token)

    @cached_property
    def rows(self) -> DataFrame:
        return rf.data_rows(self.lines, self.dialect, self.headers)

    @shared
    def dated_row_counts(self) -> DataFrame:
        return rf.dated_row_counts(self.rows)

    @cached_property
    def file_dates(self) -> DataFrame:
        return rf.file_dates(self.dated_row_counts)

    @shared
    def latest_dates(self) -> DataFrame:
        return rf.file_latest_date(self.lines, self.file_dates)

    @cached_property
    def ingest(self) -> tuple[DataFrame, DataFrame]:
        return rf.csv_ingest(self.lines, self.dialect)

    @shared
    def csv_headers(self) -> DataFrame:
        """Per CSV path, the first line split by the load delimiter."""
        return rf.csv_headers(self.dialect)

    # ---- listings ----------------------------------------------------------------
    @cached_property
    def listing(self) -> DataFrame:
        return listings.latest_listing(self.t.landed_files)

    @cached_property
    def manifest(self) -> DataFrame:
        return listings.file_manifest(self.t.landed_files)

    # ---- coverage ----------------------------------------------------------------
    @cached_property
    def history_sources(self) -> DataFrame:
        return coverage.history_dates(self.t.closing_history, self.t.appointment_history)

    @cached_property
    def file_sources(self) -> DataFrame:
        # Where the dates of all files are known already, those of some aren't read again.
        known = "file_dates" in self.__dict__
        dates = self.file_dates if known else self.over_daily_files().file_dates
        return coverage.file_sources(self.feeds, self.manifest, dates)

    def use_file_sources(self, sources: DataFrame) -> None:
        """Take the coverage of landed files from a stored inventory instead of reading their lines."""
        self.__dict__["file_sources"] = sources

    @shared
    def coverage(self) -> DataFrame:
        return coverage.source_coverage(self.history_sources, self.file_sources)

    @shared
    def inventory(self) -> DataFrame:
        return coverage.refresh_inventory(self.coverage)

    @cached_property
    def summary(self) -> DataFrame:
        return coverage.coverage_summary(self.feeds, self.inventory, self.config.as_of)

    @shared
    def missing(self) -> DataFrame:
        return coverage.missing_dates(self.feeds, self.inventory, self.config.cutoff, self.config.as_of)

    @cached_property
    def unit_days(self) -> DataFrame:
        return units.unit_days(self.feeds, self.manifest, self.config.cutoff, self.config.as_of)

    @shared
    def rejects(self) -> DataFrame:
        """Every rejected row, file and link with its source and reason."""
        files = self.stored(rejects.checked_files(self.manifest, self.feeds), "checked-files")
        some, inbox = self.over_files(files), self.restated
        return (
            rejects.rejected_rows(files, rf.invalid_date_split(some.rows), inbox.ingest[1])
            .unionByName(rejects.rejected_files(files, some.headers, inbox.classified, some.file_dates))
            .unionByName(rejects.rejected_links(self.recovery_routes))
        )

    # ---- ledger and audit ----------------------------------------------------------
    @cached_property
    def ledger_writes(self) -> DataFrame:
        return ledger.ledger_harmonize(self.t.ledger_records, self.config.manual_prefix)

    @shared
    def ledger(self) -> DataFrame:
        return ledger.ledger_import(self.t.ledger_records, self.config.manual_prefix)

    @cached_property
    def attribution(self) -> DataFrame:
        return audit.keyword_attribution(self.ledger, self.feeds)

    @cached_property
    def sla(self) -> DataFrame:
        return audit.daily_sla(self.feeds, self.missing, self.config.as_of)

    @cached_property
    def staleness(self) -> DataFrame:
        return audit.snapshot_staleness(self.feeds, self.inventory, self.config.as_of, self.config.stale_factor)

    @cached_property
    def preview(self) -> DataFrame:
        return audit.gap_preview(self.feeds, self.missing)

    @cached_property
    def latest_link(self) -> DataFrame:
        return audit.latest_link_per_feed(self.attribution, self.t.ledger_records)

    @cached_property
    def report(self) -> DataFrame:
        return audit.audit_report(self.feeds, self.sla, self.staleness, self.summary, self.preview)

    # ---- fetch and collection --------------------------------------------------------
    @shared
    def fetched(self) -> DataFrame:
        return fetch.fetch_outcomes(self.t.fetch_log, self.config.fetch_attempts)

    @cached_property
    def decisions(self) -> DataFrame:
        return collection.refetch_decision(self.routed, self.ledger, self.inventory, self.listing, self.feeds)

    @shared
    def dated(self) -> DataFrame:
        return collection.reference_date(self.routed, self.fetched, self.latest_dates, self.feeds)

    @cached_property
    def kept(self) -> DataFrame:
        return collection.skip_consolidated(self.dated, self.fetched, self.inventory)

    @cached_property
    def names(self) -> DataFrame:
        return collection.canonical_names(self.dated, self.feeds)

    @cached_property
    def collisions(self) -> DataFrame:
        return collection.resolve_name_collisions(self.kept, self.names, self.listing)

    @cached_property
    def collected(self) -> DataFrame:
        dated = self.dated  # first, since the inventory then takes its dates from there
        return collection.collect_reports(
            self.collect_candidates, self.decisions, self.fetched, dated, self.names, self.kept,
            self.collisions, self.config.window_start,
        )

    # ---- recovery ------------------------------------------------------------------
    @cached_property
    def unrouted(self) -> DataFrame:
        return routing.unrouted_messages(self.t.mail_messages, self.feeds, self.config.root_folder, self.config.recovery_since)

    @cached_property
    def recovery_routes(self) -> DataFrame:
        return recovery.recovery_route(self.unrouted, self.links, self.t.ledger_records, self.feeds, self.config.link_pattern)

    @cached_property
    def assigned(self) -> DataFrame:
        latest = self.latest_dates  # first, since the inventory then takes its dates from there
        return recovery.recovery_assign(self.recovery_routes, self.fetched, latest, self.missing, self.feeds)

    @cached_property
    def recovered(self) -> DataFrame:
        return recovery.recover_gap_files(self.assigned, self.feeds, self.config.cutoff)

    # ---- restatement -----------------------------------------------------------------
    @shared
    def classified(self) -> DataFrame:
        rows, _ = self.ingest
        return classify.classify_by_schema(self.csv_headers, rows)

    @shared
    def inbox(self) -> DataFrame:
        return restatement.inbox_files(self.listing)

    @cached_property
    def restated(self) -> FeedRun:
        """A run over the inbox files alone. One file may hold most of their lines; so these are stored
        dealt out by line, and no task has to parse a whole file in any later step."""
        run = self.over_files(self.inbox)
        if not self.materialize:
            return run
        lines = self.stored(run.lines.repartition("path", "line_no"), "restated-lines")
        return FeedRun(self.spark, self.t.base, self.config, self.t.replaced(report_lines=lines))

    @shared
    def batch(self) -> DataFrame:
        rows, _ = self.restated.ingest
        return restatement.batch_rows(self.inbox, rows, self.restated.classified, self.feeds)

    @cached_property
    def exports(self) -> DataFrame:
        return restatement.open_month_export(self.batch, self.config.as_of)

    @cached_property
    def restated_files(self) -> DataFrame:
        routes = restatement.month_route(self.batch, self.config.as_of)
        return restatement.restated_file_ledger(
            self.restatement_summary, routes, self.exports, self.inbox, self.feeds, self.config.manual_prefix)

    @cached_property
    def writes(self) -> DataFrame:
        """What this cycle records in the ledger."""
        collected = self.collected
        return ledger.cycle_writes(self.restated_files, self.recovered, collected)

    @cached_property
    def restatement_summary(self) -> DataFrame:
        """Per restatement file: rows, dated rows, months, and whether the whole file succeeded."""
        r = self.restated
        rows, _ = r.ingest
        return restatement.run_summary(self.inbox, r.lines, rows, r.csv_headers, r.classified, self.feeds, self.config.as_of)

    @shared
    def aligned(self) -> DataFrame:
        return restatement.schema_align(self.batch)

    @cached_property
    def counted_rows(self) -> DataFrame:
        """Closed-month rows of all restatement files, whichever file wins a date."""
        return restatement.closed_rows(self.aligned, self.config.as_of)

    @cached_property
    def counted(self) -> DataFrame:
        return restatement.counted_batch(self.aligned, self.config.as_of)

    @cached_property
    def merged(self) -> DataFrame:
        return restatement.history_merge(self.t.closing_history, self.counted)
