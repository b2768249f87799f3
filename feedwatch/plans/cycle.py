"""Scheduled pipelines: consolidation of restatements, and full cycles that build on each other.

A cycle keeps what it learns in a state folder: ledger records, landed files, closing history and inventory
snapshots. The next cycle reads them together with the exported input tables. Each step's output is written
before the next step reads it, so a restarted cycle starts from what the previous attempt published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.config import DEFAULT, RunConfig, new_work_dir, path_exists
from feedwatch.operators import audit, coverage
from feedwatch.plans import inventory, sinks
from feedwatch.plans.context import FeedRun
from feedwatch.sources.ledger import as_records, read_ledger
from feedwatch.sources.tables import REPORT_LINES, Tables


def consolidate(run: FeedRun, history_dest: str, export_dest: str) -> DataFrame:
    """Apply the restatement batch to the published closing history, export open months, and return the
    per-file run summary (which files succeeded and may be archived). Only the first time is all history
    published; later runs rewrite the months that hold a restated date."""
    if not path_exists(run.spark, f"{history_dest}/_SUCCESS"):
        sinks.publish_history(run.t.closing_history, history_dest)
    sinks.history_write(run.spark, run.counted, history_dest)
    sinks.write_open_month_exports(run.batch, run.exports, run.restated.dialect, export_dest)
    return run.restatement_summary


def consolidate_history(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Merge the restatement inbox into closing history; returns the published history."""
    run = FeedRun(spark, base, config)
    work = new_work_dir(spark, "consolidate")
    consolidate(run, f"{work}/closing_history", f"{work}/exports")
    return sinks.read_history(spark, f"{work}/closing_history")


def with_state(tables: Tables, state: str) -> Tables:
    """The input tables together with what earlier cycles stored in ``state``."""
    spark, known = tables.spark, {}
    if path_exists(spark, f"{state}/ledger"):
        records, problem = read_ledger(spark, f"{state}/ledger")
        if problem:
            raise OSError(problem)  # going on without it would fetch every link again
        known["ledger_records"] = tables.ledger_records.unionByName(records)
    if path_exists(spark, f"{state}/landing"):
        # Landed files belong to every later listing.
        latest = tables.landed_files.agg(F.max("listed_at")).first()[0]
        stored = sinks.read_landing(spark, f"{state}/landing")
        known["landed_files"] = tables.landed_files.unionByName(sinks.landed_listing(spark, f"{state}/landing", latest))
        known["report_lines"] = tables.report_lines.unionByName(stored.select(*[f.name for f in REPORT_LINES.fields]))
    if path_exists(spark, f"{state}/closing_history/_SUCCESS"):
        known["closing_history"] = sinks.read_history(spark, f"{state}/closing_history")
    return tables.replaced(**known)


def run_cycle(spark: SparkSession, base: str, state: str, config: RunConfig = DEFAULT) -> FeedRun:
    """Collect, recover (against the pre-run inventory), refresh, consolidate if overdue, audit.

    Everything is written to ``state``, where the next cycle finds it. Returns the run over the refreshed tables.
    """
    run = FeedRun(spark, base, config, with_state(Tables(spark, base), state))
    run_id = int(run.t.ledger_records.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]) + 1
    writes = run.stored(run.writes, "ledger-writes")

    bodies = run.fetched.select("url", "body_path")
    landed = run.stored(run.collected.filter(F.col("status") == "downloaded").select("feed", "url", "ref_date", "file_name").join(bodies, "url"), "collected")
    recovered = run.stored(run.recovered.filter("stored").select("feed", "url", "ref_date", "file_name").join(bodies, "url"), "recovered")
    # A recovered file replaces a collected one of the same name.
    for stored in (landed, recovered):
        sinks.landing_write(stored, run.lines, f"{state}/landing", config.as_of_ts)
    sinks.append_ledger(as_records(writes, run_id, config.as_of_ts), f"{state}/ledger")

    refreshed = _refreshed(spark, base, state, config)
    if audit.any_overdue(refreshed.sla, refreshed.staleness).first()["overdue"]:
        consolidate(refreshed, f"{state}/closing_history", f"{state}/exports")
        refreshed = _refreshed(spark, base, state, config)
    sinks.export_inventory_json(coverage.inventory_export(refreshed.coverage), f"{state}/inventory_json", config.as_of_ts)
    sinks.write_audit_tables(refreshed, f"{state}/audit")
    return refreshed


def _refreshed(spark: SparkSession, base: str, state: str, config: RunConfig) -> FeedRun:
    """A run over the input tables and the state, whose inventory reads only new and changed files."""
    run = FeedRun(spark, base, config, with_state(Tables(spark, base), state))
    snapshot = inventory.refresh_snapshot(run, f"{state}/inventory")
    run.use_file_sources(snapshot.filter(F.col("data_date").isNotNull()).select("feed", F.col("path").alias("source"), "source_type", "data_date"))
    return run


def full_cycle_run(spark: SparkSession, base: str, config: RunConfig = DEFAULT, state: str | None = None) -> DataFrame:
    """One scheduled cycle on the state of earlier ones, or on a new state; returns the audit's detail table."""
    state = state or new_work_dir(spark, "cycle")
    final = run_cycle(spark, base, state, config)
    return spark.read.parquet(f"{state}/audit/detail").join(final.report.select("feed", "status"), "feed")
