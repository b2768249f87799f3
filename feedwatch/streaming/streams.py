"""Incremental versions of the batch jobs with Structured Streaming.

Input tables are read as file streams with a declared schema and processed with
``foreachBatch`` under ``trigger(availableNow=True)``; a scheduler runs them
again as files land. Each micro-batch first appends its rows to a state table
in a partition named by the batch id, overwriting that partition, so a batch
replayed after a failure changes nothing. Derived outputs are recomputed for
the keys a batch touched and are written the same way. No watermark drops late
rows: report days and history dates are restated whenever their rows arrive.

Processed inputs are recorded in an archive manifest; moving source files
(``cleanSource=archive``) is left to deployments that own their landing folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.config import DEFAULT, RunConfig, is_file, new_work_dir, path_exists
from feedwatch.operators import audit, links, restatement
from feedwatch.plans import sinks
from feedwatch.plans.context import FeedRun
from feedwatch.sources.ledger import as_records, ledger_harmonize
from feedwatch.sources.tables import CLOSING_COLUMNS, CLOSING_HISTORY, SCHEMAS, Tables

BATCH = "_batch_id"


#: Input files of a micro-batch at most.
FILES = 200


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A file stream over one input table (a folder of Parquet files, or a single file)."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", FILES)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def append_batch(df: DataFrame, batch_id: int, dest: str) -> None:
    """Idempotent append: the rows of one micro-batch replace that batch's partition."""
    out = df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy(BATCH).parquet(dest)


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def read_state(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """Accumulated rows of a state table (empty before the first batch)."""
    if not path_exists(spark, dest):
        return spark.createDataFrame([], schema)
    return spark.read.schema(with_batch(schema)).parquet(dest).select(*schema.names)


def _month(c: str) -> Column:
    return F.trunc(F.to_date(c), "month")


def run_available_now(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _state_tables(spark: SparkSession, base: str, work: str, streamed: list[str]) -> Tables:
    t = Tables(spark, base)
    return t.replaced(**{n: read_state(spark, f"{work}/state/{n}", SCHEMAS[n]) for n in streamed})


def _consume(spark: SparkSession, base: str, work: str, name: str, after: Callable[[int], None] | None = None) -> None:
    dest = f"{work}/state/{name}"

    def on_batch(df: DataFrame, batch_id: int) -> None:
        append_batch(df, batch_id, dest)
        append_batch(df.select(F.input_file_name().alias("source")).distinct(), batch_id, f"{work}/archive/{name}")
        if after is not None:
            after(batch_id)

    run_available_now(table_stream(spark, base, name), on_batch, f"{work}/checkpoints/{name}")


# ---- stream_new_links ------------------------------------------------------------------------

def stream_new_links(spark: SparkSession, base: str, config: RunConfig = DEFAULT, work: str | None = None) -> DataFrame:
    """Emit each routed link the ledger has not seen exactly once, as mail arrives in any order.

    Each micro-batch appends its messages to state, finds the new (feed, url) pairs
    among all routed mail so far that were not emitted before, records them as
    ledger writes and in the emitted table. The result gives each emitted link
    with its earliest routed message, so a late, earlier message still wins.
    """
    work = work or new_work_dir(spark, "stream-new-links")
    emitted = f"{work}/emitted"

    def after(batch_id: int) -> None:
        run = FeedRun(spark, base, config, _state_tables(spark, base, work, ["mail_messages"]))
        fresh = links.new_links(run.routed, run.t.ledger_records)
        if path_exists(spark, emitted):
            fresh = fresh.join(spark.read.parquet(emitted).select("feed", "url"), ["feed", "url"], "left_anti")
        first = fresh.join(run.routed, ["feed", "message_id", "url"]).groupBy("feed", "url").agg(
            F.min(F.struct("received_at", "message_id")).alias("m")
        ).select("feed", "url", F.col("m.message_id").alias("message_id"), F.col("m.received_at").alias("received_at"))
        append_batch(first, batch_id, emitted)
        # A batch that is run again finds its links emitted already; so the ledger follows that table.
        schema = T.StructType([*first.schema.fields, T.StructField(BATCH, T.LongType())])
        done = spark.read.schema(schema).parquet(emitted).filter(F.col(BATCH) == batch_id)
        writes = done.select("url", F.lit("new").alias("status"), F.lit(None).cast("string").alias("file_name"),
                             F.lit(None).cast("date").alias("link_date"), F.lit(batch_id).alias("seq")).distinct()
        append_batch(as_records(writes, 0, config.as_of_ts), batch_id, f"{work}/ledger_writes")

    _consume(spark, base, work, "mail_messages", after)
    run = FeedRun(spark, base, config, _state_tables(spark, base, work, ["mail_messages"]))
    keys = spark.read.parquet(emitted).select("feed", "url").distinct()
    return keys.join(run.routed, ["feed", "url"]).groupBy("feed", "url").agg(
        F.min(F.struct("received_at", "message_id")).alias("m")
    ).select("feed", "url", F.col("m.message_id").alias("message_id"), F.col("m.received_at").alias("received_at"))


# ---- stream_coverage / stream_feed_freshness -------------------------------------------------

def _coverage_run(spark: SparkSession, base: str, config: RunConfig, work: str) -> FeedRun:
    """Consume listings and lines as streams; after each batch refresh the per-file dates of the
    paths it touched. Returns a run over the accumulated state."""
    dates_dest = f"{work}/file_dates"

    def touched_refresh(name: str):
        def after(batch_id: int) -> None:
            if name != "report_lines":
                return
            # A file's dates depend on its own lines only, so the refresh reads the
            # accumulated lines of the files this batch touched, not all lines so far.
            touched = spark.read.parquet(f"{work}/state/report_lines").filter(F.col(BATCH) == batch_id).select("path").distinct()
            lines = read_state(spark, f"{work}/state/report_lines", SCHEMAS["report_lines"]).join(touched, "path", "left_semi")
            run = FeedRun(spark, base, config, Tables(spark, base).replaced(report_lines=lines), materialize=False)
            append_batch(run.file_dates.join(touched, "path", "right").select("path", "data_date"), batch_id, dates_dest)
        return after

    for name in ("landed_files", "report_lines"):
        _consume(spark, base, work, name, touched_refresh(name))
    state = _state_tables(spark, base, work, ["landed_files", "report_lines"])
    run = FeedRun(spark, base, config, state)
    # The latest refresh of each path wins; paths refreshed with no date give none.
    if path_exists(spark, dates_dest):
        d = spark.read.parquet(dates_dest)
        last = d.groupBy("path").agg(F.max(BATCH).alias(BATCH))
        run.__dict__["file_dates"] = d.join(last, ["path", BATCH]).filter(F.col("data_date").isNotNull()).select("path", "data_date").distinct()
    return run


def stream_coverage(spark: SparkSession, base: str, config: RunConfig = DEFAULT, work: str | None = None) -> DataFrame:
    """The coverage inventory of all listings and lines so far. Call again with the same ``work`` to go on."""
    return _coverage_run(spark, base, config, work or new_work_dir(spark, "stream-coverage")).inventory


def stream_feed_freshness(spark: SparkSession, base: str, config: RunConfig = DEFAULT, work: str | None = None) -> DataFrame:
    """Each feed's last covered date and status. Call again with the same ``work`` to go on."""
    run = _coverage_run(spark, base, config, work or new_work_dir(spark, "stream-freshness"))
    return run.report.select("feed", "last_date", "status")


# ---- stream_daily_arrivals -------------------------------------------------------------------

def stream_daily_arrivals(spark: SparkSession, base: str, config: RunConfig = DEFAULT, work: str | None = None) -> DataFrame:
    """Daily-feed arrivals per calendar day from ledger writes, late writes counted in their day."""
    work = work or new_work_dir(spark, "stream-arrivals")
    arrivals = f"{work}/arrivals"
    feeds = Tables(spark, base).feed_catalog

    def on_batch(df: DataFrame, batch_id: int) -> None:
        h = ledger_harmonize(df, config.manual_prefix).filter(F.col("event_at").isNotNull())
        rows = audit.daily_arrival_filter(h, feeds).select(F.to_date("event_at").alias("day"), "url").distinct()
        append_batch(rows, batch_id, arrivals)

    run_available_now(table_stream(spark, base, "ledger_records"), on_batch, f"{work}/checkpoints/ledger")
    if not path_exists(spark, arrivals):
        return spark.createDataFrame([], "day date, arrivals bigint, quota_met boolean")
    per_day = spark.read.parquet(arrivals).groupBy("day").agg(F.countDistinct("url").alias("arrivals"))
    return per_day.select("day", "arrivals", (F.col("arrivals") >= config.daily_quota).alias("quota_met"))


# ---- stream_consolidate ----------------------------------------------------------------------

#: Months that each restatement file held after one of its micro-batches.
HELD = T.StructType([T.StructField("path", T.StringType()), T.StructField("feed", T.StringType()), T.StructField("month", T.DateType())])


def stream_consolidate(spark: SparkSession, base: str, config: RunConfig = DEFAULT, work: str | None = None) -> DataFrame:
    """Consolidate restatement files as their listing rows and lines arrive.

    The history from before stays untouched in ``work``. Each micro-batch looks up the months that the files it
    touched hold or held before, and writes these anew from that history and all files that hold them. So a file that
    arrives in parts, and changes its feed or dates on the way, leaves nothing behind; arrival order doesn't matter;
    and a micro-batch that is run again after a stop gives the same months. Call again with the same ``work`` to go on.
    """
    work = work or new_work_dir(spark, "stream-consolidate")
    before, published, held = f"{work}/history_before", f"{work}/closing_history", f"{work}/held"
    if not path_exists(spark, f"{before}/_SUCCESS"):
        sinks.publish_history(Tables(spark, base).closing_history, before)

    def batch_of(paths: DataFrame) -> FeedRun:
        state = _state_tables(spark, base, work, ["landed_files", "report_lines"])
        return FeedRun(spark, base, config, state).over_files(paths)

    def read_held() -> DataFrame:
        return read_state(spark, held, HELD)

    def after_batch(name: str):
        def after(batch_id: int) -> None:
            arrived = spark.read.schema(with_batch(SCHEMAS[name])).parquet(f"{work}/state/{name}")
            now = arrived.filter(F.col(BATCH) == batch_id)
            touched = now.select("path").distinct()
            if name == "landed_files":
                # A newer listing decides anew which files are in the inbox.
                last = arrived.filter(F.col(BATCH) < batch_id).agg(F.max("listed_at")).first()[0]
                if last is None or now.agg(F.max("listed_at")).first()[0] > last:
                    touched = touched.unionByName(read_held().select("path")).distinct()
            dated = batch_of(touched).counted_rows.select("path", "feed", _month("data_date").alias("month")).distinct()
            append_batch(dated, batch_id, f"{held}/stream={name}")
            months = read_held().join(touched, "path", "left_semi").select("feed", "month").distinct()
            paths = read_held().join(months, ["feed", "month"], "left_semi").select("path").distinct()
            counted = batch_of(paths).counted
            counted = counted.withColumn("month", _month("data_date")).join(months, ["feed", "month"], "left_semi")
            old = sinks.read_history_months(spark, before).join(months, ["feed", "month"], "left_semi")
            publish_months(restatement.history_merge(old, counted), months, published)
        return after

    for name in ("landed_files", "report_lines"):
        _consume(spark, base, work, name, after_batch(name))
    old = sinks.read_history_months(spark, before)
    if not path_exists(spark, published):
        return old.select(*CLOSING_COLUMNS).distinct()
    new = spark.read.schema(PUBLISHED).parquet(published)
    kept = old.join(new.select("feed", "month").distinct(), ["feed", "month"], "left_anti")
    return kept.select(*CLOSING_COLUMNS).unionByName(new.filter("present").select(*CLOSING_COLUMNS)).distinct()


PUBLISHED = T.StructType([*CLOSING_HISTORY.fields, T.StructField("present", T.BooleanType()), T.StructField("month", T.DateType())])


def publish_months(rows: DataFrame, months: DataFrame, dest: str) -> None:
    """Replace whole (feed, month) partitions. Each has one more row that says so, also where none are left."""
    empty = months.select("feed", "month", *[F.lit(None).cast(f.dataType).alias(f.name) for f in CLOSING_HISTORY.fields if f.name != "feed"], F.lit(False).alias("present"))
    full = rows.withColumn("month", _month("closing_at")).withColumn("present", F.lit(True))
    out = full.unionByName(empty).transform(sinks.rebalanced("feed", "month")).write.mode("overwrite")
    out.option("partitionOverwriteMode", "dynamic").partitionBy("feed", "month").parquet(dest)
