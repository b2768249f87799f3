"""Writers: landed payloads, consolidated history, ledger writes, coverage snapshots, exports.

All writers take their destination as an argument. History is partitioned by
(feed, month) and rewritten with dynamic partition overwrite, so a restatement
rewrites only the months holding the dates it restates, and within them changes
only those dates. The ledger is append-only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwatch.config import DEFAULT, RunConfig, new_work_dir, work_root
from feedwatch.operators import audit
from feedwatch.plans.context import FeedRun
from feedwatch.sources.tables import CLOSING_COLUMNS, CLOSING_HISTORY, LEDGER_RECORDS


LANDING_KEYS = ["feed", "ref_date", "file_name"]
LANDING = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("sheet", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()), T.StructField("landed_at", T.TimestampNTZType()), T.StructField("feed", T.StringType()),
    T.StructField("ref_date", T.DateType()), T.StructField("file_name", T.StringType()),
])


def rebalanced(*keys: str):
    """Cluster rows by the output partition keys before a partitioned write.

    A rebalance, unlike ``repartition(keys)``, lets adaptive execution split a key
    that holds a large share of the rows over several writer tasks (one file each)
    and merge small keys, so a hot feed or month does not become one task."""

    def apply(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *[F.col(k) for k in keys])

    return apply


def landing_write(stored: DataFrame, lines: DataFrame, dest: str, landed_at: datetime) -> None:
    """Store each accepted payload (its lines) under feed, ref_date and its canonical file name. A payload
    replaces one stored before under that name."""
    payload = stored.select("feed", "ref_date", "file_name", "url", F.col("body_path").alias("path")).join(lines, "path")
    (
        payload.select("feed", "ref_date", "file_name", "url", "sheet", "line_no", "line", F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"))
        .transform(rebalanced(*LANDING_KEYS))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*LANDING_KEYS).parquet(dest)
    )


def read_landing(spark: SparkSession, dest: str) -> DataFrame:
    """Stored payload lines with the path that listings give their file."""
    t = spark.read.schema(LANDING).parquet(dest)
    return t.withColumn("path", F.concat(F.lit(dest.rstrip("/") + "/"), F.col("feed"), F.lit("/"), F.col("file_name")))


def landed_listing(spark: SparkSession, dest: str, listed_at: datetime) -> DataFrame:
    """A listing of what ``landing_write`` stored, in the shape of the folder listings."""
    return read_landing(spark, dest).groupBy("feed", "path", "file_name").agg(
        F.sum(F.length("line") + 1).alias("length"), F.max("landed_at").alias("mtime")
    ).select(F.lit(listed_at).cast("timestamp_ntz").alias("listed_at"), "feed", "path", "file_name", "mtime",
             F.col("length").cast("bigint").alias("length"), F.lit(False).alias("is_history"))


def _month(c):
    return F.trunc(F.to_date(c), "month")


def publish_history(history: DataFrame, dest: str) -> None:
    """Write a full history table partitioned by (feed, month of the business date)."""
    (
        history.select(*CLOSING_COLUMNS)
        .withColumn("month", _month("closing_at"))
        .transform(rebalanced("feed", "month"))
        .write.mode("overwrite").partitionBy("feed", "month").parquet(dest)
    )


def history_write(spark: SparkSession, counted: DataFrame, dest: str) -> DataFrame:
    """Replace the batch's (feed, date) rows with its deduplicated rows.

    Only the (feed, month) partitions holding a batch date are rewritten: their
    rows of other dates are carried over unchanged. The new contents are
    checkpointed before the write, so the job never reads the partitions it is
    overwriting.
    """
    rows = counted.select(*CLOSING_COLUMNS).dropDuplicates(CLOSING_COLUMNS)
    dates = rows.select("feed", F.to_date("closing_at").alias("_d")).distinct()
    months = dates.select("feed", _month("_d").alias("month")).distinct()
    current = _read_partitioned(spark, dest).join(months, ["feed", "month"], "left_semi")
    kept = current.withColumn("_d", F.to_date("closing_at")).join(dates, ["feed", "_d"], "left_anti").drop("_d")
    new = kept.select(*CLOSING_COLUMNS).unionByName(rows).withColumn("month", _month("closing_at"))
    work_root(spark)
    new = new.checkpoint(eager=True)
    out = new.transform(rebalanced("feed", "month")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy("feed", "month").parquet(dest)
    return read_history(spark, dest)


def read_history_months(spark: SparkSession, dest: str) -> DataFrame:
    """Published history with the ``month`` of each row's partition."""
    return _read_partitioned(spark, dest)


def _read_partitioned(spark: SparkSession, dest: str) -> DataFrame:
    schema = T.StructType(CLOSING_HISTORY.fields + [T.StructField("month", T.DateType())])
    return spark.read.schema(schema).parquet(dest)


def read_history(spark: SparkSession, dest: str) -> DataFrame:
    return _read_partitioned(spark, dest).select(*CLOSING_COLUMNS)


def append_ledger(writes: DataFrame, dest: str) -> None:
    """Append ledger record writes; earlier writes are never rewritten."""
    cols = [f.name for f in LEDGER_RECORDS.fields]
    out = writes
    for f in LEDGER_RECORDS.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    out.select(*cols).write.mode("append").parquet(dest)


def export_inventory_json(export: DataFrame, dest: str, updated_at: datetime) -> None:
    """The inventory as JSON lines, one object per feed, stamped with its update time."""
    (
        export.select(
            "feed",
            F.transform("dates", lambda d: d.cast("string")).alias("dates"),
            F.transform("history_dates", lambda d: d.cast("string")).alias("history_dates"),
            F.col("source_count").alias("sources"),
            F.lit(updated_at.isoformat()).alias("_updated_at"),
        )
        .coalesce(1)
        .write.mode("overwrite").json(dest)
    )


def write_open_month_exports(batch: DataFrame, exports: DataFrame, dialect: DataFrame, dest: str) -> None:
    """One UTF-8 CSV with header per (feed, month), under a folder named by the export file name.

    The newest contributing file gives the delimiter and the first columns. Columns that only other files have come
    after them, and every row's cells stand under their own names.
    """
    rows = batch.filter(F.col("data_date").isNotNull()).withColumn("month", F.trunc("data_date", "month")).drop("file_name")
    named = rows.join(exports.select("feed", "month", "file_name"), ["feed", "month"]).withColumn("names", _numbered("header"))
    files = named.groupBy("file_name", "path").agg(F.first("names").alias("names"), F.max("mtime").alias("mtime")).join(dialect.select("path", "load_delimiter"), "path")
    newest = F.reverse(F.sort_array(F.collect_list(F.struct("mtime", "path", "load_delimiter", "names"))))
    # One row for each export, with the columns of all its files.
    heads = files.groupBy("file_name").agg(newest.alias("files")).select(
        "file_name", F.get("files", F.lit(0))["load_delimiter"].alias("delimiter"),
        F.array_distinct(F.flatten(F.transform("files", lambda f: f["names"]))).alias("columns"))

    def line(cells):
        def quoted(c):
            text = F.coalesce(c, F.lit(""))
            special = (F.instr(text, F.col("delimiter")) > 0) | text.rlike('["\\r\\n]')
            return F.when(special, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

        return F.call_function("array_join", F.transform(cells, quoted), F.col("delimiter"))

    placed = F.transform("columns", lambda c: F.get("cells", (F.array_position("names", c) - 1).cast("int")))
    body = named.join(heads, "file_name").select("file_name", F.lit(1).alias("_o"), "path", "line_no", line(placed).alias("value"))
    head = heads.select("file_name", F.lit(0).alias("_o"), F.lit("").alias("path"), F.lit(-1).cast("bigint").alias("line_no"),
                        line(F.transform("columns", lambda c: c["name"])).alias("value"))
    (
        head.unionByName(body)
        # By range: both sides are hashed by file name already, and Spark would leave out a second hashing, though a
        # union doesn't bring them together. The header then lands in a file of its own.
        .repartitionByRange("file_name")
        .sortWithinPartitions("file_name", "_o", "path", "line_no")
        .select("file_name", "value")
        .write.mode("overwrite").partitionBy("file_name").text(dest)
    )


def _numbered(header: str) -> Column:
    """Header names with how often each stood further left, so that columns of one name stay apart."""
    names = F.transform(header, lambda h: F.trim(F.coalesce(h, F.lit(""))))
    return F.transform(names, lambda h, i: F.struct(h.alias("name"), F.size(F.filter(F.slice(names, F.lit(1), i), lambda x: x == h)).alias("nth")))


def write_audit_tables(run: FeedRun, dest: str) -> None:
    """KPI, detail and pending tables of the audit."""
    audit.report_kpis(run.t.ledger_records, run.sla, run.staleness).write.mode("overwrite").parquet(f"{dest}/kpis")
    audit.status_detail(run.feeds, run.report).write.mode("overwrite").parquet(f"{dest}/detail")
    audit.pending_report(run.sla, run.staleness, run.missing, run.summary, run.latest_link).write.mode("overwrite").parquet(
        f"{dest}/pending"
    )


# ---- jobs ---------------------------------------------------------------------------------

def landing_write_job(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Collect, then store every downloaded payload; returns what a new listing would show."""
    run = FeedRun(spark, base, config)
    dest = new_work_dir(spark, "landing") + "/landing"
    stored = run.collected.filter(F.col("status") == "downloaded").join(run.fetched.select("url", "body_path"), "url")
    landing_write(stored, run.lines, dest, config.as_of_ts)
    return landed_listing(spark, dest, config.as_of_ts)


def history_write_job(spark: SparkSession, base: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Publish the closing history, then apply the restatement batch to its dates only."""
    run = FeedRun(spark, base, config)
    dest = new_work_dir(spark, "history") + "/closing_history"
    publish_history(run.t.closing_history, dest)
    return history_write(spark, run.counted, dest)
