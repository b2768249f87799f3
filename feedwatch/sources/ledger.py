"""The link ledger: record writes of every run, harmonised, and the current record per URL.

The ledger is append-only. A later write for a URL replaces the whole record,
so the current ledger is the write with the greatest (run_id, seq) per URL;
identical replayed writes collapse to one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.functions.dates import local_ts
from feedwatch.sources.tables import LEDGER_RECORDS

EPOCH_FALLBACK = datetime(2000, 1, 1)

HARMONIZED_COLUMNS = [
    "url", "run_id", "seq", "status", "event_at", "recency_at", "link_date",
    "file_name", "subject", "file_size", "search_text", "is_manual", "has_fields",
]


def _blank_to_null(c: str):
    return F.nullif(F.col(c), F.lit(""))


def ledger_harmonize(records: DataFrame, manual_prefix: str = "manual://drive/") -> DataFrame:
    """One shape per write: synonyms merged, times parsed, search text built. Replays are one row."""
    w = records.dropDuplicates(["url", "run_id", "seq"])
    file_name = F.coalesce(_blank_to_null("file_name"), _blank_to_null("file"))
    subject = F.coalesce(_blank_to_null("assunto"), _blank_to_null("subject"))
    at, upd, seen = _blank_to_null("at"), _blank_to_null("updated_at"), _blank_to_null("last_seen_at")
    payload = ["status", "at", "updated_at", "last_seen_at", "link_date", "file", "file_name", "subject", "assunto"]
    has_fields = F.greatest(*[_blank_to_null(c).isNotNull() for c in payload], F.col("file_size").isNotNull())
    return w.select(
        "url", "run_id", "seq",
        _blank_to_null("status").alias("status"),
        local_ts(at).alias("event_at"),
        F.coalesce(local_ts(upd), local_ts(at), local_ts(seen), F.lit(EPOCH_FALLBACK).cast("timestamp_ntz")).alias("recency_at"),
        F.try_to_date(_blank_to_null("link_date"), "yyyy-MM-dd").alias("link_date"),
        file_name.alias("file_name"),
        subject.alias("subject"),
        "file_size",
        F.lower(F.concat(F.col("url"), F.coalesce(file_name, F.lit("")), F.coalesce(subject, F.lit("")))).alias("search_text"),
        F.col("url").startswith(manual_prefix).alias("is_manual"),
        has_fields.alias("has_fields"),
        # Day of the write by its first non-empty time, read from the first 19 characters.
        F.coalesce(at, upd, seen).alias("first_time_text"),
    )


def write_day(harmonized: DataFrame):
    """Calendar day of a write: the first non-empty of at, updated_at, last_seen_at (first 19 chars)."""
    t = F.substring(F.col("first_time_text"), 1, 19)
    return F.to_date(local_ts(t))


def ledger_import(records: DataFrame, manual_prefix: str = "manual://drive/") -> DataFrame:
    """The current ledger: one harmonised record per URL, the latest write winning whole."""
    h = ledger_harmonize(records, manual_prefix)
    cols = [c for c in h.columns if c != "url"]
    # A partial aggregate rather than a window, so a URL written in every run is no hot task.
    latest = h.groupBy("url").agg(F.max_by(F.struct(*cols), F.struct("run_id", "seq")).alias("w"))
    return latest.select("url", *[F.col(f"w.{c}").alias(c) for c in cols])


#: Steps of a cycle that write to the ledger, in order, and the outcomes that each records. A known link keeps its
#: record, and a failed one is left out so that the next cycle fetches it again.
RECORDED = {
    "restated": ["downloaded"],
    "recover": ["recovered", "ignored_before_cutoff"],
    "collect": ["downloaded", "collision", "skipped"],
}


def cycle_writes(restated: DataFrame, recovered: DataFrame, collected: DataFrame) -> DataFrame:
    """What a cycle records: one write per url and step (``url, status, file_name, link_date, writer, seq``).

    If several feeds write a url in one step, the status named first in ``RECORDED`` wins, then the feed first
    in byte order.
    """
    steps = {
        "restated": restated.select("url", "status", "file_name", F.lit(None).cast("date").alias("link_date"), F.lit("").alias("feed")),
        "recover": recovered.select("url", "status", "file_name", F.col("ref_date").alias("link_date"), "feed"),
        "collect": collected.select("url", "status", F.when(F.col("status") != "skipped", F.col("file_name")).alias("file_name"),
                                    F.col("ref_date").alias("link_date"), "feed"),
    }
    out = None
    for seq, (writer, statuses) in enumerate(RECORDED.items()):
        place = F.array_position(F.array(*map(F.lit, statuses)), F.col("status"))
        rows = steps[writer].filter(F.col("status").isin(statuses)).groupBy("url").agg(
            F.min_by(F.struct("status", "file_name", "link_date"), F.struct(place, "feed")).alias("w")
        ).select("url", "w.*", F.lit(writer).alias("writer"), F.lit(seq).alias("seq"))
        out = rows if out is None else out.unionByName(rows)
    return out


def ledger_after_cycle(current: DataFrame, writes: DataFrame) -> DataFrame:
    """The ledger as the next run finds it: earlier records, each replaced whole by the cycle's last write for its url."""
    columns = ["status", "file_name", "link_date", "writer"]
    earlier = current.select("url", "status", "file_name", "link_date", F.lit("earlier").alias("writer"), F.lit(-1).alias("seq"))
    last = earlier.unionByName(writes).groupBy("url").agg(F.max_by(F.struct(*columns), F.col("seq")).alias("w"))
    return last.select("url", "w.*")


def as_records(writes: DataFrame, run_id: int, at: datetime) -> DataFrame:
    """A cycle's writes in the form of the ledger's records."""
    return writes.select("url", F.lit(run_id).cast("bigint").alias("run_id"), F.col("seq").cast("bigint").alias("seq"), "status",
                         F.lit(at.strftime("%Y-%m-%dT%H:%M:%S")).alias("at"), F.col("file_name").alias("file"), F.col("link_date").cast("string").alias("link_date"))


def read_ledger(spark: SparkSession, path: str) -> tuple[DataFrame, str | None]:
    """Load a ledger table; a missing or unreadable one reads as empty, with the reason returned."""
    try:
        df = spark.read.schema(LEDGER_RECORDS).parquet(path)
        df.limit(1).count()
        return df, None
    except Exception as exc:  # the reason is reported to the caller, the run goes on
        return spark.createDataFrame([], LEDGER_RECORDS), f"unreadable ledger at {path}: {type(exc).__name__}"
