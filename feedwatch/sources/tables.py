"""Declared schemas of the input tables and a loader that never infers them.

Each table is one Parquet dataset under a base folder (``<base>/<name>.parquet``).
Reading with a declared schema keeps a corrupt or drifting export from changing
column types silently, and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()
ARR = T.ArrayType(T.StringType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FEED_CATALOG = _schema(
    ("feed", S), ("display_name", S), ("subject", S), ("folder", S), ("landing_folder", S),
    ("prefix", S), ("frequency", S), ("rag", D), ("lag_days", I), ("sla_lag_days", I),
    ("use_mail_date", B), ("is_consolidated", B), ("is_backfill", B), ("date_column", S),
    ("date_mode", S), ("history_paths", ARR), ("keywords", ARR), ("exclude_keywords", ARR),
)
HOLIDAY_CALENDAR = _schema(("holiday", T.DateType()), ("kind", S))
MAIL_MESSAGES = _schema(
    ("message_id", L), ("account", S), ("folder", S), ("subject", S), ("received_at", TS),
    ("html_body", S), ("text_body", S),
)
LEDGER_RECORDS = _schema(
    ("url", S), ("run_id", L), ("seq", L), ("status", S), ("at", S), ("updated_at", S),
    ("last_seen_at", S), ("link_date", S), ("file", S), ("file_name", S), ("subject", S),
    ("assunto", S), ("file_size", L),
)
FETCH_LOG = _schema(
    ("url", S), ("attempt", I), ("attempted_at", TS), ("http_status", I), ("error", S),
    ("size", L), ("body_path", S),
)
LANDED_FILES = _schema(
    ("listed_at", TS), ("feed", S), ("path", S), ("file_name", S), ("mtime", TS),
    ("length", L), ("is_history", B),
)
REPORT_LINES = _schema(("path", S), ("sheet", S), ("line_no", L), ("line", T.BinaryType()))
CLOSING_HISTORY = _schema(
    ("feed", S), ("closing_at", TS), ("entry_id", S), ("item", S), ("professional_id", L),
    ("customer", S), ("amount", D), ("quantity", I), ("source_file", S),
)
APPOINTMENT_HISTORY = _schema(
    ("appointment_id", S), ("appointment_date", S), ("start_time", S), ("professional", S),
    ("service", S), ("status", S), ("customer", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "feed_catalog": FEED_CATALOG,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "mail_messages": MAIL_MESSAGES,
    "ledger_records": LEDGER_RECORDS,
    "fetch_log": FETCH_LOG,
    "landed_files": LANDED_FILES,
    "report_lines": REPORT_LINES,
    "history_lines": REPORT_LINES,
    "closing_history": CLOSING_HISTORY,
    "appointment_history": APPOINTMENT_HISTORY,
}

CLOSING_COLUMNS = [f.name for f in CLOSING_HISTORY.fields]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def replaced(self, **tables: DataFrame) -> "Tables":
        """A copy whose named tables are replaced, e.g. a ledger with this run's writes appended."""
        t = Tables(self.spark, self.base)
        t.__dict__.update({k: v for k, v in self.__dict__.items() if k in SCHEMAS})
        t.__dict__.update(tables)
        return t

    @cached_property
    def feed_catalog(self) -> DataFrame:
        # A fixed, small rule table: broadcast it wherever it is joined.
        return F.broadcast(self._read("feed_catalog"))

    @cached_property
    def holiday_calendar(self) -> DataFrame:
        return F.broadcast(self._read("holiday_calendar"))

    @cached_property
    def mail_messages(self) -> DataFrame:
        return self._read("mail_messages")

    @cached_property
    def ledger_records(self) -> DataFrame:
        return self._read("ledger_records")

    @cached_property
    def fetch_log(self) -> DataFrame:
        return self._read("fetch_log")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self._read("landed_files")

    @cached_property
    def report_lines(self) -> DataFrame:
        return self._read("report_lines")

    @cached_property
    def history_lines(self) -> DataFrame:
        return self._read("history_lines")

    @cached_property
    def closing_history(self) -> DataFrame:
        return self._read("closing_history")

    @cached_property
    def appointment_history(self) -> DataFrame:
        return self._read("appointment_history")
