"""Report files as raw lines: dialect sniffing, header search, CSV and workbook rows.

Input is a ``report_lines`` table (path, sheet, line_no, line bytes), one row per
physical line of a landed file ('' as sheet for CSV, the sheet name for
workbooks). Nothing here collects a file into one task, because a single file
may hold a large share of all lines:

* per-file facts (encoding, first line, line count) are partial aggregates;
* the only ordered steps look at the first six lines of each file; they are
  ``row_number() <= n`` windows, which Spark plans as a per-partition group limit
  before the shuffle, so a huge file ships only its head (Spark does so up to 1,000 lines);
* every consumer of all lines joins them once with a per-file table (one row per
  file), which is broadcast while it is short. When it is not, both are shuffled,
  with skew splitting, and the lines stream past the files (``per_file``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.functions import csvtext
from feedwatch.functions.dates import with_business_date
from feedwatch.functions.text import strip_ws

HEADER_SEARCH_LINES = 6
LOAD_SNIFF_CHARS = 4096
#: Files whose facts are sent to every task at most.
SENT_FILES = 500_000

#: Writes a named table of files and reads it back, marked by ``per_file``.
Store = Callable[[DataFrame, str], DataFrame]


def unstored(files: DataFrame, name: str) -> DataFrame:
    return files


def csv_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("sheet") == "")


def file_head(lines: DataFrame, n: int, keys: tuple[str, ...] = ("path", "sheet")) -> DataFrame:
    """The first ``n`` lines of each file (or sheet) with their position from 0."""
    w = Window.partitionBy(*keys).orderBy("line_no")
    # Filter on the row number itself so the planner limits each group before the shuffle.
    head = lines.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return head.withColumn("pos", F.col("_rn") - 1).drop("_rn")


def per_file(files: DataFrame) -> DataFrame:
    """A stored table of files, marked for its joins with lines: a short one is sent to every task. For a longer one
    both sides are shuffled, and a task holds its part of the files in memory instead of sorting its part of the lines."""
    return F.broadcast(files) if files.count() <= SENT_FILES else files.hint("shuffle_hash")


def first_semicolon_line() -> Column:
    return F.min(F.when(F.contains("line", F.lit(b";")), F.col("line_no"))).alias("semi_line")


def _before_semicolon(lines: DataFrame, files: DataFrame, texts: dict[str, Column]) -> DataFrame:
    near = lines.join(files.select("path", "semi_line"), "path").filter(F.col("line_no") <= F.col("semi_line"))

    def before(text: Column) -> Column:
        lines_before = F.sum(F.when(F.col("line_no") < F.col("semi_line"), F.char_length(text) + 1))
        return F.coalesce(lines_before, F.lit(0)) + F.min(F.when(F.col("line_no") == F.col("semi_line"), F.instr(text, ";") - 1))

    return near.groupBy("path").agg(*[before(text).alias(name) for name, text in texts.items()])


def semicolon_offsets(csv: DataFrame, files: DataFrame, store: Store = unstored, **texts: Column) -> DataFrame:
    """Per path, the characters before the first ';' of the file, line feeds included, for each way to decode a line.

    ``files`` holds the ``semi_line`` of each path. It is mostly among a file's first lines, and only these are
    shuffled; the other files' lines are added up where they are read."""
    head = file_head(csv, HEADER_SEARCH_LINES, ("path",))
    found = files.join(head.groupBy("path").agg(F.max("line_no").alias("last")), "path")
    far = store(found.filter(F.col("semi_line") > F.col("last")).select("path", "semi_line"), "late-semicolons")
    near = _before_semicolon(head, found.filter(F.col("semi_line") <= F.col("last")), texts)
    return near.unionByName(_before_semicolon(csv, far, texts))


def csv_dialect_profile(lines: DataFrame, store: Store = unstored) -> DataFrame:
    """Per CSV path: encoding, BOM, the load delimiter (';' within the first 4,096 chars, else ','),
    the scan delimiter (first of ';', ',', tab that splits the first line), and the first line
    split by the load delimiter (the header CSV ingestion uses)."""
    csv = csv_lines(lines)
    # Flags and numbers alone, so that lines are added up without being sorted.
    files = store(csv.groupBy("path").agg(
        F.bool_and(csvtext.is_utf8(F.col("line"))).alias("all_utf8"),
        F.bool_and(csvtext.is_cp1252(F.col("line"))).alias("all_cp1252"),
        F.min("line_no").alias("first_line_no"),
        first_semicolon_line(),
    ), "csv-files")
    encoding = F.when(F.col("all_utf8"), "utf-8").when(F.col("all_cp1252"), "cp1252").otherwise("latin-1")
    first = file_head(csv, HEADER_SEARCH_LINES, ("path",)).groupBy("path").agg(F.min_by("line", "line_no").alias("first_line"))
    # Both other encodings have a character for each byte.
    offsets = semicolon_offsets(csv, files, store, **{e: csvtext.decode(F.col("line"), F.lit(e)) for e in ("utf-8", "latin-1")})
    offset = F.when(F.col("encoding") == "utf-8", F.col("utf-8")).otherwise(F.col("latin-1"))
    enc = files.select("path", encoding.alias("encoding"), "first_line_no").join(first, "path", "left").join(offsets, "path", "left").select(
        "path", "encoding", csvtext.has_bom(F.col("first_line")).alias("has_bom"), "first_line_no",
        F.when(offset < LOAD_SNIFF_CHARS, ";").otherwise(",").alias("load_delimiter"),
        csvtext.decode(F.col("first_line"), F.col("encoding")).alias("first_text"),
    )
    scan = None
    for d in csvtext.DELIMITERS:
        hit = F.size(csvtext.split_fields(F.col("first_text"), F.lit(d))) > 1
        scan = F.when(hit, F.lit(d)) if scan is None else scan.when(hit, F.lit(d))
    return enc.select(
        "path",
        "encoding",
        "has_bom",
        "load_delimiter",
        scan.alias("scan_delimiter"),
        "first_line_no",
        csvtext.split_fields(F.col("first_text"), F.col("load_delimiter")).alias("header"),
    )


def decoded_lines(lines: DataFrame, dialect: DataFrame) -> DataFrame:
    """Lines with their text: CSV lines in their file's encoding, workbook rows as UTF-8.
    All input columns are kept."""
    joined = lines.join(dialect.select("path", F.col("encoding").alias("_enc")), "path", "left")
    encoding = F.when(F.col("sheet") == "", F.coalesce("_enc", F.lit("utf-8"))).otherwise(F.lit("utf-8"))
    return joined.withColumn("text", csvtext.decode(F.col("line"), encoding)).drop("_enc")


def _mentions(fields: Column, token: str) -> Column:
    return F.transform(fields, lambda f: F.instr(F.lower(strip_ws(f)), token) > 0)


def header_locate(lines: DataFrame, dialect: DataFrame, token: str = "data") -> DataFrame:
    """Header line per (path, sheet): the first of the first six lines with a field containing ``token``.

    A line is split by the first of ';', ',' and tab that occurs in it, quoted or not; a line with
    none of them is a single field."""
    text = decoded_lines(file_head(lines, HEADER_SEARCH_LINES), dialect)
    keys = ["path", "sheet", "line_no", "pos"]
    delimiter = F.lit(";")
    for d in reversed(csvtext.DELIMITERS):
        delimiter = F.when(F.instr("text", d) > 0, F.lit(d)).otherwise(delimiter)
    # Staged projections: the split and the search of each line are done once.
    split = text.select(*keys, delimiter.alias("delimiter"), "text").withColumn("fields", csvtext.split_fields(F.col("text"), F.col("delimiter")))
    flagged = split.withColumn("date_pos", (F.array_position(_mentions(F.col("fields"), token), True) - 1).cast("int"))
    hit = F.struct("delimiter", "date_pos", strip_ws(F.get("fields", F.col("date_pos"))).alias("date_column"))
    q = flagged.select(*keys, F.when(F.col("date_pos") >= 0, hit).alias("h"))
    found = q.groupBy("path", "sheet").agg(
        F.min_by(F.when(F.col("h").isNotNull(), F.struct("line_no", "pos", "h")), F.when(F.col("h").isNotNull(), F.col("line_no"))).alias("m")
    )
    return found.select(
        "path",
        "sheet",
        F.col("m.line_no").alias("header_line_no"),
        F.col("m.pos").alias("header_pos"),
        F.col("m.h.delimiter").alias("delimiter"),
        F.col("m.h.date_column").alias("date_column"),
        F.col("m.h.date_pos").alias("date_pos"),
    )


def data_rows(lines: DataFrame, dialect: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines after each header, split by the header's delimiter, with the raw date cell.

    The lines join each per-file table directly rather than a join of the two: a join's size
    estimate is the product of its inputs', so a pre-joined per-file table would look larger
    than all lines and the planner would broadcast the lines instead."""
    info = headers.filter(F.col("header_line_no").isNotNull()).select(
        "path", "sheet", "header_line_no", "delimiter", "date_pos"
    )
    body = (
        lines.join(info, ["path", "sheet"])
        .join(dialect.select("path", "encoding"), "path", "left")
        .filter(F.col("line_no") > F.col("header_line_no"))
    )
    encoding = F.when(F.col("sheet") == "", F.coalesce("encoding", F.lit("utf-8"))).otherwise(F.lit("utf-8"))
    text = body.select(
        "path", "sheet", "line_no", "delimiter", "date_pos", csvtext.decode(F.col("line"), encoding).alias("text")
    )
    # Only the date cell is unquoted; no per-field lambda runs over every line.
    raw = csvtext.unquote(F.get(csvtext.split_raw(F.col("text"), F.col("delimiter")), F.col("date_pos")))
    with_raw = text.select(
        "path", "sheet", "line_no", "text",
        raw.alias("raw_value"),
        csvtext.only_dashes(F.col("text"), F.col("delimiter")).alias("dash_only"),
    )
    return with_business_date(with_raw, "raw_value", "data_date")


def normalize_dates(rows: DataFrame) -> DataFrame:
    return rows.select("path", "sheet", "line_no", "raw_value", "data_date")


def is_blank(text: Column) -> Column:
    return strip_ws(F.coalesce(text, F.lit(""))) == ""


def is_divider(text: Column) -> Column:
    return text.rlike(r"(?U)^[\s-]*$") & (F.instr(text, "-") > 0)


def invalid_date_split(rows: DataFrame) -> DataFrame:
    raw = F.col("raw_value")
    reason = (
        F.when(F.col("data_date").isNotNull(), F.lit(None).cast("string"))
        .when(raw.isNull() | is_blank(raw), "missing")
        .when(is_divider(raw), "divider")
        .otherwise("unparsable")
    )
    return rows.select("path", "sheet", "line_no", "data_date", reason.alias("reason"))


def dated_row_counts(rows: DataFrame) -> DataFrame:
    """Rows of each file by business date (``path, data_date, n``); rows without a date count as 0.

    Filter on the count once it is stored, not on ``data_date``: the optimizer would push that filter below the
    projections and inline the whole date expression into it once per reference.
    """
    return rows.groupBy("path", "data_date").agg(F.count("data_date").alias("n"))


def file_dates(counts: DataFrame) -> DataFrame:
    """Distinct (path, data_date) over dated rows."""
    return counts.filter(F.col("n") > 0).select("path", "data_date")


def file_latest_date(lines: DataFrame, dates: DataFrame) -> DataFrame:
    agg = dates.groupBy("path").agg(F.max("data_date").alias("latest_date"), F.count("*").alias("date_count"))
    return (
        lines.select("path").distinct()
        .join(agg, "path", "left")
        .select("path", "latest_date", F.coalesce("date_count", F.lit(0)).cast("bigint").alias("date_count"))
    )


def half_up_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to one decimal, in exact integer arithmetic."""
    return (F.floor((part * 2000 + whole) / (whole * 2)) / 10.0).cast("double")


def file_date_profile(rows: DataFrame, headers: DataFrame) -> DataFrame:
    kept = rows.filter(~is_blank(F.col("text")) & ~F.col("dash_only"))
    agg = kept.groupBy("path", "sheet").agg(
        F.min("data_date").alias("min_date"),
        F.max("data_date").alias("max_date"),
        F.count("*").alias("row_count"),
        F.count("data_date").alias("valid_count"),
    )
    return (
        agg.filter(F.col("valid_count") > 0)
        .join(headers.select("path", "sheet", "date_column"), ["path", "sheet"])
        .select(
            "path", "sheet", "date_column", "min_date", "max_date", "row_count", "valid_count",
            half_up_pct(F.col("valid_count"), F.col("row_count")).alias("valid_pct"),
        )
    )


def csv_headers(dialect: DataFrame) -> DataFrame:
    """Per CSV path: the first line (lowest line_no) split by the load delimiter."""
    return dialect.select("path", F.col("first_line_no").alias("header_line_no"), "header")


def csv_ingest(lines: DataFrame, dialect: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CSV rows under their first-line header: (rows, rejects).

    Lines with more fields than the header are rejected; shorter ones are padded
    with nulls; empty fields are null; blank lines are skipped. One join of the
    lines with the per-file dialect, which already holds the split header.
    """
    d = dialect.select("path", "encoding", "load_delimiter", "first_line_no", "header")
    body = (
        csv_lines(lines).join(d, "path")
        .filter(F.col("line_no") > F.col("first_line_no"))
        .select("path", "line_no", "load_delimiter", "header", csvtext.decode(F.col("line"), F.col("encoding")).alias("text"))
        .filter(~is_blank(F.col("text")))
    )
    split = body.select(
        "path", "line_no", "header", F.size("header").alias("n"),
        csvtext.split_fields(F.col("text"), F.col("load_delimiter")).alias("fields"),
    )
    padded = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.nullif(F.get(F.col("fields"), i), F.lit(""))
    )
    rows = split.filter(F.size("fields") <= F.col("n")).select("path", "line_no", padded.alias("cells"), "header")
    rejects = split.filter(F.size("fields") > F.col("n")).select(
        "path", "line_no", F.lit("too_many_fields").alias("reason")
    )
    return rows, rejects


def workbook_ingest(lines: DataFrame) -> DataFrame:
    wb = lines.filter(F.col("sheet") != "")
    first = wb.groupBy("path").agg(F.min(F.struct("line_no", "sheet")).alias("f")).select(
        "path", F.col("f.sheet").alias("first_sheet_name")
    )
    text = csvtext.decode(F.col("line"), F.lit("utf-8"))
    return wb.join(first, "path").select(
        "path", "sheet", "line_no",
        F.split(text, "\t", -1).alias("cells"),
        (F.col("sheet") == F.col("first_sheet_name")).alias("first_sheet"),
    )


def file_format_census(lines: DataFrame, dialect: DataFrame, headers: DataFrame) -> DataFrame:
    csv = csv_lines(lines)
    counts = csv.groupBy("path").agg(F.count("*").alias("lines"))
    h = headers.filter(F.col("sheet") == "").select("path", "header_pos")
    per_file = dialect.join(counts, "path").join(h, "path", "left").select(
        "encoding", "has_bom", "load_delimiter",
        F.coalesce(F.col("header_pos"), F.lit(-1)).cast("int").alias("header_offset"),
        "lines",
    )
    return per_file.groupBy("encoding", "has_bom", "load_delimiter", "header_offset").agg(
        F.count("*").alias("files"), F.sum("lines").cast("bigint").alias("lines")
    )
