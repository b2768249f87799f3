"""Date cleaning expressions for report cells and file names.

Report exports mix ISO timestamps, day-first dates with '/' or '-', and
Portuguese month names ('2 jun., 2026'). The rules below are tried in order and
the first that applies decides; month-first is never tried. Impossible dates
(31/02) and years without four digits come out null instead of as garbage text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.text import strip_ws

# Portuguese month abbreviations, January to December.
PT_MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

_PT_DATE = r"(\d{1,2}) (" + "|".join(PT_MONTHS) + r")\.?, ?(\d{4})"


def ymd(y: Column, m: Column, d: Column) -> Column:
    """Strict date from string parts: null unless y has 4 digits, m and d 1-2 digits and the day exists."""
    ok = y.rlike(r"^\d{4}$") & m.rlike(r"^\d{1,2}$") & d.rlike(r"^\d{1,2}$")
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def _month_number(abbr: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in PT_MONTHS]), abbr).cast("string")


def _date_rules(v: Column, t: Column) -> Column:
    """The ordered date rules over the trimmed value ``v`` and its first token ``t``."""
    low = F.lower(v)
    first = F.substring_index(t, "-", 1)
    iso = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    first10 = F.substring(t, 1, 10)
    dash3 = r"^([^-]*)-([^-]*)-([^-]*)"
    slash3 = r"^([^/]*)/([^/]*)/([^/]*)$"
    return (
        F.when(v.isNull() | (F.char_length(v) < 8), F.lit(None).cast("date"))
        .when(
            low.rlike(_PT_DATE),
            ymd(F.regexp_extract(low, _PT_DATE, 3), _month_number(F.regexp_extract(low, _PT_DATE, 2)), F.regexp_extract(low, _PT_DATE, 1)),
        )
        .when(
            t.rlike(dash3),
            F.when(
                F.char_length(first) == 4,
                ymd(F.regexp_extract(first10, iso, 1), F.regexp_extract(first10, iso, 2), F.regexp_extract(first10, iso, 3)),
            ).otherwise(
                ymd(F.substring(F.regexp_extract(t, dash3, 3), 1, 4), F.regexp_extract(t, dash3, 2), F.regexp_extract(t, dash3, 1))
            ),
        )
        .when(
            t.rlike(slash3),
            F.when(
                F.char_length(F.regexp_extract(t, slash3, 1)) == 4,
                ymd(F.regexp_extract(t, slash3, 1), F.regexp_extract(t, slash3, 2), F.regexp_extract(t, slash3, 3)),
            ).otherwise(ymd(F.regexp_extract(t, slash3, 3), F.regexp_extract(t, slash3, 2), F.regexp_extract(t, slash3, 1))),
        )
    )


def _first_token(v: Column) -> Column:
    """The text before the first space when it holds '-' or '/', else the whole value."""
    head = F.substring_index(v, " ", 1)
    return F.when(head.rlike("[-/]"), head).otherwise(v)


def business_date(raw: Column) -> Column:
    """Parse one raw cell into a business date, or null.

    Parts are taken with anchored regular expressions rather than split-and-index,
    so malformed cells never index past the end of an array.
    """
    v = strip_ws(raw)
    return _date_rules(v, _first_token(v))


def with_business_date(df: DataFrame, raw: str, out: str) -> DataFrame:
    """``df`` plus column ``out`` parsed from column ``raw``, in staged projections so the
    trimmed value and its first token are computed once per row (bulk use)."""
    v, t = f"_{out}_v", f"_{out}_t"
    staged = df.withColumn(v, strip_ws(F.col(raw))).withColumn(t, _first_token(F.col(v)))
    return staged.withColumn(out, _date_rules(F.col(v), F.col(t))).drop(v, t)


def name_date(file_name: Column) -> Column:
    """First DD-MM-YYYY in a file name, null when absent or not a real date."""
    m = F.regexp_extract(file_name, r"(\d{2})-(\d{2})-(\d{4})", 0)
    return F.when(m != "", F.try_to_date(m, "dd-MM-yyyy"))


def br_date(text: Column) -> Column:
    """A dd/MM/yyyy string as a date when it is a real date, else null."""
    pat = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    return F.when(
        text.rlike(pat),
        ymd(F.regexp_extract(text, pat, 3), F.regexp_extract(text, pat, 2), F.regexp_extract(text, pat, 1)),
    )


def local_ts(text: Column) -> Column:
    """An ISO-like local time ('T' or space, optional fraction) as timestamp_ntz, else null."""
    t = F.regexp_extract(text, r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$", 0)
    return F.when(t != "", F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))
