"""Expressions over download links: path parts, report prefix, extension and signature expiry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwatch.functions.text import slug

# Default object-store link pattern; case is ignored when matching. It leaves
# out region-less and path-style hosts on purpose.
OBJECT_LINK_PATTERN = (
    r"https://[A-Za-z0-9.-]+\.s3[.-]*(dualstack\.)?[A-Za-z0-9.-]+\.objstore\.example/[^\s\"'<>]+"
)

# Extensions that name a report type; anything else is saved as .csv.
KNOWN_EXTENSIONS = ["csv", "txt", "zip", "xls", "xlsx", "json"]


def url_path(url: Column) -> Column:
    """The path of a URL: after scheme and host, before '?' or '#'."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


def last_segment(url: Column) -> Column:
    return F.substring_index(url_path(url), "/", -1)


def link_stem(url: Column) -> Column:
    """Percent-decoded base name ('+' kept) without its extension and trailing random token."""
    base = last_segment(url)
    decoded = F.coalesce(F.try_url_decode(F.replace(base, F.lit("+"), F.lit("%2B"))), base)
    stem = F.regexp_replace(decoded, r"\.[^.]*$", "")
    return F.when(
        stem.rlike(r"-A-[A-Za-z0-9]{8,}$"), F.regexp_replace(stem, r"-A-[A-Za-z0-9]{8,}$", "")
    ).otherwise(F.regexp_replace(stem, r"[-_][A-Za-z0-9]{8,}$", ""))


def link_prefix(url: Column) -> Column:
    return slug(link_stem(url))


def link_ext(url: Column) -> Column:
    seg = last_segment(url)
    ext = F.lower(F.when(F.instr(seg, ".") > 0, F.substring_index(seg, ".", -1)))
    return F.when(ext.isin(KNOWN_EXTENSIONS), F.concat(F.lit("."), ext)).otherwise(F.lit(".csv"))


def query_param(url: Column, key: str) -> Column:
    v = F.regexp_extract(url, r"[?&]" + key + r"=([^&#]*)", 1)
    return F.when(v != "", v)


def link_expires_at(url: Column) -> Column:
    """Signing time (X-Amz-Date, UTC) plus lifetime (X-Amz-Expires seconds); null when unreadable."""
    signed = F.regexp_extract(F.coalesce(query_param(url, "X-Amz-Date"), F.lit("")), r"^(\d{8})T(\d{6})Z$", 0)
    signed_at = F.try_to_timestamp(
        F.concat(F.substring(signed, 1, 15), F.lit("+0000")), F.lit("yyyyMMdd'T'HHmmssZ")
    )
    life = F.regexp_extract(F.coalesce(query_param(url, "X-Amz-Expires"), F.lit("")), r"^\d{1,12}$", 0)
    return F.when((signed != "") & (life != ""), F.timestamp_add("SECOND", life.cast("bigint"), signed_at))


def link_expired(url: Column, now_utc: Column) -> Column:
    return F.coalesce(now_utc > link_expires_at(url), F.lit(False))
