"""Decoding and quote-aware splitting of raw report lines, as column expressions.

Report files arrive as UTF-8 (some with a byte-order mark), Windows-1252 or
Latin-1, delimited by ';', ',' or tab. Lines are kept as undecoded bytes until
each file's encoding is known; these helpers then decode and split them without
leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITERS = [";", ",", "\t"]

# Bytes 0x80-0x9F of Windows-1252, which Latin-1 maps to C1 controls. Derived
# from Python's own codec; bytes that Windows-1252 leaves undefined are absent.

def _cp1252_tables() -> tuple[str, str, list[int]]:
    src, dst, undefined = [], [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            undefined.append(b)
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst), undefined


C1_FROM, C1_TO, CP1252_UNDEFINED = _cp1252_tables()

# Latin-1 decoding maps each byte to the character with the same code, so a line
# holds an undefined Windows-1252 byte exactly when its Latin-1 text holds one of these.
_UNDEFINED_CHARS = "[" + "".join(f"\\x{b:02X}" for b in CP1252_UNDEFINED) + "]"

BOM = "﻿"


def is_utf8(line: Column) -> Column:
    return F.is_valid_utf8(line.cast("string"))


def is_cp1252(line: Column) -> Column:
    return ~F.decode(line, "ISO-8859-1").rlike(_UNDEFINED_CHARS)


def has_bom(line: Column) -> Column:
    return F.hex(F.substring(line, 1, 3)) == "EFBBBF"


def decode(line: Column, encoding: Column) -> Column:
    """Decode bytes as 'utf-8', 'cp1252' or 'latin-1' and drop a leading byte-order mark."""
    body = F.when(has_bom(line), F.substring(line, 4, 1 << 30)).otherwise(line)
    latin = F.decode(body, "ISO-8859-1")
    return (
        F.when(encoding == "cp1252", F.translate(latin, C1_FROM, C1_TO))
        .when(encoding == "latin-1", latin)
        .otherwise(F.make_valid_utf8(body.cast("string")))
    )


def decode_utf8_lenient(line: Column) -> Column:
    """UTF-8 decoding that drops invalid bytes instead of failing."""
    return F.regexp_replace(F.make_valid_utf8(line.cast("string")), "�", "")


def _field_pattern(d: str) -> str:
    esc = "\\t" if d == "\t" else d
    # A field is quoted only if its closing quote ends it; else the quotes are part of its text.
    return esc + '("[^"]*+(?:""[^"]*+)*+"(?=' + esc + '|$)|[^' + esc + ']*+)'


def unquote(field: Column) -> Column:
    quoted = r'^"([^"]*+(?:""[^"]*+)*+)"$'
    inner = F.regexp_extract(field, quoted, 1)
    return F.when(field.rlike(quoted), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_raw(text: Column, delimiter: Column) -> Column:
    """Fields split on ';', ',' or tab (named by ``delimiter``), quoted fields still quoted."""
    out = None
    for d in DELIMITERS:
        # Every field follows a delimiter, the first one too; so empty fields keep their place.
        parts = F.regexp_extract_all(F.concat(F.lit(d), text), F.lit(_field_pattern(d)), 1)
        out = F.when(delimiter == d, parts) if out is None else out.when(delimiter == d, parts)
    return out


def split_fields(text: Column, delimiter: Column) -> Column:
    """Split on ';', ',' or tab (named by ``delimiter``); a double-quoted field may hold the delimiter."""
    return F.transform(split_raw(text, delimiter), unquote)


def only_dashes(text: Column, delimiter: Column) -> Column:
    """Every field of the line holds only '-' and white space."""
    return F.regexp_replace(F.regexp_replace(text, '"', ""), F.when(delimiter == "\t", "\\t").otherwise(delimiter), "").rlike(
        r"(?U)^[\s-]*$"
    )


def split_plain(text: Column, delimiter: str) -> Column:
    """Plain split on one literal delimiter, without quote handling."""
    return F.split(text, "\\t" if delimiter == "\t" else delimiter, -1)
