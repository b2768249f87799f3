"""Text match keys built from Spark built-ins, so they run inside whole-stage codegen.

Spark has no Unicode normalisation function. Accent folding therefore uses tables derived from the
Unicode database at import time: one ``translate`` for characters whose compatibility form (NFKD) is one
character once its marks are gone, and a map for those that become several, such as ligatures and
fractions. Only texts that still hold characters beyond ASCII after the first step are taken
apart, and only those characters are looked up.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean syllables stay composed: their parts are letters, not marks.
_COMPOSED = range(0xAC00, 0xD7A4)


def _fold_tables() -> tuple[str, str, dict[str, str]]:
    src, dst, several = [], [], {}
    for cp in range(0xA0, sys.maxunicode + 1):
        ch = chr(cp)
        if cp in _COMPOSED or 0xD800 <= cp < 0xE000 or not unicodedata.decomposition(ch):
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch and cp < 0x10000 and ord(base) < 0x10000:
            src.append(ch)
            dst.append(base)
        elif base and base != ch:
            several[ch] = base
    return "".join(src), "".join(dst), several


FOLD_FROM, FOLD_TO, FOLD_SEVERAL = _fold_tables()
_PAIRS = "\n".join(f"{ch}\t{base}" for ch, base in FOLD_SEVERAL.items())

# Unicode white space, including the no-break space, as a Java regex class.
_WS = r"(?U)\s+"


def fold_accents(c: Column) -> Column:
    """Compatibility form (NFKD) of a text without its combining marks."""
    one = F.translate(c, FOLD_FROM, FOLD_TO)
    table = F.str_to_map(F.lit(_PAIRS), F.lit("\n"), F.lit("\t"))
    parts = F.transform(F.split(one, ""), lambda x: F.when(x > "\x7f", F.coalesce(F.try_element_at(table, x), x)).otherwise(x))
    beyond = one.rlike(r"[^\x00-\x7F]")
    return F.when(beyond, F.regexp_replace(F.array_join(parts, ""), r"\p{M}+", "")).otherwise(one)


def norm_key(c: Column) -> Column:
    """Subject/folder match key: null -> '', accents folded, lower case, white space collapsed, trimmed."""
    folded = F.lower(fold_accents(F.coalesce(c, F.lit(""))))
    return F.regexp_replace(F.regexp_replace(folded, _WS, " "), r"^ | $", "")


def strip_ws(c: Column) -> Column:
    """Trim every kind of Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def slug(c: Column) -> Column:
    """Lower case, each run outside [a-z0-9] becomes '_', outer '_' stripped, empty gives 'arquivo'."""
    s = F.regexp_replace(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return F.when(F.coalesce(s, F.lit("")) == "", F.lit("arquivo")).otherwise(s)


def contains_any(c: Column, words: Column) -> Column:
    """True when string ``c`` contains some element of the array column ``words``."""
    return F.exists(words, lambda w: F.instr(c, w) > 0)
