"""Links in mail bodies: extraction, object-store filter, per-link attributes and ledger novelty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.functions import links as L
from feedwatch.functions.text import strip_ws

_COMMENTS_AND_SCRIPTS = r"(?is)<!--.*?-->|<script\b.*?</script\s*>"
_HREF = r"""(?is)<a\b[^>]*?[\s"']href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
# HTML entities decoded in links; '&amp;' goes last so '&amp;lt;' stays '&lt;'.
_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def _decode_entities(c: Column) -> Column:
    for ent, ch in _ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def _clean(arr: Column) -> Column:
    """Decoded, trimmed, non-empty links, distinct and sorted (the order :func:`_maximal` needs)."""
    cleaned = F.transform(arr, lambda u: strip_ws(_decode_entities(u)))
    return F.array_sort(F.array_distinct(F.filter(cleaned, lambda u: u.isNotNull() & (u != ""))))


def _maximal(arr: Column) -> Column:
    """Drop a link that is a strict prefix of another link of the same message.

    ``arr`` is a sorted distinct array (a column, not an expression, so the lambda does not
    re-sort it per element). In sorted order the links extending ``u`` follow ``u`` directly,
    so ``u`` is a strict prefix of another link exactly when the next link starts with it:
    one sort per message instead of comparing every pair of its links."""
    return F.filter(arr, lambda u, i: ~F.coalesce(F.get(arr, i + 1).startswith(u), F.lit(False)))


def _pattern_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("(?i)" + pattern), 0)


def extract_links(messages: DataFrame, pattern: str = L.OBJECT_LINK_PATTERN) -> DataFrame:
    """Distinct maximal links per message: anchors plus object-store matches in the HTML; when the
    HTML gives none, object-store matches in the plain text (``from_text``)."""
    # Exported copies of a message are identical rows, so links are extracted row by row and
    # only the narrow (message_id, url) rows are deduplicated: mail bodies never cross a shuffle.
    msgs = messages.select("message_id", "html_body", "text_body")
    # Each stage is its own projection so no regex pass is evaluated twice per message.
    stripped = F.regexp_replace(F.coalesce(F.col("html_body"), F.lit("")), _COMMENTS_AND_SCRIPTS, "")
    raw = msgs.select(
        "message_id",
        "text_body",
        F.concat(
            *[F.regexp_extract_all(stripped, F.lit(_HREF), i) for i in (1, 2, 3)],
            _pattern_matches(F.col("html_body"), pattern),
        ).alias("html_raw"),
    )
    cleaned = raw.select("message_id", "text_body", _clean(F.col("html_raw")).alias("html_clean"))
    html_links = cleaned.select("message_id", "text_body", _maximal(F.col("html_clean")).alias("html_links"))
    # No filter on the derived arrays: the optimizer would inline the whole extraction into it.
    text_clean = html_links.select(
        "message_id", "html_links",
        F.when(F.size("html_links") == 0, _clean(_pattern_matches(F.col("text_body"), pattern))).alias("text_clean"),
    )
    both = text_clean.select("message_id", "html_links", _maximal(F.col("text_clean")).alias("text_links"))
    use_text = F.size("html_links") == 0
    urls = F.when(use_text, F.col("text_links")).otherwise(F.col("html_links"))
    out = both.select("message_id", F.explode(urls).alias("url"), use_text.alias("from_text"))
    return out.dropDuplicates(["message_id", "url"])


def object_link_filter(links: DataFrame, pattern: str = L.OBJECT_LINK_PATTERN) -> DataFrame:
    return links.filter(F.col("url").rlike("(?i)" + pattern))


def link_prefixes(links: DataFrame) -> DataFrame:
    u = links.select("url").distinct()
    return u.select("url", L.link_stem(F.col("url")).alias("stem"), L.link_prefix(F.col("url")).alias("prefix"))


def link_extensions(links: DataFrame) -> DataFrame:
    return links.select("url").distinct().select("url", L.link_ext(F.col("url")).alias("ext"))


def link_expiry(links: DataFrame, now_utc) -> DataFrame:
    now = F.lit(now_utc.strftime("%Y-%m-%d %H:%M:%S") + "+0000")
    now_ts = F.to_timestamp(now, "yyyy-MM-dd HH:mm:ssZ")
    return links.select("url").distinct().select(
        "url", L.link_expires_at(F.col("url")).alias("expires_at"), L.link_expired(F.col("url"), now_ts).alias("expired")
    )


def routed_links(routes: DataFrame, links: DataFrame) -> DataFrame:
    """Links of routed messages (HTML links only; the text fallback is for recovery)."""
    return routes.join(links.filter(~F.col("from_text")).select("message_id", "url"), "message_id")


def new_links(routed: DataFrame, ledger_records: DataFrame) -> DataFrame:
    """Routed links that no ledger write has ever recorded, compared on the whole URL."""
    known = ledger_records.select("url").distinct()
    return routed.join(known, "url", "left_anti").select("feed", "message_id", "url").distinct()


def latest_backfill_message(routed_in_window: DataFrame, feeds: DataFrame) -> DataFrame:
    """For backfill feeds, all links of the newest routed message that has any link."""
    backfill = F.broadcast(feeds.filter("is_backfill").select("feed"))
    msgs = routed_in_window.join(backfill, "feed").select("feed", "message_id", "received_at").distinct()
    # Newest message per feed as a partial aggregate: ties go to the smaller message_id.
    newest = msgs.groupBy("feed").agg(
        F.max(F.struct("received_at", (-F.col("message_id")).alias("neg_id"))).alias("m")
    ).select("feed", (-F.col("m.neg_id")).alias("message_id"))
    return routed_in_window.join(newest, ["feed", "message_id"]).select("feed", "message_id", "url").distinct()
