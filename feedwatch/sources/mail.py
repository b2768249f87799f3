"""Exported mail: deduplication, the collection window and each feed's candidate folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.text import norm_key

MESSAGE_COLUMNS = ["message_id", "account", "folder", "subject", "received_at", "html_body", "text_body"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id: exports repeated twice are identical rows, so any copy will do."""
    return messages.dropDuplicates(["message_id"])


def ingest_window(messages: DataFrame, window_start: datetime) -> DataFrame:
    """Messages received since ``window_start`` (inclusive), one row per message_id."""
    kept = messages.filter(F.col("received_at") >= F.lit(window_start).cast("timestamp_ntz"))
    return distinct_messages(kept)


def message_scan(messages: DataFrame, feeds: DataFrame, root_folder: str) -> DataFrame:
    """Candidate messages per feed: the feed's folder in each account, or the account's root
    folder when the account has no such folder. Folder names compare by their match key."""
    msgs = distinct_messages(messages).select(
        "message_id", "account", "received_at", norm_key(F.col("folder")).alias("folder_key")
    )
    fk = F.broadcast(feeds.select("feed", norm_key(F.col("folder")).alias("feed_folder_key")))
    own = msgs.join(fk, msgs.folder_key == fk.feed_folder_key).select(
        "feed", "message_id", "account", "received_at", F.lit(False).alias("from_root")
    )
    # Feeds whose folder exists in an account.
    present = (
        msgs.select("account", "folder_key").distinct()
        .join(fk, F.col("folder_key") == F.col("feed_folder_key"))
        .select("account", "feed")
    )
    root = msgs.filter(F.col("folder_key") == norm_key(F.lit(root_folder)))
    fallback = (
        root.join(fk, root.folder_key != fk.feed_folder_key)
        .join(present, ["account", "feed"], "left_anti")
        .select("feed", "message_id", "account", "received_at", F.lit(True).alias("from_root"))
    )
    return own.unionByName(fallback)
