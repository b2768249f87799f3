"""Find benchmark passages in documents with a prefix-filtered join of word windows.

Each benchmark item is cut into windows of ten consecutive words; a shorter item is one window. A
document that contains a window also contains the window's rarest word, at a known distance from the
window's start. So only that word is joined with the documents' words; a match must then leave room
for the whole window, and all of its words must be equal, in order. Everything is a column
expression: no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.tables import written

WINDOW = 10
#: Windows that are broadcast at once. A larger benchmark takes several passes over the documents.
BROADCAST_WINDOWS = 200_000
#: Everything in ASCII but digits and lower-case letters, once A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order: ASCII letters (lower-cased), digits and all other characters."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def benchmark_windows(items: DataFrame, docs: DataFrame, item_col: str, text_col: str, doc_text_col: str, width: int) -> DataFrame:
    """``window, items, word, place``: each distinct window with the ids of its items, and its rarest
    word in the documents with its place in the window."""
    w = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    windows = written(
        w.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, width))).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items")),
        "benchmark-windows",
    )
    known = windows.select(F.explode("window").alias("word")).distinct()
    # How often the benchmark's words occur, over all documents.
    counts = docs.select(F.explode(words(F.col(doc_text_col))).alias("word")).join(known, "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = (
        windows.select("window", F.posexplode("window").alias("place", "word"))
        .join(counts, "word", "left")
        .groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("r"))
    )
    return windows.join(rarest, "window").select("window", "items", "r.word", "r.place")


def _matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """A row for each document (``place`` 0) and for each window found in it (``start``, ``stop``)."""
    # An empty word stands first: it matches nothing and so keeps every document.
    listed = docs.withColumn("w", F.concat(F.array(F.lit("")), "w"))
    at = listed.select("row", "id", "w", F.posexplode("w").alias("at", "word"))
    keys = F.broadcast(windows)
    start = F.col("at") - F.col("place")
    found = at.join(
        keys,
        (at["word"] == keys["word"]) & (start >= 1) & (F.slice("w", F.greatest(start, F.lit(1)) + 1, F.size("window")) == F.col("window")),
        "left",
    )
    return found.filter((F.col("at") == 0) | F.col("window").isNotNull()).select(
        "row", "id", "at", F.when(F.col("at") == 0, F.size("w") - 1).alias("n_words"),
        start.alias("start"), (start + F.size("window")).alias("stop"), "items",
    )


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = WINDOW,
) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words they cover.

    Returns a row for each input row: ``id_col, n_words, n_hit, items, contaminated``. ``items`` has
    the ids, as strings in order, of the items with a window in the text. A null or empty text has no
    words. Items without words, and an empty benchmark, match nothing; an item without an id covers
    words but is not listed. Repeated rows are judged one by one. Other columns are ignored.
    """
    windows = written(benchmark_windows(items, docs, item_col, item_text_col, text_col, width), "window-keys")
    passes = max(1, -(-windows.count() // BROADCAST_WINDOWS))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("w"))
    part = F.pmod(F.xxhash64("window"), F.lit(passes))
    found = written(reduce(DataFrame.unionByName, [_matches(rows, windows.filter(part == k)) for k in range(passes)]), "window-matches")
    # Sum the parts of each window that lie behind all earlier ones.
    earlier = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.filter("at > 0")
    covered = (
        spans.groupBy("row", "start").agg(F.max("stop").alias("stop"))
        .withColumn("done", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
        .groupBy("row").agg(F.sum(F.greatest(F.col("stop") - F.greatest("start", "done"), F.lit(0))).alias("n_hit"))
    )
    listed = spans.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (
        found.filter("at = 0").select("row", "id", F.col("n_words").cast("long")).distinct()
        .join(covered, "row", "left").join(listed, "row", "left")
        .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
    )


def without_benchmark_text(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_text_col: str = "text", width: int = WINDOW
) -> DataFrame:
    """The rows of ``docs`` whose text contains no window of an item."""
    key = F.xxhash64(F.col(id_col), F.col(text_col))  # tells rows without an id apart
    found = benchmark_overlap(docs.select(key.alias("_key"), F.col(text_col).alias("text")), items.select(F.lit("").alias("item_id"), F.col(item_text_col).alias("text")),
                              id_col="_key", width=width)
    leaks = written(found.filter("contaminated").select("_key").distinct(), "benchmark-leaks")
    return docs.join(leaks, key == leaks["_key"], "left_anti")
