"""Shared helpers of the operators: intermediate tables, and links to connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.config import new_work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back. Its lineage ends there, so a lost
    executor costs no recomputation of what led to it."""
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: Ids that are sent to every executor at most; a longer list is joined by shuffling both sides.
SENT_IDS = 4_000_000


def rows_with(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among the distinct long ``ids``. If these are few enough, the rows stay
    where they are; else both sides are shuffled, after Spark's own runtime filter."""
    ids = written(ids, "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "id", "left_semi")


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has two long columns ``a`` and ``b``. Returns ``id, component_id`` for every id in a
    link. Each pass moves all links of an id to the smallest id near it (large star, then small
    star), until every link leads to the smallest id of its component. A pass is two grouped minima
    and joins, so an id with very many links is combined before the shuffle.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct(), name)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Large star: every larger neighbour of an id goes to the smallest id near it.
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        # Small star: an id and its smaller neighbours go to the smallest of these.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = written(small.select("e.*").filter("a <> b").distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    pairs = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return pairs.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id"))).distinct()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
