"""Nearest neighbours by cosine with balanced posting lists.

Vectors are kept in lists around centroids, which are fitted on a bounded sample. The centroids fit in
memory; a graph of each one's neighbours is searched for those near a vector. A vector near a border
is stored in every list whose centroid is almost as near as its nearest. A query reads the nearest
lists, more of them the more lists there are, and on until they hold enough vectors; its true cosines decide.

Equal vectors are stored once, with their smallest ids: no others could be in a result. Long lists, and
lists that many queries read, are split over several tasks, and each task returns only its best for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.tables import written

#: Vectors used to fit centroids, vectors to a list on average, and the most centroids.
SAMPLE = 20_000
LIST_SIZE = 400
CENTROIDS = 4096
#: A query reads READ * lists ** READ_POWER lists, and at least BEAM. Vectors without any clusters need so
#: many for a recall of 0.95.
READ, READ_POWER = 2.4, 0.6
#: A vector is stored in, and a query reads, lists up to this multiple of the nearest one's distance.
STORE_RATIO, READ_RATIO = 1.05, 1.3
COPIES = 4
#: Neighbours of a centroid in the graph, and the width of the search.
EDGES, BEAM = 24, 32
#: About so many vectors of a list, and as many queries, are in one task.
PART = 8192


@dataclass
class Centroids:
    """Unit vectors and each one's nearest others."""

    points: np.ndarray
    edges: np.ndarray

    def near(self, x: np.ndarray, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` centroids near each unit vector, nearest first, and their distances: a beam search
        that starts from evenly spaced centroids and ends when no neighbour is nearer."""
        n = len(self.points)
        width = min(width, n)
        beam = np.tile(np.linspace(0, n - 1, width).astype(int), (len(x), 1))
        likeness = x @ self.points[beam[0]].T
        rows, open_rows = np.arange(len(x))[:, None], np.arange(len(x))
        for _ in range(n):
            # Neighbours of the nearest quarter of the beam compete with the beam.
            nearest = np.take_along_axis(beam[open_rows], np.argsort(-likeness[open_rows], axis=1)[:, : max(1, width // 4)], 1)
            more = self.edges[nearest].reshape(len(open_rows), -1)
            likely = np.einsum("ijk,ik->ij", self.points[more], x[open_rows])
            both, values = np.concatenate([beam[open_rows], more], 1), np.concatenate([likeness[open_rows], likely], 1)
            order = np.lexsort((-values, both), axis=1)
            both, values = np.take_along_axis(both, order, 1), np.take_along_axis(values, order, 1)
            values[:, 1:][both[:, 1:] == both[:, :-1]] = -9  # seen twice
            best = np.argsort(-values, axis=1, kind="stable")[:, :width]
            both, values = np.take_along_axis(both, best, 1), np.take_along_axis(values, best, 1)
            moved = values.sum(axis=1) > likeness[open_rows].sum(axis=1) + 1e-5
            beam[open_rows], likeness[open_rows] = both, values
            open_rows = open_rows[moved]
            if not len(open_rows):
                break
        order = np.argsort(-likeness, axis=1)
        return beam[rows, order], np.sqrt(np.maximum(2 - 2 * likeness[rows, order], 0))


def lists_read(count: int) -> int:
    """How many of ``count`` lists a query reads at most."""
    return min(count, max(BEAM, int(np.ceil(READ * count**READ_POWER))))


def fit(sample: np.ndarray, count: int, rounds: int = 10, seed: int = 5) -> Centroids:
    """Balanced k-means on unit vectors: a cluster that has more than its share attracts less."""
    rng = np.random.default_rng(seed)
    count = min(count, len(sample))
    points = sample[rng.choice(len(sample), count, replace=False)].copy()
    pull = np.zeros(count, dtype=np.float32)
    for _ in range(rounds):
        label = np.concatenate([(part @ points.T - pull).argmax(axis=1) for part in np.array_split(sample, -(-len(sample) // 2048))])
        size = np.bincount(label, minlength=count)
        pull += np.float32(0.02) * np.clip(size * count / len(sample) - 1, -1, 2).astype(np.float32)
        total = np.zeros_like(points)
        np.add.at(total, label, sample)
        points = np.where(size[:, None] > 0, total, sample[rng.integers(len(sample), size=count)])
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    likeness = points @ points.T
    return Centroids(points, np.argsort(-likeness, axis=1)[:, 1 : EDGES + 1] if count > 1 else np.zeros((1, 1), int))


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(np.float64)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def _listed(vectors: DataFrame, shared, ratio: float, most: int, sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """A row for each list that a vector belongs to or reads: those within ``ratio``, and farther ones until
    lists of the given ``sizes`` hold ``least`` rows."""

    step = max(1, min(512, (1 << 14) // most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), step):
                batch = whole.slice(first, step)
                x = _unit(_matrix(batch.column(1)))
                lists, distance = shared.value.near(x, max(BEAM, most))
                taken = distance <= distance[:, :1] * ratio + 1e-6
                taken[:, most:] = False
                if sizes is not None:
                    taken |= np.cumsum(sizes[lists], axis=1) - sizes[lists] < least
                row, place = np.nonzero(taken)
                part = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(lists[row, place].astype(np.int32))], names=[*part.schema.names, "list"])

    return vectors.select("id", "v", "ids").mapInArrow(run, "id long, v array<double>, ids array<long>, list int")


def _best(k: int):
    def run(stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query": np.zeros(0, np.int64), "found": np.zeros(0, np.int64), "score": np.zeros(0)})
        if stored.empty or asking.empty:
            return empty
        x, size = _matrix(stored["v"]), stored["v"].map(len).iloc[0]
        length = np.sqrt((x * x).sum(axis=1))
        out = []
        for first in range(0, len(asking), 256):
            part = asking.iloc[first : first + 256]
            q = _matrix(part["v"])
            rough = q @ (x / length[:, None]).T
            top = np.argpartition(-rough, min(k, len(x)) - 1, axis=1)[:, :k] if len(x) > k else np.tile(np.arange(len(x)), (len(q), 1))
            # Rounding must not decide between candidates that are equally near.
            least = np.take_along_axis(rough, top, 1).min(axis=1) - 1e-9 * np.sqrt((q * q).sum(axis=1))
            i, j = np.nonzero(rough >= least[:, None])
            score = (q[i] * x[j]).sum(axis=1) / (np.sqrt((q[i] * q[i]).sum(axis=1)) * length[j])
            ids = stored["ids"].iloc[j]
            times = ids.map(len).to_numpy()
            out.append(pd.DataFrame({"query": np.repeat(part["id"].to_numpy()[i], times), "found": np.concatenate(ids.to_numpy()), "score": np.repeat(score, times)}))
        found = pd.concat(out).sort_values(["query", "score", "found"], ascending=[True, False, True])
        return found.groupby("query").head(k) if size else empty

    return run


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v`` of the vectors that have a direction: all components finite, not all zero."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).filter(
        F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("v", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors nearest to each query, without the query's own id: ``query_id, rank, id, score``.

    ``queries`` has the same columns as ``vectors``. ``score`` is the cosine of the original vectors in
    double precision; equal scores are ordered by id. Vectors that are null, zero, or have a null or
    non-finite component take no part, as queries or as candidates. All vectors must have one length.
    Rows that repeat an id and a vector count once. With k candidates or fewer, all are returned.
    """
    spark = vectors.sparkSession
    ranked = Window.partitionBy("v").orderBy("id")
    rows = usable(vectors, id_col, vector_col).distinct()
    # A query's own id may be among the nearest, so one more than k is kept.
    few = rows.withColumn("n", F.row_number().over(ranked)).filter(F.col("n") <= k + 1)
    stored = written(few.groupBy("v").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")), "vectors")
    total = stored.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    share = min(1.0, 1.2 * SAMPLE / total)
    sample = stored.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("v").limit(SAMPLE).toPandas()
    points = _unit(_matrix(sample["v"])) if len(sample) else _unit(_matrix(stored.select("v").limit(1).toPandas()["v"]))
    centroids = fit(points, max(1, min(total // LIST_SIZE, CENTROIDS)))
    shared = spark.sparkContext.broadcast(centroids)

    asked = usable(queries, id_col, vector_col).distinct().join(stored.select("v", F.col("id").alias("same")), "v")
    asked = written(asked.select("id", "same"), "queries")
    asking = stored.join(asked.select(F.col("same").alias("id")).distinct(), "id", "left_semi")
    postings = written(_listed(stored, shared, STORE_RATIO, COPIES), "postings")
    held = postings.groupBy("list").agg(F.count("*").alias("n")).toPandas()  # a row for each centroid at most
    sizes = np.zeros(len(centroids.points), dtype=np.int64)
    sizes[held["list"]] = held["n"]
    # A vector is in COPIES lists at most, so that many rows hold k + 1 different vectors.
    reads = _listed(asking, shared, READ_RATIO, lists_read(len(sizes)), sizes, COPIES * (k + 1))
    split = F.ceil(F.count("*") / PART).cast("int")
    parts = written(postings.groupBy("list").agg(split.alias("parts")).join(reads.groupBy("list").agg(split.alias("shares")), "list"), "list-parts")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one of its side's parts, and there to every part of the other side."""
        return rows.join(parts, "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    task = ["list", "parts", "shares"]
    best = (
        spread(postings, "parts", "shares").select(*task, "id", "v", "ids").groupBy(*task)
        .cogroup(spread(reads, "shares", "parts").select(*task, "id", "v").groupBy(*task))
        .applyInPandas(_best(k + 1), "query long, found long, score double")
        .groupBy("query", "found").agg(F.max("score").alias("score"))
    )
    order = [F.col("score").desc(), F.col("found")]
    top = best.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("n") <= k + 1).drop("n")
    answers = asked.join(top, asked["same"] == top["query"]).filter(F.col("id") != F.col("found"))
    return (
        answers.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(*order))).filter(F.col("rank") <= k)
        .select(F.col("id").alias("query_id"), "rank", F.col("found").alias("id"), "score")
    )
