"""Near-duplicate documents by a forest of sorted MinHash signatures.

A document's set holds the hashes of its distinct runs of five words. Its signature has 64 minima
of that set, each under another hash function. Documents with equal sets are merged first. The
others enter several sorted orders (trees); each order reads the signature from another column on.
Documents next to each other in an order share the longest prefix, so they are the likeliest
near-duplicates. How deep a prefix two candidates share adapts to the region: where few documents
share a prefix, one equal column makes a candidate; where thousands do, the nearest neighbours share
many columns. Large regions also elect hubs, their most typical documents, and compare every member
with them; so copies that were edited in different places are found through their original. A hub is
elected over all rows of its region, wherever they are, and again for the members that got no link,
until that links no more. Candidates with similar signatures are confirmed on their full sets, and
links are merged into components.

The work grows with the number of documents, not with the square of a group's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.shingles import mix64, shingle_sets
from feedwatch.llm.tables import components, rows_with, written

WIDTH = 5
#: Signature columns, of 16 bits each.
COLUMNS = 64
TREES = 8
#: Neighbours in a sorted order that a document is compared with, on either side.
REACH = 24
#: Signatures that agree less are not confirmed: at a similarity of 0.85, six standard deviations.
MARGIN = 0.20
#: Sorted rows that are compared together.
STRETCH = 1 << 15
#: Leading columns of an order that the members of a region share, where a hub is elected over all rows.
DEPTH = 2
#: Members that show what is typical of a region.
TYPICAL = 64

_MULTIPLIERS = mix64(np.arange(1, COLUMNS + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of COLUMNS 16-bit minima for each set; sets must not be empty."""
    out = np.empty((len(at) - 1, COLUMNS), dtype=">u2")
    for k in range(COLUMNS):
        lowest = np.minimum.reduceat(hashes * _MULTIPLIERS[k], at[:-1])
        out[:, k] = (mix64(lowest) >> np.uint64(48)).astype(np.uint16)
    return out


def _fingerprint(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, at in shingle_sets(batch.column(1), width):
            size = np.diff(at)
            full = np.flatnonzero(size)
            bounds = np.append(at[:-1][full], at[-1])
            signature = np.zeros((len(size), COLUMNS), dtype=">u2")
            sums = np.zeros((2, len(size)), dtype=np.int64)
            if len(full):
                signature[full] = _signatures(hashes, bounds)
                sums[0, full] = np.add.reduceat(mix64(hashes), bounds[:-1]).view(np.int64)
                sums[1, full] = np.add.reduceat(mix64(hashes ^ np.uint64(0x5BD1E995)), bounds[:-1]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(size)), pa.array(size, pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                 pa.array([row.tobytes() for row in signature], pa.binary())],
                names=["id", "n_shingles", "sum_a", "sum_b", "signature"],
            )


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int = WIDTH) -> DataFrame:
    """``id, n_shingles, sum_a, sum_b, signature``; equal sets have equal sums."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        lambda batches: _fingerprint(batches, width),
        "id long, n_shingles long, sum_a long, sum_b long, signature binary",
    )


def _agree(s: np.ndarray, i: np.ndarray, j: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (i, j) whose signatures agree in at least this share of columns."""
    keep = np.zeros(len(i), dtype=bool)
    for k in range(0, len(i), STRETCH):
        part = slice(k, k + STRETCH)
        keep[part] = (s[i[part]] == s[j[part]]).mean(axis=1) >= least
    return i[keep], j[keep]


def _hubs(s: np.ndarray, same: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (member, hub) of regions that are larger than what neighbours reach. ``same`` holds the
    number of leading columns that a row shares with the row before it."""
    for depth in (1, 2, 4):
        starts = np.append(np.flatnonzero(same < depth), len(s))
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - a > REACH:
                sample = s[np.linspace(a, b - 1, 32).astype(int)]
                typical = np.array([np.bincount(column).argmax() for column in sample.T.astype(np.int64)], dtype=s.dtype)
                rows = np.arange(a, b)
                hub = a + int((s[a:b] == typical).sum(axis=1).argmax())
                yield _agree(s, rows[rows != hub], np.full(b - a - 1, hub), least)


def _neighbours(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Candidates among rows that come in sorted order; a few rows are carried from one stretch to the next."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        tree = rows["tree"].to_numpy()
        ids = rows["id"].to_numpy()
        s = np.frombuffer(b"".join(rows["signature"].to_pylist()), dtype=np.uint16).reshape(-1, COLUMNS)
        equal = (s[1:] == s[:-1]) & (tree[1:] == tree[:-1])[:, None]
        same = np.concatenate([[0], np.where(equal.all(axis=1), COLUMNS, equal.argmin(axis=1))])
        found = list(_hubs(s, same, least))
        for step in range(1, min(REACH, len(s) - 1) + 1):
            i = np.flatnonzero((s[step:, 0] == s[:-step, 0]) & (tree[step:] == tree[:-step]))
            if not len(i):
                break
            found.append(_agree(s, i, i + step, least))
        i, j = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2
        both = np.unique(np.stack([np.maximum(ids[i], ids[j]), np.minimum(ids[i], ids[j])]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0], pa.int64()), pa.array(both[1], pa.int64())], names=["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= STRETCH:
            rows = pa.Table.from_batches(held)
            yield pairs(rows)
            held = rows.slice(len(rows) - REACH).to_batches()
    if held:
        yield pairs(pa.Table.from_batches(held))


def candidates(sets: DataFrame, similarity: float, trees: int = TREES) -> DataFrame:
    """Distinct pairs ``a > b`` of ids whose signatures are neighbours in an order and agree."""
    step = 2 * COLUMNS // trees
    turned = F.array(*[
        F.struct(F.lit(t).alias("tree"),
                 F.concat(F.substring("signature", 1 + t * step, 2 * COLUMNS), F.substring("signature", 1, t * step)).alias("signature"))
        for t in range(trees)
    ])
    rows = sets.select("id", F.explode(turned).alias("t")).select("id", "t.tree", "t.signature")
    ordered = rows.repartitionByRange("tree", "signature").sortWithinPartitions("tree", "signature")
    return ordered.mapInArrow(lambda batches: _neighbours(batches, similarity - MARGIN), "a long, b long").distinct()


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, COLUMNS)


def crowded_regions(sets: DataFrame, trees: int = TREES) -> DataFrame:
    """``region, id, signature`` of the regions that hold more documents than neighbours reach."""
    step = 2 * COLUMNS // trees
    regions = F.array(*[F.xxhash64(F.lit(t), F.substring("signature", 1 + t * step, 2 * DEPTH)) for t in range(trees)])
    crowded = sets.select(F.explode(regions).alias("region")).groupBy("region").count().filter(F.col("count") > REACH)
    return sets.select(F.explode(regions).alias("region"), "id", "signature").join(written(crowded.select("region"), "regions"), "region")


def hub_pairs(members: DataFrame, waiting: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a > b`` of ids: each of the ``waiting`` members of regions with its region's hub,
    if their signatures agree. The hub is the member, waiting or not, that is most like the waiting ones."""

    def middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            modes = [np.array([np.bincount(c).argmax() for c in _matrix(x.values).T.astype(np.int64)], dtype=np.uint16).tobytes()
                     for x in batch.column("some")]
            yield pa.RecordBatch.from_arrays([batch.column("region"), pa.array(modes, pa.binary())], names=["region", "middle"])

    def likest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = (_matrix(batch.column("signature")) == _matrix(batch.column("middle"))).sum(axis=1)
            region = batch.column("region").to_numpy()
            order = np.lexsort((batch.column("id").to_numpy(), -score, region))
            best = order[np.flatnonzero(np.diff(region[order], prepend=region[order][:1] - 1))]
            rows = batch.select(["region", "id", "signature"]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score[best], pa.int64())], names=["region", "id", "signature", "score"])

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = (_matrix(batch.column("signature")) == _matrix(batch.column("hub_signature"))).mean(axis=1) >= similarity - MARGIN
            one, two = (batch.column(k).to_numpy()[keep] for k in ("id", "hub"))
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(one, two)), pa.array(np.minimum(one, two))], names=["a", "b"])

    sizes = written(waiting.groupBy("region").count(), "region-sizes")
    chance = F.pmod(F.xxhash64("id", "region"), F.lit(1 << 20)) * F.col("count") < TYPICAL << 20
    some = waiting.join(sizes, "region").filter(chance).groupBy("region").agg(F.collect_list("signature").alias("some"))
    middles = written(some.mapInArrow(middle, "region long, middle binary"), "region-middles")
    scored = members.join(middles, "region").mapInArrow(likest, "region long, id long, signature binary, score long")
    best = scored.groupBy("region").agg(F.max(F.struct("score", (-F.col("id")).alias("order"), "signature")).alias("m"))
    hubs = written(best.select("region", (-F.col("m.order")).alias("hub"), F.col("m.signature").alias("hub_signature")), "hubs")
    return waiting.join(hubs, "region").filter("id <> hub").mapInArrow(alike, "a long, b long").distinct()


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, at in shingle_sets(batch.column(1), width):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(at) - 1),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(hashes.view(np.int64)))],
                names=["id", "shingles"],
            )


def confirmed(docs: DataFrame, pairs: DataFrame, id_col: str, text_col: str, percent: int, width: int = WIDTH) -> DataFrame:
    """Those of the pairs whose full sets overlap enough: 100 * common >= percent * union."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = rows_with(rows, ids).mapInArrow(lambda batches: _sets(batches, width), "id long, shingles array<long>")
    sets = written(sets.dropDuplicates(["id"]), "near-sets")
    one, two = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(one, "a").join(two, "b")
        .filter(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common))
        .select("a", "b")
    )


def _links(docs: DataFrame, sets: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """Confirmed pairs of neighbours and of members with hubs. Hubs are elected anew for the members
    without a link, as long as this links some."""
    members = written(crowded_regions(sets), "crowded-regions")
    pairs = candidates(sets, percent / 100)
    if members.isEmpty():
        return confirmed(docs, written(pairs, "candidates"), id_col, text_col, percent)
    tried = written(pairs.union(hub_pairs(members, members, percent / 100)).distinct(), "candidates")
    links = written(confirmed(docs, tried, id_col, text_col, percent), "links")
    while True:
        linked = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
        waiting = written(members.join(linked, "id", "left_anti").select(*members.columns), "waiting")
        more = written(hub_pairs(members, waiting, percent / 100).join(tried, ["a", "b"], "left_anti"), "candidates")
        if more.isEmpty():
            return links
        found = written(confirmed(docs, more, id_col, text_col, percent), "links")
        if found.isEmpty():
            return links
        tried, links = tried.union(more), links.union(found)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets.

    Returns ``id_col, n_shingles, component_id, kept`` for each input row; ``component_id`` is the
    smallest id in the group, and only that document is kept. Texts that are null or have no words
    have an empty set and no links. A text of fewer than five words has one shingle, all its words.
    Rows that share an id are kept or dropped together. A row without an id stays alone, is kept and
    has no component. Other columns are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col), "fingerprints")
    equal = ["sum_a", "sum_b", "n_shingles"]
    full = prints.filter("id IS NOT NULL AND n_shingles > 0")
    first = written(full.groupBy(*equal).agg(F.min("id").alias("id"), F.min("signature").alias("signature"), F.count("*").alias("n")), "distinct-sets")
    links = _links(docs, first, id_col, text_col, percent)
    copies = full.join(first.filter("n > 1").select(*equal, F.col("id").alias("b")), equal).select(F.col("id").alias("a"), "b")
    groups = components(links.unionByName(copies))
    return (
        prints.join(groups, "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """The rows of ``docs`` less all but one document of each group of near-duplicates. Of rows that
    repeat an id and a text, one stays; rows without an id all stay."""
    found = written(near_duplicates(docs, id_col, text_col, percent).select(F.col(id_col).alias("_id"), "kept"), "near-duplicates")
    same = docs[id_col] == F.col("_id")
    repeated = found.filter("_id IS NOT NULL AND kept").groupBy("_id").count().filter("count > 1").select("_id")
    gone = found.filter("NOT kept").select("_id").union(repeated).distinct()
    once = docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col])
    return docs.join(gone, same, "left_anti").unionByName(once)
