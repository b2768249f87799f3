"""Mix sources by temperature, within an entropy target and a repetition limit.

A source's share of all tokens, raised to an exponent below one and normalised, is its weight in the
mix: small sources gain, large ones lose. The exponent is found by narrowing an interval. The mix is
as large as it must be to hold every document once; sources with more weight than that start further
epochs. Documents of a source are dealt to blocks. Each epoch has the blocks in an order of its own,
and the last one ends where the source's budget of tokens is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.tables import written

BLOCKS = 256
#: Entropy of the weights, as a share of that of equal weights.
ENTROPY = 0.95
#: Epochs of the most repeated source.
REPEATS = 2.0


def exponent(sources: DataFrame, entropy: float = ENTROPY, repeats: float = REPEATS) -> float:
    """The largest exponent in [0, 1] whose weights reach the entropy target; larger where a source
    would otherwise be repeated more often than the limit. ``sources`` has a column ``share``."""
    n, least, most = sources.agg(F.count("*"), F.min("share"), F.max("share")).first()
    if n < 2:
        return 1.0
    low, high = 0.0, 1.0

    def fits(a: float, total: float, logs: float) -> bool:
        return math.log(total) - a * logs / total >= entropy * math.log(n) - 1e-12

    # One pass over the sources tries 32 exponents; four passes narrow the interval to a millionth.
    for _ in range(4):
        tried = [low + (high - low) * k / 32 for k in range(33)]
        sums = sources.agg(*[f for a in tried for f in (F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share")))]).first()
        good = [a for k, a in enumerate(tried) if fits(a, sums[2 * k], sums[2 * k + 1])]
        low = max(good, default=low)
        high = min([a for a in tried if a > low], default=high)
    # The smallest source has (most / least) ** (1 - exponent) epochs when the largest has one.
    limit = 1 - math.log(repeats) / math.log(most / least) if most > least else 0.0
    return max(low, limit, 0.0)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    tokens: Column | None = None,
    entropy: float = ENTROPY,
    repeats: float = REPEATS,
    seed: int = 1,
) -> DataFrame:
    """All rows of ``docs``, each once for every epoch of the mix that has it.

    Adds ``mix_tokens`` (by default the words of ``text``), ``mix_epoch`` from 1 and ``mix_order``, the
    place of the row's block in that epoch; columns of these names are replaced. Every document is in
    the first epoch. A null source is a source like any other, and rows without words count one
    token. Repeated rows stay and count as often as they occur.
    """
    if tokens is None:
        tokens = F.regexp_count(F.col("text"), F.lit(r"\S+"))
    names = [c for c in docs.columns if c not in ("mix_tokens", "mix_epoch", "mix_order")]
    hashed = F.xxhash64(F.col(id_col), F.lit(seed))
    key = F.xxhash64(F.col(source_col), F.col(source_col).isNull())
    rows = docs.select(*names, F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(1)).cast("long").alias("mix_tokens"),
                       key.alias("_source"), F.pmod(hashed, F.lit(BLOCKS)).cast("int").alias("_block"))
    blocks = written(rows.groupBy("_source", "_block").agg(F.sum("mix_tokens").alias("size")), "mix-blocks")
    total = blocks.agg(F.sum("size")).first()[0] or 1
    sources = blocks.groupBy("_source").agg(F.sum("size").alias("all")).withColumn("share", F.col("all") / total)
    power = exponent(sources, entropy, repeats)
    largest = sources.agg(F.max("share")).first()[0] or 1.0
    epochs = sources.withColumn("epochs", F.pow(F.lit(largest) / F.col("share"), F.lit(1 - power)))
    order = F.xxhash64("_source", "_block", F.ceil("epochs"), F.lit(seed))
    before = Window.partitionBy("_source").orderBy(order, "_block").rowsBetween(Window.unboundedPreceding, -1)
    # How much of each block the last, broken epoch still pays for.
    plan = (
        blocks.join(epochs, "_source")
        .withColumn("left", (F.col("epochs") - F.floor("epochs")) * F.col("all") - F.coalesce(F.sum("size").over(before), F.lit(0)))
        .select("_source", "_block", F.floor("epochs").cast("int").alias("whole"),
                F.greatest(F.least(F.col("left") / F.col("size"), F.lit(1.0)), F.lit(0.0)).alias("part"))
    )
    place = F.pmod(F.xxhash64(hashed, F.lit("part")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = F.col("whole") + (place < F.col("part")).cast("int")
    mixed = rows.join(written(plan, "mix-plan"), ["_source", "_block"]).withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), times)))
    return mixed.select(*names, "mix_tokens", "mix_epoch",
                        F.pmod(F.xxhash64("_source", "_block", F.col("mix_epoch").cast("long"), F.lit(seed)), F.lit(1 << 30)).cast("int").alias("mix_order"))
