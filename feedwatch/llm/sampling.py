"""Bounded, repeatable samples of labelled texts for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, per_label: int, longest: int) -> list[tuple[str, object]]:
    """At most ``per_label`` (text, label) rows of each label, chosen by a hash of ``id``.

    ``rows`` has the columns ``id, text, label``. Texts of more than ``longest`` characters are not
    used for fitting, so the sample has a bounded size. The rows are picked by id and label alone;
    only the picked texts leave the table.
    """
    usable = rows.filter(F.col("label").isNotNull() & F.col("id").isNotNull() & F.length("text").between(1, longest))
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    picked = usable.select("id", "label").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_label)
    texts = usable.select("id", "text").join(F.broadcast(picked.select("id", "label").distinct()), "id")
    return [(r.text, r.label) for r in texts.orderBy(F.xxhash64("id"), "id").select("text", "label").toLocalIterator()]


def sampled_labels(labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of ``id``: few enough to be sent to the
    texts, so that these need not move to their labels."""
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    return F.broadcast(labels.dropDuplicates().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_label).drop("n"))
