"""Prepare a training corpus: five stages over a table of documents.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. :func:`run` writes every result as
Parquet to the shared work folder, and the next stage reads it from there; so a lost executor repeats
one stage's tasks at most. All stages but the last return the columns of ``documents``. An empty table
gives an empty result in every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.config import new_work_dir
from feedwatch.llm import decontaminate, jobs, language_id, mixing, near_dedup, token_files
from feedwatch.llm.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled ones teach, or null, or without a letter.
    Repeated rows stay."""
    model = language_id.train(docs)
    return language_id.known_languages(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of rows that repeat an id and a text. Documents
    without words or without an id all stay."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a window of a benchmark item. Null texts and items contain none, and repeated
    rows stay or go together."""
    return decontaminate.without_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents as often as the weight of their source asks, each at least once. A null source is one like
    any other."""
    return mixing.mix_sources(docs).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write all documents as token ids; where each one stands, and how long it is. A null text is an empty one,
    and rows that repeat an id are all written."""
    files = token_files.write_token_files(docs, new_work_dir(spark, "training-ids"), jobs.word_tokenizer(), jobs.END_OF_DOCUMENT)
    return token_files.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
