"""The training-data operators applied to the tables of one folder, with production parameters.

Each job takes ``(spark, folder)``, reads whole tables and returns one row for each document, page,
query or passage, as its docstring says.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.config import new_work_dir
from feedwatch.llm import (decontaminate, language_id, language_model, line_dedup, mixing, near_dedup, quality, repeated_passages,
                           token_files, vector_search, warc, whitening)
from feedwatch.llm.sampling import sampled_labels
from feedwatch.llm.tables import read_table

END_OF_DOCUMENT = 2


def word_tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def _held_out(folds: int, fold: int) -> Column:
    """Documents set aside for evaluation, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def documents_as_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and read the files back: where each document stands among all
    ids, how many ids it has, and their checksum."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), new_work_dir(spark, "token-files"),
                                          word_tokenizer(), END_OF_DOCUMENT)
    return token_files.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share, nearly word for word."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = decontaminate.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _held_out(4, 2)
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good text, learned from the labelled ones not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    labels = read_table(spark, folder, "labels").filter(~held_out & F.col("quality").isin(0, 1))
    # Twice what is learned from, since very long texts are passed over.
    picked = sampled_labels(labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")), 2 * quality.PER_LABEL)
    labelled = docs.join(picked, docs["doc_id"] == picked["id"]).select("doc_id", "text", F.col("label").alias("quality"))
    return quality.score(docs, quality.train(labelled)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and read these back: each page's record."""
    files = warc.write_archives(read_table(spark, folder, "pages"), new_work_dir(spark, "archives"))
    return warc.read_archives(files).select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                                            "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as often as its source's weight in the training mix asks, with its place there."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_tokens", "mix_epoch", "mix_order")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many sources repeat."""
    return line_dedup.remove_boilerplate(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four main directions of all distinct ones, in standard deviations."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").cast("long").alias("deviation"),
                        "whitened", "explained", "identity_error")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of those not held out, and by word frequencies alone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _held_out(7, 2)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
