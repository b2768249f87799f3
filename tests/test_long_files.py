"""Files of any length: where a file's first ';' stands, and that no task sorts a whole file to find it."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from feedwatch.operators import classify
from feedwatch.plans.context import FeedRun
from feedwatch.sources import report_files as rf
from feedwatch.sources.tables import SCHEMAS, Tables

LINES = "path string, sheet string, line_no long, line binary"


def file(path: str, lines: list[bytes], step: int = 1) -> list[tuple]:
    return [(path, "", i * step, line) for i, line in enumerate(lines)]


def late(letter: bytes, place: int) -> list[bytes]:
    """40 lines with 4,000 characters, line feeds included, and one whose first ';' is at ``place``."""
    return [letter * 99] * 40 + [b"x" * place + b";x"]


@pytest.fixture(scope="module")
def lines(spark):
    rows = (
        file("in", late(b"x", 95)) + file("out", late(b"x", 96)) + file("gaps", late(b"x", 95), step=1000)
        + file("utf8-in", late("é".encode(), 95)) + file("utf8-out", late("é".encode(), 96))
        + file("latin-in", late(b"\xe9", 95)) + file("latin-out", late(b"\xe9", 96))
        + file("first", [b"a;b", b"1;2"]) + file("third", [b"title", b"", b"a;b"]) + file("none", [b"a,b"] * 9)
        + file("blank", [b""] * 4095 + [b";"]) + file("blank-out", [b""] * 4096 + [b";"])
    )
    return spark.createDataFrame(rows, LINES)


def test_delimiter_by_the_first_4096_characters(lines):
    got = {r.path: r.load_delimiter for r in rf.csv_dialect_profile(lines).collect()}
    semicolon = {"in", "gaps", "utf8-in", "latin-in", "first", "third", "blank"}
    assert got == {p: ";" if p in semicolon else "," for p in (r.path for r in lines.select("path").distinct().collect())}


def unlimited_windows(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [a for a, b in zip(plan, plan[1:], strict=False) if re.search(r"[-:] Window \[", a) and "WindowGroupLimit" not in b]


def test_dialects_need_only_the_heads_of_files(lines):
    assert not unlimited_windows(rf.csv_dialect_profile(lines))


def test_classifying_needs_only_the_heads_of_files(spark, lines):
    item = b"Item do Fechamento de Contas;Valor"
    more = spark.createDataFrame(
        file("package", [item, b"x;1", b"Pacote A;1", b"Produto B;1"]) + file("stopped", [item, b"x;1", b" ", b"Produto B;1"])
        + file("stock", [b"Estoque;Posicao", b"1;2"]) + file("101st", [item, *[b"x;1"] * 100, b"Produto B;1"]), LINES)
    paths = more.select("path", "path").distinct().toDF("path", "file_name")
    found = classify.classify_by_name_or_content(paths, lines.union(more))
    assert not unlimited_windows(found)
    assert {r.path: r.feed for r in found.collect()} == {"package": classify.PACKAGES, "stopped": None, "stock": classify.DAILY_STOCK, "101st": None}


def test_lines_of_a_long_restated_file_are_dealt_out(spark):
    path, at = "/landing/historico/long.csv", dt.datetime(2026, 6, 10, 6)
    # Made-up text that doesn't compress, all of it in one partition.
    text = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(i)), 256) for i in "abcd"])
    lines = spark.range(0, 40_000, 1, 1).select(F.lit(path).alias("path"), F.lit("").alias("sheet"), F.col("id").alias("line_no"), text.cast("binary").alias("line"))
    listing = spark.createDataFrame([(at, None, path, "long.csv", at, 9, False)], SCHEMAS["landed_files"])
    run = FeedRun(spark, "", tables=Tables(spark, "").replaced(report_lines=lines, landed_files=listing))
    parts = [r["count"] for r in run.restated.lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 40_000
    assert max(parts) <= 20_000
