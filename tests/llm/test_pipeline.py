"""The stages of the corpus pipeline, each on its own input. All texts are made up for the tests."""

import numpy as np
import pytest

import corpus_pipeline
from feedwatch.config import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts in two alphabets, with a copy, a null, an empty text, a row that stands twice, and one without an id."""
    rng = np.random.default_rng(8)

    def prose(letters: str, n: int = 60) -> str:
        return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))

    out = [(i, prose("abcde" if i % 2 else "fghij"), "xx" if i % 2 else "yy", f"s{i % 3}", 1) for i in range(300)]
    return [*out, (300, out[7][1].upper(), "xx", "s1", 1), (301, None, None, None, None), (302, "", None, "s1", 0), out[9], (None, prose("abcde"), None, "s2", 1)]


def stage(spark, name, rows, folder=""):
    docs = spark.createDataFrame(rows, DOCS)
    got = STAGES[name](spark, docs, folder)
    if name != "tokens":
        assert got.columns == docs.columns
    return [tuple(r) for r in got.collect()]


def benchmark_folder(spark, texts) -> str:
    folder = new_work_dir(spark, "pipeline-test")
    spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_texts_without_a_language_go(spark, rows):
    got = stage(spark, "language", rows)
    assert sorted(map(repr, got)) == sorted(repr(r) for r in rows if r[1])


def test_one_of_each_group_stays(spark, rows):
    got = stage(spark, "near_duplicates", rows)
    assert sorted(map(repr, got)) == sorted(repr(r) for r in [*rows[:300], *rows[301:303], rows[304]])


def test_documents_with_benchmark_text_go(spark, rows):
    folder = benchmark_folder(spark, [" ".join(rows[4][1].split()[20:35]), None, ""])
    got = stage(spark, "benchmark", rows, folder)
    assert sorted(map(repr, got)) == sorted(repr(r) for r in rows if r[0] != 4)


def test_mixing_repeats_whole_rows(spark, rows):
    got = stage(spark, "mix", rows)
    assert set(got) <= set(rows) and {r[3] for r in got} >= {"s0", "s1", "s2"}


def test_tokens_of_all_documents(spark, rows):
    got = sorted(stage(spark, "tokens", rows[:303]))
    assert [r[0] for r in got] == list(range(303)) and [r[2] for r in got[301:]] == [1, 1]
    assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got[:-1])]).tolist()


def test_stages_of_an_empty_table(spark):
    folder = benchmark_folder(spark, ["one two three"])
    assert {name: stage(spark, name, [], folder) for name in STAGES} == {name: [] for name in STAGES}
