"""The training-data operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests. Each table has odd rows: nulls, empty and
very long texts, repeated rows, and columns whose names clash with those of a result."""


import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwatch.config import new_work_dir
from feedwatch.llm import (decontaminate, id_coder, jobs, language_id, line_dedup, mixing, near_dedup, quality,
                           token_files, vector_search, warc)

RNG = np.random.default_rng(4)
WORDS = ["".join(RNG.choice(list("abcdefghij"), RNG.integers(2, 9))) for _ in range(3000)]
DOCS = "doc_id long, text string, lang string, source string, start long"


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    base, passage = prose(300), prose(60)
    edited = base.split()
    edited[50], edited[200] = "changed", "again"
    rows = [base, base.upper(), " ".join(edited), prose(40) + " " + passage + " " + prose(30), prose(70) + "\n" + passage, prose(20_000),
            prose(3), None, "", "  ", prose(80)]
    out = [(i, t, "en", f"s{i % 3}", 7) for i, t in enumerate(rows)]
    return [*out, out[10], (None, prose(60), None, None, None)]


def test_near_duplicates(spark, texts):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(spark.createDataFrame(texts, DOCS)).collect()}
    assert [got[i].component_id for i in range(11)] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 9, 10]
    assert [got[i].n_shingles for i in (0, 6, 7, 8)] == [296, 1, 0, 0]
    kept = near_dedup.without_near_duplicates(spark.createDataFrame(texts, DOCS))
    assert sorted(r.doc_id for r in kept.filter("doc_id IS NOT NULL").collect()) == [0, 3, 4, 5, 6, 7, 8, 9, 10]
    assert kept.columns == ["doc_id", "text", "lang", "source", "start"]


def test_near_duplicates_meet_through_an_original_in_another_partition(spark):
    base, rng = prose(400).split(), np.random.default_rng(1)
    copies = []
    for i in range(1200):  # each edited in other places: 0.88 like the original, 0.78 like each other
        words = list(base)
        for place in rng.choice(80, 5, replace=False) * 5:
            words[place] = f"new{i}"
        copies.append((i, " ".join(words)))
    rows = [*copies, (5000, " ".join(base))]
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(got) == 1201 and {r.component_id for r in got} == {0}


def test_benchmark_overlap_is_exact(spark, texts):
    passage = texts[3][1].split()[45:70]
    items = [(1, " ".join(passage)), (2, texts[6][1]), (3, None), (4, ""), (None, prose(12)), (5, prose(30))]
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in
           decontaminate.benchmark_overlap(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got[3] == (130, 25, ["1"]) and got[4] == (130, 25, ["1"]) and got[6] == (3, 3, ["2"]) and got[7] == (0, 0, [])
    assert got[0][1] == 0
    left = decontaminate.without_benchmark_text(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert left.count() == len(texts) - 3


@pytest.mark.parametrize("ids", [[0], [5] * 70_000, list(range(3000)), RNG.zipf(1.3, 50_000).clip(0, 49_000).tolist()])
def test_id_blocks(ids):
    block = id_coder.encode_block(np.array(ids))
    back, end = id_coder.decode_block(block)
    assert back.tolist() == ids and end == len(block)
    with pytest.raises(ValueError):
        id_coder.decode_block(block[:-1] + bytes([block[-1] ^ 1]))


def test_token_files(spark, texts):
    path = jobs.word_tokenizer()
    rows = [*texts, (20, "It's <|endoftext|>, 你好。  x.", None, None, None)]
    files = token_files.write_token_files(spark.createDataFrame(rows, DOCS), new_work_dir(spark, "ids"), path, 2)
    got = sorted((r.start, r.id, bytes(r.ids)) for r in token_files.read_token_files(files).collect())
    tokenizer, start = token_files.Tokenizer.from_file(path), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for (at, doc, data), row in zip(got, ordered, strict=True):
        want = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2]
        assert (at, doc, np.frombuffer(data, "<u4").tolist()) == (start, row[0], want)
        start += len(want)


def test_files_are_read_by_many_tasks(spark):
    docs = spark.createDataFrame([(i, prose(20)) for i in range(4000)], "doc_id long, text string").repartition(8)
    files = token_files.write_token_files(docs, new_work_dir(spark, "ids"), jobs.word_tokenizer(), 2)
    read = token_files.read_token_files(files)
    assert read.select(F.spark_partition_id()).distinct().count() == files.count()
    archives = warc.write_archives(spark.createDataFrame([(i, "u", prose(50)) for i in range(500)], "page_id long, url string, html string"), new_work_dir(spark, "warc"))
    assert warc.read_archives(archives, range_bytes=5000).select(F.spark_partition_id()).distinct().count() > 3


def test_token_ids_of_letters_that_change_with_their_marks():
    path = jobs.word_tokenizer()
    texts = ["\u0130stanbul is large", "plain words", "D\u0130YARBAKIR", "H\u0331anukkah T\u0308 and", None, "", "more, words.", "\u0399\u0308\u0301 A\u0301"]
    ids, sizes = token_files.token_ids(pa.array(texts), path)
    want = [token_files.Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == [len(x) for x in want]


def test_archives(spark):
    html = ["<p>" + prose(80) + "</p>", "short", None, "x" * 3_000_000]
    rows = [(3, "http://a/ü b", html[0]), (1, None, html[0]), (2, "u", html[1]), (4, "u", html[1]), (5, "u", None), (6, "u", html[3])]
    files = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), new_work_dir(spark, "warc"))
    got = {int(r.record_id): r for r in warc.read_archives(files, range_bytes=300).collect()}
    assert len(got) == 6
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if i in (1, 2, 3, 4)} == {
        1: ("response", None), 3: ("revisit", "1"), 2: ("response", None), 4: ("response", None)}
    assert bytes(got[6].payload).decode() == html[3] and got[5].payload_bytes == 0 and got[3].payload_bytes == len(html[0])


def test_nearest_vectors(spark):
    x = RNG.normal(size=(1500, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1500, x[0].tolist()), (1501, [0.0] * 8), (1502, None), (1503, [float("nan")] * 8), (0, x[0].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, df.filter("vec_id % 50 = 0")).toPandas()
    unit = np.vstack([x, x[:1]]) / np.linalg.norm(np.vstack([x, x[:1]]), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1501, 50):
        likeness = unit @ unit[q]
        likeness[q] = -2
        hits += len(set(np.argsort(-likeness, kind="stable")[:5]) & set(got[got.query_id == q]["id"]))
    assert hits >= 0.9 * 5 * 31 and (got.groupby("query_id").size() == 5).all()


def test_nearest_vectors_among_many_lists(spark):
    x = np.random.default_rng(2).normal(size=(160_000, 64)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = pa.table({"vec_id": np.arange(len(x)), "embedding": pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), 64).cast(pa.list_(pa.float32()))})
    path = f"{new_work_dir(spark, 'vectors')}/vectors"
    spark.createDataFrame(rows).write.parquet(path)
    df = spark.read.parquet(path)
    got = vector_search.nearest(df, df.filter("vec_id % 800 = 0")).toPandas().groupby("query_id")["id"].agg(set)
    likeness = x[::800] @ x.T
    likeness[np.arange(200), np.arange(200) * 800] = -2
    best = np.argpartition(-likeness, 5, axis=1)[:, :5]
    assert np.mean([len(got[q * 800] & set(best[q])) / 5 for q in range(200)]) > 0.9


def test_queries_read_on_until_lists_hold_enough_vectors(spark, monkeypatch):
    """One vector far from all others is alone in its list; and lists are split by vectors and by queries."""
    monkeypatch.setattr(vector_search, "LIST_SIZE", 20)
    monkeypatch.setattr(vector_search, "READ_RATIO", 1.0)
    monkeypatch.setattr(vector_search, "PART", 16)
    x = np.random.default_rng(6).normal(size=(400, 6)) * 0.1 + np.eye(6)[0]
    x[0] = -np.eye(6)[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(df, df).toPandas()
    assert len(got) == 400 * 5 and not got.duplicated(["query_id", "id"]).any() and (got.query_id != got.id).all()


def test_language_and_quality(spark):
    kinds = {"xx": "abcde", "yy": "fghij"}
    make = lambda letters: " ".join("".join(RNG.choice(list(letters), 5)) for _ in range(40))
    rows = [(i, make(kinds[k]), k) for i, k in enumerate(["xx", "yy"] * 150)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", "xx"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(df.filter("doc_id % 4 <> 2"))
    got = {r.doc_id: (r.lang, r.lang_pred, r.score) for r in language_id.identify(df, model).collect()}
    assert np.mean([got[i][0] == got[i][1] for i in range(2, 300, 4)]) > 0.97
    assert got[900][1:] == got[901][1:] == got[902][1:] == ("und", 0.0)
    assert language_id.known_languages(df, model).columns == df.columns
    labelled = df.filter("doc_id < 900").withColumn("quality", (F.col("lang") == "xx").cast("int"))
    judge = quality.train(labelled.filter("doc_id % 4 <> 2"))
    scores = {r.doc_id: r.score for r in quality.score(df, judge).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 0) for i in range(1, 300, 4)]) > 0.95 and 0 <= scores[900] == scores[902] <= 1
    assert quality.score(df, None).filter("score <> 0.5").count() == 0


def test_mix_keeps_every_document(spark):
    rows = [(i, prose(30), "big" if i % 10 else f"small{i % 3}") for i in range(600)] + [(600, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df).toPandas()
    assert set(mixed[mixed.mix_epoch == 1].doc_id) == set(range(601))
    tokens = mixed.groupby(mixed.source.fillna("-")).mix_tokens.sum()
    before = mixed[mixed.mix_epoch == 1].groupby(mixed.source.fillna("-")).mix_tokens.sum()
    assert tokens["big"] / tokens.sum() < before["big"] / before.sum()


def test_boilerplate_lines(spark):
    line = "All rights reserved"
    rows = [(i, f"{prose(5)}\n {line} \nonly {i}", f"site{i}") for i in range(15)] + [(15, line, None), (16, None, "site1"), (17, "", "site2")]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].lines_removed == 1 and line not in got[i].text and f"only {i}" in got[i].text for i in range(15))
    assert got[15].text == "" and got[16].text is None and got[17].text == ""
