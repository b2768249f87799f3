"""The language model: exact counts, probabilities that add up to one, and better held-out scores than word
frequencies alone. All texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedwatch.llm import language_model
from feedwatch.llm.language_model import Model, _coded, score, train


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Two invented languages, each with its own words and endings."""
    rng = np.random.default_rng(8)
    out = []
    for i in range(1200):
        words = [f"{'ab'[i % 2]}{n}{('en', 'os')[i % 2]}" for n in np.minimum(rng.zipf(1.3, 60), 50_000)]
        out.append(" ".join(words))
    return [*out, None, "", "Á  A1en\x0bB2os\n", "new words only", "A1en " * 30_000]


@pytest.mark.parametrize("sent", [language_model.SENT_WORDS, 500])
def test_scores(spark, monkeypatch, texts, sent):
    monkeypatch.setattr(language_model, "SENT_WORDS", sent)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    model = train(docs.filter("doc_id % 4 > 0"))
    got = {r.id: r for r in score(docs, model).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total = math.log10(sum(count.values()) + len(count) + 1)
    assert model.vocabulary.tokens == sum(count.values()) and len(got) == len(texts)
    for i, t in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(w in count for w in t))
        assert got[i].base_score == pytest.approx(sum(math.log10(count[w] + 1) - total for w in t))
        assert got[i].score < 0
    held_out = range(0, 1200, 4)
    assert sum(got[i].score - got[i].base_score for i in held_out) / sum(got[i].n_tokens for i in held_out) > 0.05


def test_probabilities_add_up_to_one(spark, texts):
    v = train(spark.createDataFrame([(t,) for t in texts[:300]], "text string")).vocabulary
    model = Model(v)
    model.train(_coded(pa.array(texts[:300]), v).outputs, 0.1)
    before = _coded(pa.array(["a1en a2en"]), v).outputs[: language_model.CONTEXT + 2]
    each = [10 ** model.log10_probabilities(np.append(before, k))[-1] for k in range(len(v.frequency))]
    assert sum(each) == pytest.approx(1, abs=1e-5)
    # Within an ending: all its words by their count and one, and one unknown word.
    assert (v.ending_tokens >= v.ending_words).all() and v.ending_words.sum() + v.own == v.distinct


def test_without_training_texts(spark):
    schema = "doc_id long, text string"
    model = train(spark.createDataFrame([], schema))
    got = score(spark.createDataFrame([(1, "some text"), (2, None)], schema), model).collect()
    assert sorted((r.id, r.n_tokens, r.n_known, r.base_score) for r in got) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert all(r.score < 0 for r in got)
    assert score(spark.createDataFrame([], schema), model).count() == 0
