"""Periodic runs against a search of every period. All texts are made up for the tests."""

import numpy as np
import pytest

from feedwatch.llm import periodic_runs
from feedwatch.llm.periodic_runs import find_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Runs by definition: for each period, stretches where words that far apart are equal."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


def _fibonacci(n: int) -> list[int]:
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b


def test_all_runs_are_found():
    rng = np.random.default_rng(5)
    cases = [_fibonacci(150), [1, 0] * 15 + [0, 1] * 15, [7] * 100, [1, 2, 3, 4, 5, 6] * 2, [9, 1, 2, 3, 4, 5, 6, 1, 2, 3, 4, 5, 6]]
    for _ in range(150):
        unit, n = rng.integers(0, 4, rng.integers(1, 40)), int(rng.integers(0, 120))
        cases += [rng.integers(0, 2, n).tolist(), np.concatenate([rng.integers(0, 3, 7), np.resize(unit, n), rng.integers(0, 3, 7)]).tolist()]
    for words in cases:
        assert [tuple(r) for r in find_runs(np.array([*words, -1])).tolist()] == every_run(words)


def test_long_texts_of_one_word_stay_cheap():
    assert find_runs(np.zeros(300_000, dtype=np.int64)).tolist() == [[0, 300_000, 1]]


@pytest.mark.parametrize("together", [1, 1 << 20])
def test_texts(spark, monkeypatch, together):
    monkeypatch.setattr(periodic_runs, "TEXT_BYTES", together)
    song = "one two three\tfour " * 4
    rows = [(1, f"so {song} end", 5), (1, f"so {song} end", 5), (2, "One one " * 6, 0), (3, None, 0), (4, "", 0), (5, " \n", 0), (6, "a a a", 0), (None, song, 0)]
    got = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    found = sorted((r.id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got)
    short = "one two three four"
    assert found == [(0, 16, [(0, 16, 4)], short), (1, 18, [(1, 16, 4)], f"so {short} end"), (1, 18, [(1, 16, 4)], f"so {short} end"),
                     (2, 12, [(0, 12, 2)], "One one"), (3, 0, [], ""), (4, 0, [], ""), (5, 0, [], ""), (6, 3, [], "a a a")]


def test_no_texts(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
