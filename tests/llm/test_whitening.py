"""Whitened vectors against a direct eigendecomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from feedwatch.llm.whitening import Spectra, whiten

VECTORS = "vec_id long, embedding array<double>, component string, n int"


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).integers(-90, 90, (200, 12)),
    np.random.default_rng(2).integers(-3, 3, (152, 12)) // np.arange(1, 13),  # equal and vanishing eigenvalues
    np.tile(np.arange(12), (64, 1)),
    np.eye(12, dtype=int) * 7,
])
def test_updates_give_the_scatter_matrix(rows):
    spectra = Spectra.empty(4, 12)
    for part in rows.reshape(-1, 4, 12):
        spectra.add_rows(part)
    one = spectra.combined()
    centred = rows - rows.mean(axis=0)
    q = one.vectors[0]
    assert one.n[0] == len(rows) and (one.sums[0] == rows.sum(axis=0)).all()
    np.testing.assert_allclose(q.T @ q, np.eye(12), atol=1e-12)
    np.testing.assert_allclose(q * one.values[0] @ q.T, centred.T @ centred, atol=1e-7)


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.2, (300, 6)) * np.arange(1, 7)
    good = [(i, v.tolist(), "a", 0) for i, v in enumerate([*x, x[0], x[0]])]
    odd = [(900, None, "a", 0), (901, [], "a", 0), (902, [0.1, None, 0.0, 0.0, 0.0, 0.0], "a", 0), (903, [float("nan")] * 6, "a", 0),
           (904, [float("-inf"), 0.0, 0.0, 0.0, 0.0, 0.0], None, None), (905, [1.0, 2.0], "a", 0), (None, x[1].tolist(), "a", 0)]
    got = whiten(spark.createDataFrame(good + odd, VECTORS)).toPandas().sort_values(["id", "component"])
    assert len(got) == 4 * 303 and got["id"].isna().sum() == 4
    whole = np.floor(x * 256).astype(int)
    n, sums = len(whole), whole.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    table = got["whitened"].to_numpy().reshape(-1, 4)[:300]
    expected = (whole - sums / n) @ vectors / np.sqrt(values)
    np.testing.assert_allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-9)
    assert [int(v) for v in got["deviation"].to_numpy().reshape(-1, 4)[:300, 0]] == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    assert set(got["n"]) == {300} and got["identity_error"].max() < 1e-9
    np.testing.assert_allclose(got["explained"].to_numpy()[:4], values / np.trace(np.cov(whole.T, bias=True)))


def test_without_variance_and_without_rows(spark):
    same = whiten(spark.createDataFrame([(1, [0.5, 0.5], "a", 0), (2, [0.5, 0.5], "a", 0)], VECTORS)).collect()
    assert sorted((r.id, r.component, r.n, int(r.deviation), r.whitened, r.explained) for r in same) == [
        (i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)]
    empty = whiten(spark.createDataFrame([(1, None, "a", 0)], VECTORS))
    assert empty.columns == ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"] and empty.count() == 0
