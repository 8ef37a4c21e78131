"""Whitened components against a general eigenvalue routine, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ordermart.llm.whitening import counted, leading_components, whitened


@pytest.mark.parametrize("values", [[9, 5, 2, 1, 0.5, 0.1], [4, 4, 4, 1, 1, 0], [3, 3 - 1e-9, 3 - 2e-9, 1, 0, 0], [1] * 6, [7, 0, 0, 0, 0, 0], [2]])
def test_components_of_known_matrices(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    for matrix in (np.diag(np.array(values, float)), turn * values @ turn.T):
        found, vectors = leading_components(matrix, 4)
        wanted = [v for v in values[:4] if v > 1e-9]
        assert np.allclose(found, wanted, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_large_matrix():
    a = np.random.default_rng(2).standard_normal((150, 300))
    found, vectors = leading_components(a @ a.T, 10)
    values, exact = np.linalg.eigh(a @ a.T)
    assert np.allclose(found, values[::-1][:10], rtol=1e-12)
    assert np.allclose(np.abs((vectors * exact[:, ::-1][:, :10]).sum(0)), 1, atol=1e-12)


def test_rows_equal_a_direct_calculation(spark):
    rng = np.random.default_rng(4)
    good = [[float(v) for v in r] for r in rng.standard_normal((60, 5)) * [5, 3, 2, 1, 0.5]]
    good += [good[0], good[0]]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf"), 1.0, 1.0, 1.0, 1.0], [1e30] * 5, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, n string")
    found = whitened(rows.select("vec_id", counted("embedding").alias("x"), "n"), 3).collect()
    x = np.floor(np.array(good) * 256)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in range(len(good)) for c in (1, 2, 3)} and len(found) == 3 * len(good)
    signs = {}
    for r in found:
        k = r.component - 1
        wanted = (x[r.vec_id] - total / n) @ vectors[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(wanted * r.whitened))
        assert np.isclose(r.whitened, sign * wanted, atol=1e-10)
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - total) ** 2).sum()))
        assert np.isclose(r.explained, values[k] / values.sum()) and 0 <= r.identity_error < 1e-10


def test_no_variance(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, None)], "vec_id long, x array<long>")
    assert whitened(rows).count() == 0
    assert whitened(rows.where("false")).count() == 0
