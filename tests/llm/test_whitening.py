"""Whitening against NumPy's eigenvectors and exact integer sums."""

import numpy as np
import pytest

from shopsight.llm.whitening import fit_whitening, fixed_point, orthogonal_columns, pivoted_cholesky, whitened


def test_factor_and_rotation_give_eigenvectors():
    draw = np.random.default_rng(1)
    for size, rank in ((1, 1), (6, 6), (20, 7), (5, 0)):
        part = draw.normal(size=(size, rank)) * 10.0 ** -np.arange(rank)
        scatter = part @ part.T
        factor = pivoted_cholesky(scatter)
        assert np.allclose(factor @ factor.T, scatter, atol=1e-13)
        turned = orthogonal_columns(factor)
        values = np.sort((turned**2).sum(axis=0))[::-1]
        want = np.linalg.eigvalsh(scatter)[::-1]
        assert np.allclose(values, want[: len(values)], rtol=1e-9, atol=1e-14) and np.allclose(want[len(values) :], 0, atol=1e-12)
        products = turned.T @ turned
        assert np.allclose(products, np.diag(np.diag(products)), atol=1e-13)


@pytest.mark.parametrize("dimensions,most", [(5, 16), (24, 16)])
def test_whitened_vectors(spark, dimensions, most):
    draw = np.random.default_rng(2)
    rows = (draw.normal(size=(400, dimensions)) * np.linspace(1, 3, dimensions)).astype(np.float32)
    rows[:, 1] = rows[:, 0] * 0.5 + rows[:, 1]
    rows[300:] = rows[:100]
    data = [(i, [float(v) for v in x], 0) for i, x in enumerate(rows)]
    odd = [None, [], [1.0, 2.0], [None, *data[0][1][1:]], [float("nan"), *data[0][1][1:]], [float("-inf"), *data[0][1][1:]]]
    frame = spark.createDataFrame(data + [(900 + i, x, 0) for i, x in enumerate(odd)], "vec_id bigint, embedding array<float>, component int")
    points = fixed_point(frame, "embedding", 64, 1_000_000)
    got = {(r.vec_id, r.component): r for r in whitened(points, fit_whitening(points, most=most)).collect()}
    k = min(most, dimensions)
    assert set(got) == {(i, c) for i in range(len(rows)) for c in range(1, k + 1)}
    x = np.floor(64 * rows.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert n == 300
    values, vectors = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    for c in range(k):
        want = (x - sums / n) @ vectors[:, c] / np.sqrt(values[c])
        found = np.array([got[i, c + 1].whitened for i in range(len(rows))])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-6
    for (i, c), r in got.items():
        assert r.n == n and r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], sums))
        assert abs(r.explained - values[c - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_vectors_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id bigint, embedding array<double>")
    points = fixed_point(frame, "embedding", 64, 0)
    assert whitened(points, fit_whitening(points)).count() == 0
    none = points.where("false")
    assert fit_whitening(none) is None and whitened(none, None).count() == 0
    far = fixed_point(spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "vec_id bigint, embedding array<double>"), "embedding", 64, 7)
    assert [r.point for r in far.orderBy("vec_id").collect()] == [[2**46 + 7, -(2**46) + 7], [7, 7]]
    assert {r.deviation for r in whitened(far, fit_whitening(far)).collect()} == {None}
