"""Whitening against numpy's eigenvectors, on small rows made up here."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.llm.whitening import apply_whitening, fit_whitening, identity_error, main_axes, orthogonal_columns, pivoted_cholesky

SCHEMA = "vec_id long, embedding array<float>, label int, n int, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2, "w") for i, v in vectors], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    mixed = rng.normal(0, 0.2, (300, 7)) @ rng.normal(0, 1, (7, 7)) + 3
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(mixed.astype(np.float32))]
    return rows + [rows[4], rows[4], (None, rows[5][1])]


def test_axes_and_deviations_equal_numpy(spark, vectors):
    odd = [(900, None), (901, []), (902, [None] + [0.0] * 6), (903, [float("nan")] * 7), (904, [float("inf")] * 7), (905, [1.0])]
    rows = table(spark, vectors + odd)
    model = fit_whitening(rows, components=4)
    x = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n = len(x)
    gap = n * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(gap.T @ gap / n ** 3)
    assert model.n == n and np.allclose(model.variances, values[::-1][:4], rtol=1e-10)
    assert np.isclose(model.total_variance, values.sum(), rtol=1e-12)
    want = {(i, d): w for (i, _), d, w in zip(vectors, (gap ** 2).sum(axis=1).tolist(), gap / n @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))}
    got = apply_whitening(rows, model).collect()
    assert len(got) == n and {(r.vec_id, int(r.deviation)) for r in got} == set(want)
    assert all(np.allclose(np.abs(r.whitened), np.abs(want[r.vec_id, int(r.deviation)]), atol=1e-9) for r in got)
    assert identity_error(rows, model) < 1e-10


def test_few_equal_and_missing_vectors(spark):
    assert fit_whitening(table(spark, [])) is None
    assert fit_whitening(table(spark, [(1, None), (2, [])])) is None
    same = table(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])])
    model = fit_whitening(same)
    assert len(model.variances) == 0 and identity_error(same, model) == 0
    assert [(int(r.deviation), r.whitened) for r in apply_whitening(same, model).collect()] == [(0, []), (0, [])]
    line = table(spark, [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)])
    model = fit_whitening(line)
    assert len(model.variances) == 1 and np.allclose(np.abs(model.axes[:, 0]), np.array([1, 2, 0]) / 5 ** 0.5)


def test_huge_entries_stay_defined(spark):
    rows = table(spark, [(1, [3e38, 1.0]), (2, [-3e38, 2.0]), (3, [0.0, 3.0])])
    model = fit_whitening(rows)
    got = {r.vec_id: r for r in apply_whitening(rows, model).collect()}
    assert len(got) == 3 and np.isfinite([r.whitened for r in got.values()]).all()
    top = 3 * (2 ** 49 + 100_000) - 300_000
    assert int(got[1].deviation) == top ** 2 + (3 * 1024 - 6 * 1024) ** 2


def test_factor_and_rotations():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (6, 6), (9, 4), (30, 30)):
        half = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-4, 4, rank)
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, atol=1e-9 * np.abs(matrix).max())
        turned = orthogonal_columns(factor)
        products = turned.T @ turned
        lengths = np.sqrt(np.diag(products))
        assert (np.abs(products - np.diag(np.diag(products))) <= 1e-13 * np.outer(lengths, lengths)).all()
        values, axes = main_axes(matrix)
        assert (np.diff(values) <= 0).all() and np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
