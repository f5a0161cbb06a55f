"""Whitened embeddings against numpy's decomposition, and their exact parts against Python's integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from matchtrip.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def _whiten(spark, vectors):
    return whitening.whiten(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)).collect()


def test_components_equal_those_of_numpy(spark):
    random = np.random.default_rng(3)
    kept = (random.normal(size=(200, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [0.0] * 11]
    rows = _whiten(spark, kept + kept[:5] + odd)
    x = np.floor(1024 * np.array(kept + kept[:5], dtype=np.float64)).astype(int) + 100000
    n, far = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(far.T @ far / n**3)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = far / n @ axes / np.sqrt(values)
    got = np.zeros((n, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == int((far[r.vec_id] ** 2).sum())
        assert r.explained == pytest.approx(values[r.component - 1] * n**3 / (far**2).sum())
    assert len(rows) == 8 * n and rows[0].identity_error < 1e-12
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9


def test_equal_eigenvalues_and_missing_variance(spark):
    corners = [[s if i == k else 0.0 for i in range(4)] + [7.0] for k in range(4) for s in (-1.0, 1.0)]
    rows = _whiten(spark, corners)
    got = np.zeros((8, 4))
    for r in rows:  # four equal eigenvalues, and a dimension without variance
        got[r.vec_id, r.component - 1] = r.whitened
    assert len(rows) == 32 and np.abs(got.T @ got / 8 - np.eye(4)).max() < 1e-12
    assert {r.explained for r in rows} == {0.25}
    assert _whiten(spark, []) == _whiten(spark, [None, [1.0, 2.0]]) == _whiten(spark, [[1.0, 2.0]] * 3) == []


def test_exact_arithmetic():
    random = np.random.default_rng(5)
    large = random.integers(-(2**52), 2**52, (30, 4))
    assert (whitening.exact_products(large) == large.astype(object).T @ large.astype(object)).all()
    # (x - 2)(x - 2)(x - 5) from a matrix whose column below the diagonal starts with a zero
    matrix = np.array([[2, 0, 0], [0, 2, 0], [0, 0, 5]], dtype=object)
    moduli = np.array(whitening.primes(2))
    assert moduli.tolist() == [2147483647, 2147483629]
    assert ((whitening.polynomials_modulo(matrix, moduli) - [-20, 24, -9, 1]) % moduli[:, None] == 0).all()
    assert [round(float(r), 9) for r in whitening.largest_roots([-20, 24, -9, 1], 8, 10)] == [5, 2, 2]
