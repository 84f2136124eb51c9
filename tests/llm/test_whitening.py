"""Whitened vectors against an ordinary eigenvalue solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickwise.llm import eigen, queries
from clickwise.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<float>, n int"


@pytest.mark.parametrize("spread", [np.ones(40), np.logspace(0, -6, 40), np.r_[np.ones(6), np.zeros(34)]])
def test_components_equal_the_usual_ones(spread):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((40, 40)))[0]
    matrix = (turn * spread) @ turn.T
    values, vectors = eigen.leading_components(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:len(values)]
    assert len(values) == min(8, np.count_nonzero(spread)) and np.allclose(values, want, rtol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_inertia_counts_eigenvalues():
    m = np.random.default_rng(2).standard_normal((30, 30))
    m = m + m.T
    values = np.linalg.eigvalsh(m)
    for s in (-20.0, -3.1, 0.0, 0.7, 5.0, 20.0):
        assert eigen.count_above(*eigen.tridiagonal(m), s) == (values > s).sum()


def test_registered_job_equals_numpy(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.array([[math.floor(256 * c) for c in r.embedding] for r in rows])
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    got = queries.whitened_vectors(spark, folder).collect()
    key = lambda i, c, d, w: (i, c, d, round(abs(w), 6))
    assert sorted(key(r.vec_id, r.component, r.deviation, r.whitened) for r in got) == sorted(
        key(r.vec_id, c + 1, int(d), w[c]) for r, d, w in zip(rows, deviation, white) for c in range(4))
    for r in got:
        assert r.n == len(fit) and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)


def test_odd_vectors(spark):
    bad = [(1, None, 0), (2, [1.0, None], 0), (3, [float("nan"), 1.0], 0), (4, [float("inf"), 1.0], 0), (5, [1.0], 0), (6, [], 0)]
    good = [(None, [0.0, 0.0], 0), (7, [2.0, 0.0], 0), (7, [2.0, 0.0], 0), (8, [3e9, 0.0], 0)]
    found = whiten(spark.createDataFrame(bad + good, VECTORS)).collect()
    assert {(r.vec_id, r.component, r.n) for r in found} == {(None, 1, 3), (7, 1, 3), (8, 1, 3)} and len(found) == 4
    x = [0, 512, int(3e9 * 256)]
    assert {int(r.deviation) for r in found} == {(3 * v - sum(x)) ** 2 for v in x}
    same = spark.createDataFrame(good[1:3], VECTORS)
    assert whiten(same).count() == 0 and whiten(same.limit(0)).columns == whiten(same).columns
