"""Whitening against a plain eigendecomposition of the covariance."""

import numpy as np
from corpora import frame

from groovelake.llm.whitening import bidiagonalise, whiten


def check(spark, rows, components=16):
    found = whiten(frame(spark, rows, "vec_id long, vector array<long>"), components).collect()
    usable = [(i, v) for i, v in rows if v is not None]
    dims = max(len(v) for _, v in usable)
    padded = [(i, [*v, *[0] * (dims - len(v))]) for i, v in usable]
    fit = np.array(sorted({tuple(v) for _, v in padded}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums).astype(float) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == kept * len(padded)
    by_key = {(r.vec_id, r.component): r for r in found}
    for c in range(kept):
        want = np.array([(n * np.array(v, dtype=object) - sums).astype(float) / n @ axes[:, c] / np.sqrt(values[c]) for _, v in padded])
        got = np.array([by_key[i, c + 1].whitened for i, _ in padded])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-6
    for i, v in padded:
        row = by_key[i, 1]
        assert row.n == n and row.deviation == sum(int(n * x - s) ** 2 for x, s in zip(v, sums, strict=True))
        assert abs(row.explained - values[0] / values.sum()) < 1e-9 and row.identity_error < 1e-9


def test_matches_eigenvectors(spark):
    chance = np.random.default_rng(3)
    shape = chance.normal(size=(20, 20)) * np.arange(1, 21)
    vectors = [[int(x) + 1_000_000 for x in row] for row in chance.normal(size=(300, 20)) @ shape]
    check(spark, [*enumerate(vectors), *[(1000 + i, vectors[7]) for i in range(50)], (2000, None)])


def test_fewer_dimensions_than_columns(spark):
    chance = np.random.default_rng(4)
    vectors = [[int(a), int(b), int(a + b), 5] for a, b in chance.integers(-90, 90, size=(40, 2)) * [3, 1]]
    check(spark, [*enumerate(vectors), (99, [7, 7])])


def test_nothing_to_fit(spark):
    for rows in ([], [(1, None)], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])], [(1, []), (2, [])]):
        assert whiten(frame(spark, rows, "vec_id long, vector array<long>")).collect() == []


def test_equal_singular_values_are_all_found():
    x = np.diag([3.0, 3, 3, 2, 2, 0, 1])
    values, axes = bidiagonalise(lambda y: x.T @ (x @ y), 7)
    assert np.allclose(values, [3, 3, 3, 2, 2, 1, 0]) and np.allclose(axes.T @ axes, np.eye(7))
    assert np.allclose(np.linalg.norm(x @ axes, axis=0), values)
