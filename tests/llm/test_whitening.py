"""Whitening against numpy's eigenvectors and exact integers."""

from __future__ import annotations

import numpy as np

from marketpanel.llm import whitening


def test_components_equal_eigenvectors():
    rng = np.random.default_rng(2)
    for size, rank in ((7, 7), (12, 5), (1, 1), (64, 64)):
        root = rng.standard_normal((size, rank)) * np.geomspace(1, 1e-3, rank)
        matrix = root @ root.T
        variances, directions = whitening.principal_components(matrix)
        assert len(variances) == rank
        np.testing.assert_allclose(variances, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6)
        np.testing.assert_allclose((directions * variances) @ directions.T, matrix, atol=1e-12)
        np.testing.assert_allclose(directions.T @ directions, np.eye(rank), atol=1e-9)


def test_whitened_vectors_equal_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    vectors[100:200] = vectors[0]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * 5 + [None], [nan] * 6, [inf] * 6, [1.0] * 5, [1e30] * 6]
    rows = [(k, v.tolist(), 1, 2) for k, v in enumerate(vectors)] + [(1000 + k, v, 1, 2) for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, component int").repartition(7)
    found = whitening.whitened_vectors(table, components=4).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    n, totals = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert sorted(zip(found.vec_id, found.component, strict=True)) == [(k, c) for k in range(n) for c in range(1, 5)]
    assert (found.n == n).all() and found.identity_error.max() < 1e-9
    found = found.sort_values(["vec_id", "component"])
    assert found.deviation[found.component == 1].tolist() == ((n * x - totals) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(found.explained[:4], variances[::-1][:4] / variances.sum(), rtol=1e-9)
    white = found.whitened.to_numpy().reshape(n, 4)
    expected = (x - totals / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    np.testing.assert_allclose(np.abs(white), np.abs(expected), atol=1e-7)
    np.testing.assert_allclose(white.T @ white / n, np.eye(4), atol=1e-9)


def test_too_few_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whitening.whitened_vectors(same).count() == 0
    assert whitening.whitened_vectors(same.limit(0)).columns == whitening.whitened_vectors(same).columns
