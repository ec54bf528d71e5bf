"""Whitening and its solver against numpy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from tidemark.llm import whitening
from tidemark.llm.singular_values import right_singular_vectors

rng = np.random.default_rng(7)
Q = np.linalg.qr(rng.normal(size=(12, 12)))[0]


@pytest.mark.parametrize(
    "matrix",
    [
        rng.normal(size=(1, 1)),
        rng.normal(size=(40, 40)),
        np.eye(12),
        Q @ np.diag([5.0] * 4 + [4.0] * 4 + [1.0] * 4) @ Q.T,
        Q @ np.diag(1 + 1e-9 * np.arange(12)) @ Q.T,
        rng.normal(size=(12, 3)) @ rng.normal(size=(3, 12)),
        np.diag([0.0, 2.0, 0.0, 1.0]),
        np.zeros((3, 3)),
    ],
    ids=["one", "random", "identity", "ties", "near ties", "low rank", "zero columns", "zero"],
)
def test_singular_vectors_match_numpy(matrix):
    values, vectors = right_singular_vectors(matrix, 16)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    expected = expected[expected > 1e-20 * max(expected[0], 1e-300)][:16]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-11)


def test_packed_vectors_keep_their_numbers():
    steps = np.array([[0, -1], [127, -128], [128, 0], [-129, 0], [1 << 20, 5], [-(1 << 40), 7]])
    packed = whitening.pack(steps)
    assert [len(b) for b in packed] == [2, 2, 4, 4, 8, 16]
    assert (whitening.unpack(whitening.pa.array(packed), 2) == steps).all()


def test_whitening_matches_eigenvectors_over_distinct_vectors(spark):
    vectors = (rng.normal(size=(80, 5)) * [3, 2, 1, 0.5, 0] + 1000).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "kept") for i, v in enumerate(vectors + odd + vectors[:1] * 30)] + [(None, vectors[1], "kept")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(7)
    result, fit, error = whitening.whiten(table)
    got = result.collect()
    assert sorted(r.vec_id for r in got if r.vec_id is not None) == [*range(80), *range(86, 116)] and len(got) == 111

    x = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:4], directions[:, ::-1][:, :4]
    assert fit.n == n and np.allclose(fit.variances, variances) and np.isclose(fit.total_variance, variances.sum())
    assert error < 1e-9
    for row in got:
        if row.vec_id is not None and row.vec_id < 80:
            steps = x[row.vec_id]
            assert row.deviation == sum(int(d) ** 2 for d in n * steps - sums)
            assert np.allclose(np.abs(row.whitened), np.abs((steps - sums / n) @ directions / np.sqrt(variances)), atol=1e-8)


def test_whitening_without_variance_gives_no_coordinates(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema))[0].count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))[0].collect()
    assert [(r.whitened, r.deviation) for r in same] == [([], 0)] * 2
