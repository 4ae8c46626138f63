"""Whitening and neighbour search against dense linear algebra and full comparison.

The vectors are made up for the tests, some of them deliberately broken.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgekit.llm import nearest, whitening

NAN, INF = float("nan"), float("inf")
BROKEN = [None, [], [NAN] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [INF] + [0.0] * 5, [1.0, 2.0]]
SCHEMA = "vec_id long, embedding array<float>, score string, key string"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "made up", "made up") for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def some_vectors(n, seed=1):
    draw = np.random.default_rng(seed)
    return (draw.standard_normal((n, 6)) * [5, 3, 2, 1, 1, 0.5] + 0.3).astype(np.float32)


@pytest.mark.parametrize(
    "matrix",
    [
        np.diag([5.0, 5, 5, 2, 1, 1, 0, 0]),
        np.ones((5, 5)),
        np.cov(np.random.default_rng(3).standard_normal((30, 200))),
        np.cov(np.random.default_rng(3).standard_normal((8, 4))),
        np.diag([1.0, 1 - 1e-9, 1e-6]),
        np.zeros((3, 3)),
    ],
)
def test_leading_eigenpairs(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(16, (expected > 1e-12).sum())
    assert np.allclose(values, expected[: len(values)], rtol=0, atol=1e-13 * max(1, expected[0]))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-7)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_eigenvalue_counts():
    draw = np.random.default_rng(5)
    for size in (1, 2, 7, 20):
        a = draw.standard_normal((size, size))
        a = a + a.T
        np.fill_diagonal(a, 0)  # forces 2 x 2 pivots
        values = np.linalg.eigvalsh(a)
        for shift in (0.0, *((values[1:] + values[:-1]) / 2)):
            assert whitening.eigenvalues_above(a, shift) == (values > shift).sum()


def test_whitening_matches_dense_algebra(spark):
    vectors = some_vectors(300)
    copies = [vectors[7]] * 200  # a third of all rows
    rows = whitening.whitened_vectors(table(spark, [*vectors, *copies, *BROKEN])).collect()
    x = np.floor(64 * np.vstack([vectors, copies]).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(rows) == 500 * 6
    got = np.zeros((500, 6))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)


def test_whitening_without_variance(spark):
    for vectors in ([], BROKEN[:5], [[1, 2, 3]] * 4):
        result = whitening.whitened_vectors(table(spark, vectors))
        assert result.count() == 0 and result.columns[:3] == ["vec_id", "component", "n"]


def full_comparison(vectors, ids, asked, k):
    """Neighbours by comparing everything, equal rows once, scored entry by entry."""
    found = []
    for i in asked:
        scored = {}
        for j, v in zip(ids, vectors):
            if j != ids[i] and np.any(v):
                score = 0.0
                for a, b in zip(vectors[i].tolist(), v.tolist()):
                    score += a * b
                scored[j, score] = None
        best = sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]
        found += [(ids[i], rank, j, score) for rank, (j, score) in enumerate(best, 1)]
    return sorted(found)


def test_search_of_all_leaves_is_exact(spark):
    vectors = np.vstack([some_vectors(900), np.zeros((1, 6), np.float32), some_vectors(60)])
    vectors = np.vstack([vectors, np.repeat(vectors[5:6], 500, axis=0), vectors[20:30]])
    ids = [*range(len(vectors) - 10), *range(20, 30)]  # the last ten rows repeat earlier ones
    rows = table(spark, [*vectors, *BROKEN], [*ids, *range(5000, 5000 + len(BROKEN))])
    found = nearest.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=7, recall=1.1)
    asked = [i for i, key in enumerate(ids[:-10]) if key % 20 == 0 and np.any(vectors[i])]
    assert sorted(map(tuple, found.collect())) == full_comparison(vectors.astype(float), ids, asked, 7)


def test_search_reaches_its_recall(spark):
    vectors = some_vectors(4000, seed=2)
    found = nearest.nearest_neighbours(table(spark, vectors), F.col("vec_id") % 20 == 0, k=10, recall=0.9)
    expected = full_comparison(vectors.astype(float), range(4000), range(0, 4000, 20), 10)
    pairs = {(r.query_id, r.vec_id) for r in found.collect()}
    assert len(pairs) == 2000
    assert len(pairs & {(q, v) for q, _, v, _ in expected}) >= 0.9 * 2000


def test_search_with_few_rows(spark):
    assert nearest.nearest_neighbours(table(spark, BROKEN[:5]), F.lit(True)).count() == 0
    few = table(spark, [[1, 0], [0, 1], [2, 2]])
    assert nearest.nearest_neighbours(few, F.lit(False)).count() == 0
    found = nearest.nearest_neighbours(few, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 2, 2.0), (2, 1, 0.0)]


def test_leaves_are_packed_and_split():
    first, parts = nearest._blocks(np.array([3, 4, 5, 25, 1, 0, 9]), 10)
    assert first.tolist() == [0, 0, 1, 2, 5, 5, 5]
    assert parts.tolist() == [1, 1, 1, 3, 1, 1, 1]
