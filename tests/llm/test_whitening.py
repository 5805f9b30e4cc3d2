"""Whitened vectors against numpy's eigenvectors and exact integer sums."""

import numpy as np
from pyspark.sql import functions as F

from casewatch.llm.whitening import Whitening, fixed_point, one_sided_jacobi, pivoted_cholesky, whitened_components


def test_factor_and_rotations_give_the_eigenvectors():
    rng = np.random.default_rng(1)
    for rank, size in ((12, 12), (5, 12), (1, 3)):
        half = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-3, 3, rank)
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-12 * matrix.max())
        values, vectors = one_sided_jacobi(factor)
        assert (np.diff(values) <= 0).all() and np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-12 * matrix.max())
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_equals_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(500, 10)) @ rng.normal(size=(10, 10)) * 300).astype(int) + 100_000
    x = np.vstack([x, np.repeat(x[:1], 250, 0)])
    odd = [(9001, None), (9002, [None] * 10), (9003, [1, 2, 3]), (9004, [])]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)] + [(*r, "x", 1) for r in odd]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string, n int").repartition(5)
    got = whitened_components(vectors).collect()
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    found = np.zeros((n, 8))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum(int(v) ** 2 for v in n * x[r.vec_id] - sums)
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    plain = centred @ basis[:, :8] / np.sqrt(values[:8])
    assert np.allclose(found * np.sign((found * plain).sum(0)), plain, atol=1e-8)


def test_fixed_point_leaves_out_what_is_not_finite(spark):
    rows = [([0.5, -0.0001],), ([float("nan"), float("inf")],), ([None, 1e300],), (None,)]
    got = spark.createDataFrame(rows, "e array<double>").select(fixed_point(F.col("e")).alias("v")).collect()
    assert [r.v for r in got] == [[512, -1], [None, None], [None, None], None]


def test_tables_without_variance(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]):
        assert whitened_components(spark.createDataFrame(rows, schema)).collect() == []
    assert [r.component for r in whitened_components(spark.createDataFrame([(1, [3, 4]), (2, [5, 4])], schema)).collect()] == [1, 1]


def test_deviation_too_large_for_a_long(spark):
    vectors = spark.createDataFrame([(1, [1 << 29, 0]), (2, [-(1 << 29), 0]), (3, [0, 0])] * 2, "vec_id long, vector array<long>")
    fitted = Whitening.fit(vectors)
    assert {r.vec_id: r.deviation for r in fitted.apply(vectors).collect()} == {1: None, 2: None, 3: 0}
