"""Whitening against a dense solver, on small vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeweave.llm.whitening import covariance, eigenvectors, fit, usable, whitened

PICK = np.random.default_rng(7)
TURN = np.linalg.qr(PICK.normal(size=(12, 12)))[0]


@pytest.mark.parametrize(
    "values",
    [[5.0], list(range(12, 0, -1)), [3.0] * 6 + [1.0] * 6, [1 + 1e-13 * i for i in range(12, 0, -1)], [1.0] + [0.0] * 11, [10.0 ** -i for i in range(12)], [0.0] * 4, [2.0, 1.0, 0.0, -1.0]],
)
def test_eigenvectors(values):
    turn = np.linalg.qr(PICK.normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def table(spark, vectors, kind="array<double>"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], f"id long, v {kind}").repartition(3)


def test_whitened_parts_are_uncorrelated(spark):
    x = (PICK.normal(size=(80, 12)) * np.arange(1, 13)) @ TURN + 1e5
    odd = [None, [], [1.0, None] + [0.0] * 10, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11]
    vectors = table(spark, x.tolist() + odd).where(usable(F.col("v")))
    assert vectors.count() == 80
    how = fit(vectors, "v", 5)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert how.n == 80 and np.allclose(how.values, values[:5]) and np.isclose(how.variance, values.sum())
    n, sums, found = covariance(vectors.select(whitened("v", how).alias("w")), "w")
    assert n == 80 and np.abs(sums).max() < 1e-6 and np.allclose(found, np.eye(5), atol=1e-9)


def test_sums_of_whole_numbers_are_exact(spark):
    n, sums, _ = covariance(table(spark, [[2**53 + 1, 1], [2, 5]], "array<long>"), "v")
    assert (n, sums.tolist()) == (2, [2**53 + 3, 6])


def test_vectors_without_variance_have_no_components(spark):
    same = table(spark, [[1.0, 2.0]] * 3)
    how = fit(same, "v", 2)
    assert how.n == 3 and len(how.values) == 0
    assert [r.w for r in same.select(whitened("v", how).alias("w")).collect()] == [[]] * 3
    none = table(spark, [])
    assert fit(none, "v", 2).n == 0
    assert none.select(whitened("v", fit(none, "v", 2)).alias("w")).collect() == []
    line = table(spark, [[1.0, 1.0], [2.0, 2.0], [3.0, 3.0]])
    assert np.allclose(fit(line, "v", 2).values, [4 / 3])
