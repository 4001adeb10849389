"""Whitening against plain numpy, on vectors that the tests build."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm.whitening import component_rows, fixed_point, refined_eigenvectors, whiten

SCHEMA = "vec_id long, codes array<long>, n string"


def test_eigenvectors_with_close_and_equal_eigenvalues():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = np.sort(np.concatenate((np.full(5, 7.0), 3 + np.arange(10) * 1e-9, rng.uniform(0, 10, 25))))[::-1]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix * 1e12)
    np.testing.assert_allclose(found, values * 1e12, rtol=1e-13, atol=1e-1)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(40), atol=1e-13)
    np.testing.assert_allclose(matrix @ vectors, vectors * (found / 1e12), atol=1e-12)


def test_eigenvectors_of_nothing():
    values, vectors = refined_eigenvectors(np.zeros((3, 3)))
    assert values.tolist() == [0, 0, 0] and (vectors == np.eye(3)).all()


def test_whitened_values_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.normal(size=(400, 9)) @ rng.normal(size=(9, 9)) * 50).astype(int) + 1_000_000
    rows = [(i, [int(v) for v in row], "other") for i, row in enumerate(x)]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [1, None, 3, 4, 5, 6, 7, 8, 9], ""), (1003, [5, 6], "")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4).toPandas().sort_values("vec_id")
    assert found.vec_id.tolist() == list(range(400)) and set(found.n) == {400}

    gaps = x.astype(object) * 400 - x.sum(axis=0).astype(object)
    assert [int(d) for d in found.deviation] == [int(d) for d in (gaps * gaps).sum(axis=1)]
    centred = gaps.astype(float) / 400
    covariance = centred.T @ centred / 400
    values, vectors = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    expected = centred @ vectors[:, :4] / np.sqrt(values[:4])
    whitened = np.array(found.whitened.tolist())
    signs = np.sign((whitened * expected).sum(axis=0))
    np.testing.assert_allclose(whitened, expected * signs, atol=1e-9)
    np.testing.assert_allclose(found.explained.iloc[0], values[:4] / values.sum(), rtol=1e-12)
    assert found.identity_error.iloc[0] < 1e-10


def test_vectors_too_large_for_64_bits_stay_exact(spark):
    rows = [(1, [2**52, 0], ""), (2, [-(2**52), 5], ""), (2, [7, 9], "")]
    found = {int(row.deviation) for row in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    sums = [7, 14]
    assert found == {sum((3 * v - s) ** 2 for v, s in zip(codes, sums)) for _, codes, _ in rows}


@pytest.mark.parametrize("rows", [[], [(1, None, "")], [(1, [4, 4], "")], [(1, [4, 4], ""), (1, [4, 4], "")]])
def test_vectors_that_do_not_vary_have_no_component(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA))
    usable = [row for row in rows if row[1]]
    assert [(r.vec_id, r.n, r.whitened) for r in found.collect()] == [(row[0], len(usable), []) for row in usable]
    assert component_rows(found).count() == 0


def test_fixed_point_marks_what_is_not_finite(spark):
    rows = spark.createDataFrame([([0.5, -0.01, float("nan"), float("inf"), 1e300, None],)], "v array<double>")
    assert rows.select(fixed_point(F.col("v"), 64, 10)).first()[0] == [42, 9, None, None, None, None]
