"""Whitening against a full eigendecomposition, and on odd vectors."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import queries, whitening


@pytest.mark.parametrize("size, rank", [(60, 60), (200, 30), (5, 5), (12, 3), (1, 1)])
def test_eigenpairs_match_the_full_decomposition(size, rank):
    part = np.random.default_rng(size).standard_normal((rank, size))
    matrix = part.T @ part
    values, vectors = whitening.leading_eigenpairs(lambda x: matrix @ x, size, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-12 * values[0])
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_equal_eigenvalues_are_found_as_often_as_they_occur():
    matrix = np.diag([9.0] * 4 + [5.0] * 6 + list(np.linspace(0, 4, 70)))
    values, _ = whitening.leading_eigenpairs(lambda x: matrix @ x, 80, 8)
    assert np.allclose(values, [9] * 4 + [5] * 4)


def test_whitened_vectors_far_from_the_origin(spark):
    x = np.floor(np.random.default_rng(1).normal(size=(400, 20)) * np.arange(1, 21) * 30).astype(int) + 10_000_000
    x[:50] = x[0]
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)]
    rows += [(None, x[7].tolist(), 1), (7, x[7].tolist(), 1), (900, None, 1), (901, [1, 2], 1), (902, [], 1)]
    got, model = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, whitened int").repartition(5), components=3)
    got = got.collect()
    assert len(got) == 402 and model.count == 402 and model.identity_error < 1e-9
    assert sum(r["vec_id"] is None for r in got) == 1 and sum(r["vec_id"] == 7 for r in got) == 2
    used = np.vstack([x, x[7], x[7]])
    off = used - used.mean(0)
    values, vectors = np.linalg.eigh(off.T @ off / 402)
    sums = [int(s) for s in used.sum(0)]
    for r in got:
        v = x[7 if r["vec_id"] is None else r["vec_id"]]
        assert r["deviation"] == sum((402 * int(c) - s) ** 2 for c, s in zip(v, sums))
        want = (v - used.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        assert np.allclose(np.abs(r["whitened"]), np.abs(want), atol=1e-7)


def test_tables_without_variance_have_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])], [(1, [])]):
        got, model = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>"))
        assert got.count() == 0 and model is None


def test_a_deviation_beyond_a_long_is_null(spark):
    got, _ = whitening.whiten(spark.createDataFrame([(1, [0]), (2, [10 ** 10]), (3, [5 * 10 ** 9])], "vec_id long, x array<long>"))
    assert {r["vec_id"]: r["deviation"] for r in got.collect()} == {1: None, 2: None, 3: 0}


def test_whitened_table_query(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = queries.whitened_vectors(spark, folder).persist()
    x = [r[0] for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("embedding").collect()]
    x = np.floor(np.array([v for v in x if v and None not in v and np.isfinite(v).all()]) * 1024) + 100_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    shares = [r["e"] for r in got.groupBy("component").agg(F.first("explained").alias("e")).orderBy("component").collect()]
    assert np.allclose(shares, values[:8] / values.sum(), rtol=1e-9)
    assert got.count() == 8 * len(x) and got.agg(F.max("identity_error")).first()[0] < 1e-10
