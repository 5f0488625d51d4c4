"""Whitened vectors, against numpy's covariance of all rows."""

import numpy as np
import pytest

from portlake.llm import jobs, whitening


def vectors(spark, rows):
    return spark.createDataFrame([(i, x, 1, 2) for i, x in rows], "id long, x array<long>, n long, weight long")


def check(got, rows, components):
    table = np.array([x for _, x in rows], dtype=object)
    n, total = len(rows), table.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(table.astype(float).T, bias=True))
    whitened = {}
    for r in got:
        k = -r.component
        assert r.n == n and r.identity_error < 1e-4
        assert r.explained == pytest.approx(values[k] / values.sum())
        x = dict(rows)[r.id]
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, total))
        expected = (np.array(x) - (total / n).astype(float)) @ directions[:, k] / np.sqrt(values[k])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-6)
        whitened.setdefault(r.component, []).append(r.whitened)
    assert sorted(whitened) == list(range(1, components + 1)) and {len(v) for v in whitened.values()} == {n}
    assert np.cov(list(whitened.values()), bias=True) == pytest.approx(np.eye(components), abs=1e-6)


def test_whitening_equals_numpy_with_copies(spark):
    rng = np.random.default_rng(4)
    base = (100_000 + rng.normal(size=(40, 5)) * [300, 90, 40, 10, 3]).astype(int).tolist()
    # one vector makes up a third of all rows
    rows = list(enumerate(base + [base[0]] * 30 + base[:20]))
    check(whitening.whiten(vectors(spark, rows), "id", "x", components=3).collect(), rows, 3)


def test_distinct_vectors_can_count_once(spark):
    rows = list(enumerate([[0, 0], [4, 0], [0, 2], [4, 2], *[[0, 0]] * 9]))
    got = whitening.whiten(vectors(spark, rows), "id", "x", count_copies=False).collect()
    assert len(got) == 26 and {r.n for r in got} == {4}
    assert {round(abs(r.whitened), 9) for r in got} == {1.0}


def test_widths_are_fitted_apart_and_flat_axes_left_out(spark):
    rows = [(1, [1, 5]), (2, [3, 5]), (3, None), (4, []), (5, [7]), (6, [9]), (7, [9]), (8, [2, 2, 2])]
    got = whitening.whiten(vectors(spark, rows), "id", "x").collect()
    assert {(r.id, r.component, r.n) for r in got} == {(1, 1, 2), (2, 1, 2), (5, 1, 3), (6, 1, 3), (7, 1, 3)}
    assert all(r.explained == pytest.approx(1) for r in got)
    assert whitening.whiten(vectors(spark, []), "id", "x").count() == 0


def test_large_deviations_are_exact_or_null(spark):
    rows = list(enumerate([[0], [2**31], [2**31]]))
    got = {r.id: r.deviation for r in whitening.whiten(vectors(spark, rows), "id", "x").collect()}
    assert got == {0: None, 1: 2**62, 2: 2**62}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_embeddings_are_whitened_whole(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    frame = spark.read.parquet(f"{tables}/embeddings.parquet").toPandas()
    usable = frame[[v is not None and all(c is not None and np.isfinite(c) for c in v) for v in frame["embedding"]]]
    rows = [(i, (np.floor(1024 * np.array(v, float)).astype(int) + 100_000).tolist())
            for i, v in zip(usable["vec_id"], usable["embedding"])]
    got = jobs.whitened_vectors(spark, tables).withColumnRenamed("vec_id", "id").collect()
    check(got, rows, 8)
