"""Whitened embeddings against a plain solution by numpy."""

from __future__ import annotations

import numpy as np
import pytest

from shiftplan.llm import whitening


@pytest.mark.parametrize("width", [1, 2, 7, 64])
def test_refined_eigenvectors_of_clustered_eigenvalues(width):
    rng = np.random.default_rng(width)
    turn = np.linalg.qr(rng.normal(size=(width, width)))[0].astype(np.longdouble)
    want = np.sort(np.concatenate([[1e3] * (width // 4), [1e3 + 1e-6], rng.random(width - width // 4 - 1)]))[::-1]
    matrix = turn * want @ turn.T
    values, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(values - want).max() < 1e-12 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(width)).max() < 1e-14
    assert np.abs(matrix.astype(float) @ vectors - vectors * values).max() < 1e-12 * want[0]


def test_close_eigenvalues_keep_their_own_vectors():
    """Single precision cannot tell 1 from 1 + 1e-9; the corrected vectors can."""
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(6, 6)))[0]
    exact = turn.astype(np.longdouble)
    for _ in range(3):
        exact = exact + exact @ (np.eye(6) - exact.T @ exact) / 2
    vectors = whitening.refined_eigenvectors(exact * np.array([3, 1 + 1e-9, 1, 0.5, 0.25, 0]).astype(np.longdouble) @ exact.T)[1]
    assert np.abs(np.abs(vectors.T @ exact.astype(float)) - np.eye(6)).max() < 1e-9


def plain_whitening(vectors):
    units = np.floor(256 * np.array(vectors, float)).astype(int)
    once = np.unique(units, axis=0)
    n, sums = len(once), once.sum(axis=0)
    values, components = np.linalg.eigh(np.cov((once - sums / n).T, bias=True))
    order = np.argsort(-values)[:4]
    return n, ((n * units - sums) ** 2).sum(axis=1), (units - sums / n) @ components[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitening_equals_the_plain_solution(spark):
    rng = np.random.default_rng(4)
    good = rng.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1]
    good[200:] = good[0]  # one vector holds a third of all rows
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(good)]
    odd = [(1000, None, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0], None), (1002, [float("nan")] * 6, None), (1003, [float("inf")] * 6, None),
           (1004, [], None), (1005, [1.0, 2.0], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string")
    got = whitening.whiten(table, "vec_id", "embedding").orderBy("vec_id", "component").toPandas()
    n, deviations, whitened, explained = plain_whitening(good)
    assert got.vec_id.tolist() == np.repeat(np.arange(300), 4).tolist()
    assert set(got.n) == {n} and got.deviation[::4].tolist() == deviations.tolist()
    mine = got.whitened.to_numpy().reshape(-1, 4)
    assert np.abs(mine * np.sign((mine * whitened).sum(axis=0)) - whitened).max() < 1e-10
    assert np.abs(got.explained[:4] - explained).max() < 1e-12 and got.identity_error.max() < 1e-10


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    assert whitening.whiten(same, "vec_id", "embedding").count() == 0
    assert whitening.whiten(same.limit(0), "vec_id", "embedding").count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)] + [(9, [1e30, -1e30])], schema)
    assert {r.component for r in whitening.whiten(line.filter("vec_id < 9"), "vec_id", "embedding").collect()} == {1}
    huge = whitening.whiten(line, "vec_id", "embedding").collect()
    assert {r.vec_id for r in huge} == set(range(10)) and any(r.deviation is None for r in huge)
