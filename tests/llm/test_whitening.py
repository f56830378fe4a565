"""Singular values and whitening against numpy's own."""

import numpy as np
import pytest

from flowlake.llm import bidiagonal, whitening


def _matrices():
    draw = np.random.default_rng(4)
    turn = lambda n: np.linalg.qr(draw.normal(size=(n, n)))[0]
    yield "one", np.array([[-3.0]])
    yield "zero", np.zeros((4, 4))
    yield "identity", np.eye(9)
    yield "diagonal", np.diag([1.0, 5, 5, 0, 2])
    yield "random", draw.normal(size=(64, 64))
    yield "triangle", np.triu(draw.normal(size=(40, 40)))
    yield "graded", turn(30) @ np.diag(np.logspace(0, -12, 30)) @ turn(30)
    yield "equal", turn(32) @ np.diag([7.0] * 5 + [3.0] * 6 + [3.0 + 1e-9] * 2 + [1e-3] * 19) @ turn(32)
    yield "deficient", draw.normal(size=(24, 5)) @ draw.normal(size=(5, 24))


@pytest.mark.parametrize("name, matrix", list(_matrices()))
def test_singular_values_and_vectors(name, matrix):
    values, vectors = bidiagonal.right_singular(matrix, 16)
    want = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(values, want, rtol=1e-12, atol=1e-13 * (want[0] or 1))
    count = min(16, int((want > 1e-10 * want[0]).sum()))
    vectors = vectors[:, :count]
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-10)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values[:count]**2, atol=1e-11 * (want[0] or 1)**2)


def test_tiny_singular_values_are_accurate():
    """The qd algorithm finds each value of a bidiagonal matrix to its own precision, not that of the largest."""
    diagonal, above = np.logspace(0, -60, 20), np.logspace(-1, -61, 19)
    values = bidiagonal.singular_values(diagonal, above)
    assert np.isclose(np.prod(values / np.sort(diagonal)[::-1]), 1, rtol=1e-10)  # their product is the determinant


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 8)) @ draw.normal(size=(8, 20)) * 9 + 1e6).astype(int).tolist()
    vectors += [vectors[0]] * 200 + [[0] * 20]
    rows = [(n, v, "x") for n, v in enumerate(vectors)] + [(None, None, ""), (1, [], ""), (2, [None] * 20, ""), (3, [1, 2], "")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<bigint>, x string").repartition(7)
    found = whitening.whiten(table, components=6).collect()
    assert len(found) == len(vectors) * 6
    fit = np.unique(np.array(vectors), axis=0)
    centre, n = fit.mean(0), len(fit)
    values, axes = np.linalg.eigh((fit - centre).T @ (fit - centre) / n)
    white = np.zeros((len(vectors), 6))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, sum((n * int(x) - int(s)) ** 2 for x, s in zip(vectors[r.vec_id], fit.sum(0))))
        assert np.isclose(r.explained, values[-r.component] / values.sum(), rtol=1e-9) and r.identity_error < 1e-9
    want = (np.array(vectors) - centre) @ axes[:, :-7:-1] / np.sqrt(values[:-7:-1])
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-6)


def test_vectors_that_do_not_vary(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, vector array<bigint>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
    two = whitening.whiten(table.union(spark.createDataFrame([(3, [1, 4])]))).collect()
    assert {(r.vec_id, r.component, abs(round(r.whitened, 9)), round(r.explained, 9)) for r in two} == {(n, 1, 1, 1) for n in (1, 2, 3)}
