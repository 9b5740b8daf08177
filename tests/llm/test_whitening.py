"""Whitening against plain numpy, on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import whitening


def _turned(values: list[float]) -> np.ndarray:
    """A symmetric matrix with the given eigenvalues."""
    axes = np.random.default_rng(2).normal(size=(len(values), len(values))).astype(np.longdouble)
    for i in range(len(values)):
        for _ in range(3):
            axes[:, i] -= axes[:, :i] @ (axes[:, :i].T @ axes[:, i])
            axes[:, i] /= np.sqrt(axes[:, i] @ axes[:, i])
    return axes @ np.diag(np.array(values, np.longdouble)) @ axes.T


@pytest.mark.parametrize(
    "values", [[5, 4, 3, 2, 1], [3, 1 + 1e-9, 1, 1, 0.5], [1] * 6, [0, 0, 0], [7, 1 + 1e-6, 1 + 1e-12, 1, 1e-9, 0], [4]]
)
def test_eigenvectors_pass_double_precision(values):
    matrix = _turned(values)
    found, axes = whitening.refined_eigenvectors(matrix)
    assert np.abs(found - np.sort(np.array(values, np.longdouble))[::-1]).max() < 1e-17 * max(values[0], 1)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-17 * max(values[0], 1)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-17


def _frame(spark, vectors):
    rows = [(i, v, 7) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, component int").repartition(3)


def test_whitened_vectors_equal_numpy(spark):
    r = np.random.default_rng(3)
    x = (r.normal(size=(300, 6)) @ r.normal(size=(6, 6)) * 40).astype(int) + 1_000_000
    x[:40] = x[0]  # repeated rows count each time
    odd = [None, [], [1, 2], [None] * 6]
    vectors = whitening.usable(_frame(spark, [*x.tolist(), *odd]))
    model = whitening.fit(vectors, components=4)
    found = whitening.whiten(vectors, model, "vec_id").toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 300 * 4 and model.identity_error < 1e-12
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.whitened.to_numpy().reshape(300, 4)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    exact = [sum((300 * a - b) ** 2 for a, b in zip(row, x.sum(axis=0).tolist())) for row in x.tolist()]
    assert found.deviation.tolist() == np.repeat(exact, 4).tolist()


def test_no_vectors_and_no_variance(spark):
    for vectors in ([], [None], [[3, 3]] * 5):
        frame = whitening.usable(_frame(spark, vectors))
        assert whitening.whiten(frame, whitening.fit(frame), "vec_id").count() == 0
