"""Whitening of embeddings: the covariance is summed in Spark, its eigenvectors are refined.

Whole-number vectors are centred on their rounded mean before products are summed, so
the sums are exact whole numbers and don't depend on the order in which tasks end.
The eigenvectors start in single precision and are corrected by matrix products in
extended precision (Ogita and Aishima); eigenvalues too close to tell apart get an
eigenvalue problem of their own.

Vectors that are null, empty, hold a null or differ in length from the commonest
length (ties: the longest) take no part.  Directions without variance have no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEAST = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Number and sum of the fitted vectors, and the components, strongest first."""

    rows: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all vectors: summed per task in Python, then cell by cell in Spark."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([np.arange(total.size), total.ravel()], ["cell", "value"])

    summed = vectors.select("vector").mapInArrow(cells, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    return summed.orderBy("cell").toPandas()["value"].to_numpy(np.int64)


def _close(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of two or more sorted values whose neighbours are at most ``gap`` apart."""
    cuts = np.flatnonzero(np.abs(np.diff(values)) > gap) + 1
    edges = [0, *cuts.tolist(), len(values)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def refined_eigenvectors(matrix: np.ndarray, most_steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to the precision of its type."""
    one = matrix.dtype.type(1)
    scale = max(np.abs(matrix).max(), np.finfo(float).tiny)
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(matrix.dtype)
    eye, tiny = np.eye(len(a), dtype=matrix.dtype), np.finfo(matrix.dtype).eps
    for _ in range(most_steps):
        r = eye - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (one - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, r, s, values = x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)], values[order]
        # Eigenvalues nearer than the error of this step can't be told apart by it.
        error = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(r.astype(float)))
        apart = values[None, :] - values[:, None]
        far = np.abs(apart) > error
        step = np.where(far, (s + values[None, :] * r) / np.where(far, apart, one), r / 2)
        x = x + x @ step
        turned = False
        for run in _close(values, error):
            part = x[:, run]
            inner = part.T @ (a @ part - values[run].mean() * part)
            mixed = np.abs(inner - np.diag(np.diag(inner))).max()
            if mixed > 32 * tiny:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * np.abs(inner).max())).astype(float))[1][:, ::-1]
                x[:, run] = part @ turn.astype(matrix.dtype)
                turned = True
        if not turned and np.abs(step).max() < 32 * tiny:
            break
    x = x + x @ (eye - x.T @ x) / 2  # unit length and right angles, also within near-equal eigenvalues
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` (array of long) has the commonest length and no null."""
    whole = vectors.filter("size(vector) > 0 and forall(vector, x -> x is not null)")
    length = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    return whole.filter(F.size("vector") == (length[0].n if length else 0))


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit on all ``usable`` vectors; without any, there are no components.

    The driver holds one matrix of the vectors' length squared.
    """
    rows = vectors.count()
    if not rows:
        none = np.zeros(0)
        return Whitening(0, none, none, np.zeros((0, 0)), none, 0.0)
    sums = _added(vectors, lambda x: x.sum(axis=0))
    size, middle = len(sums), np.round(sums / rows).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(float)  # products of doubles are exact below 2 ** 53
        return (centred.T @ centred).astype(np.int64)

    rest = (sums - rows * middle).astype(np.longdouble) / rows
    covariance = _added(vectors, products).reshape(size, size).astype(np.longdouble) / rows - np.outer(rest, rest)
    values, axes = refined_eigenvectors(covariance)
    trace = np.trace(covariance)
    found = min(components, int((values > _LEAST * max(trace, _LEAST)).sum()))
    values, axes = values[:found], axes[:, :found]
    axes = axes * np.where(np.take_along_axis(axes, np.abs(axes).argmax(axis=0)[None, :], 0) < 0, -1, 1)
    scaled = (axes / np.sqrt(values)).astype(float).astype(np.longdouble)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(found)).max(initial=0)
    return Whitening(rows, sums, values.astype(float), axes.astype(float), (values / trace).astype(float), float(error))


def whiten(vectors: DataFrame, model: Whitening, key: str) -> DataFrame:
    """One row per vector and component: ``key``, component, deviation, whitened, explained.

    ``deviation`` is the exact squared distance between the vector and the mean, both
    times the number of vectors; null where it passes 64 bits.
    """
    scaled = model.vectors / np.sqrt(model.eigenvalues)
    count = scaled.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            away = model.rows * _matrix(batch.column(1)) - model.sums
            far = (away.astype(float) ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array((away**2).sum(axis=1), mask=far)
            row = np.repeat(np.arange(batch.num_rows), count)
            yield pa.record_batch(
                [
                    batch.column(0).take(row),
                    np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows),
                    deviation.take(row),
                    ((away / model.rows) @ scaled).ravel(),
                    np.tile(model.explained, batch.num_rows),
                ],
                ["key", "component", "deviation", "whitened", "explained"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, deviation long, whitened double, explained double"
    return vectors.select(key, "vector").mapInArrow(project, schema).withColumnRenamed("key", key)
