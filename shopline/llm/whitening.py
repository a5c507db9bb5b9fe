"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Entries are put on an integer grid, so that sums and distances from the mean are exact however many rows there
are.  Spark adds up the scatter of the centred vectors; its size depends on their length alone.  A pivoted Cholesky
factorisation of the scatter finds its rank, and one-sided Jacobi rotations make the columns of the triangular factor
orthogonal: their squared norms are then the eigenvalues and the columns, brought to unit length, the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An entry c is the grid point floor(GRID * c) + SHIFT.
GRID, SHIFT = 64, 1_000_000
# Directions with less than this share of the largest variance are rounding errors of the scatter.
LEAST_VARIANCE = 1e-12
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def pivoted_cholesky(a: np.ndarray, least: float = LEAST_VARIANCE) -> np.ndarray:
    """Columns l with a = l l^T for a symmetric matrix without negative eigenvalues, as many as its rank.

    Each step takes the largest diagonal entry left, and ends when it is below `least` of the first one.  The rows stay
    in place, so the factor is triangular once they are put in the order of the steps.
    """
    left, columns = a.astype(float).copy(), []
    for _ in range(len(a)):
        at = int(np.argmax(np.diagonal(left)))
        if left[at, at] <= least * max(np.diagonal(a).max(), 0) or left[at, at] <= 0:
            break
        columns.append(left[:, at] / np.sqrt(left[at, at]))
        left -= np.outer(columns[-1], columns[-1])
        left[at, :] = left[:, at] = 0
    return np.array(columns).T.reshape(len(a), len(columns))


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """`factor` times a rotation that makes its columns orthogonal, found by one-sided Jacobi sweeps.

    In each step of a sweep every column meets another one; over a sweep all pairs meet once.
    """
    count = factor.shape[1] + factor.shape[1] % 2
    g = np.zeros((factor.shape[0], count))
    g[:, : factor.shape[1]] = factor
    turn = np.arange(count)
    for _ in range(sweeps):
        rotated = False
        for _ in range(count - 1):
            p, q = turn[: count // 2], turn[count // 2 :][::-1]
            a, b = g[:, p], g[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            wrong = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if wrong.any():
                rotated = True
                p, q, a, b = p[wrong], q[wrong], a[:, wrong], b[:, wrong]
                slope = (bb[wrong] - aa[wrong]) / (2 * ab[wrong])
                tangent = np.copysign(1, slope) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                g[:, p], g[:, q] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            turn = np.concatenate([turn[:1], turn[-1:], turn[1:-1]])
        if not rotated:
            break
    return g[:, : factor.shape[1]]


@dataclass(frozen=True)
class Whitening:
    """What whitening learned: rows, sums of the grid points, components (as columns), their variances and shares."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        """Centred vectors projected on the components, at unit variance."""
        return centred @ self.components / np.sqrt(self.variances)


def _grid(batch: pa.RecordBatch) -> np.ndarray:
    """Grid points of a batch of vectors of equal length."""
    entries = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(GRID * entries) + SHIFT).astype(np.int64).reshape(batch.num_rows, -1)


def _usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite numbers and the commonest length, and that length."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.where(F.col("embedding").isNotNull() & ~odd).select("vec_id", "embedding")
    commonest = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = commonest["size"] if commonest else 0
    return vectors.where(F.size("embedding") == size), size


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """The sum of `measure` over all batches of grid points, added up row by row of its matrix on Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = measure(_grid(batch))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()),
                                              "cells": [row.astype(dtype).tobytes() for row in total]})

    def add(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": [key[0]], "cells": [sum(np.frombuffer(c, dtype) for c in frame["cells"]).tobytes()]})

    schema = "row int, cells binary"
    rows = vectors.mapInArrow(partial, schema).groupBy("row").applyInPandas(add, schema).orderBy("row").collect()
    return np.array([np.frombuffer(row["cells"], dtype) for row in rows])


def learn_whitening(vectors: DataFrame, size: int, components: int) -> Whitening | None:
    """Mean and up to `components` components of all vectors; None if they do not vary."""
    totals = _summed(vectors, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])[None, :], np.int64)
    if not size or not len(totals):
        return None
    n, sums = int(totals[0, 0]), totals[0, 1:]

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    total = _summed(vectors, scatter, np.float64)
    rotated = orthogonal_columns(pivoted_cholesky(total))
    squares = (rotated**2).sum(axis=0)
    order = np.argsort(-squares, kind="stable")[:components]
    if not len(order):
        return None
    return Whitening(n, sums, rotated[:, order] / np.sqrt(squares[order]), squares[order] / n, squares[order] / np.trace(total))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        white = model.whiten((model.n * x - model.sums) / model.n)
        white = np.concatenate([white, np.ones((len(x), 1))], axis=1)  # the last column gives the means
        return white.T @ white

    total = _summed(vectors, products, np.float64) / model.n
    covariance = total[:-1, :-1] - np.outer(total[:-1, -1], total[:-1, -1])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened values of every vector on the strongest components, one row each.

    `vectors` has vec_id and embedding; other columns are ignored.  Rows whose embedding is null, holds a null or
    non-finite entry, or does not have the commonest length take no part.  Returns vec_id, component (from 1), n (rows), deviation
    (squared distance from the mean on the grid, times n squared; exact, or null if it does not fit), whitened,
    explained (share of the total variance) and identity_error.  Vectors that vary in fewer directions have
    fewer components; equal vectors, a single one or none give an empty result.
    """
    vectors, size = _usable(vectors)
    model = learn_whitening(vectors, size, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    error, k = identity_error(vectors, model), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            offsets = model.n * _grid(batch) - model.sums
            # Integers wrap around, so the sum is exact whenever it fits.
            fits = (offsets.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((offsets * offsets).sum(axis=1), mask=~fits)
            row = np.repeat(np.arange(batch.num_rows), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").cast(pa.int64()).take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(row), model.n)),
                "deviation": deviation.take(pa.array(row)),
                "whitened": pa.array(model.whiten(offsets / model.n).ravel()),
                "explained": pa.array(np.tile(model.explained, batch.num_rows)),
                "identity_error": pa.array(np.full(len(row), error))})

    return vectors.mapInArrow(project, SCHEMA)
