"""Whitening of vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix. A pass over them gives its
Gram matrix, whose Cholesky factor R makes the columns nearly orthonormal once
the rows are solved for it. A shift keeps the first factor from failing on
columns that hardly differ; further passes repair what the shift left over. The
product of all factors is the R of the whole matrix, and its singular values
and vectors are the principal components, without ever squaring their condition.

Only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns are orthonormal when their Gram matrix is as close to a projection.
ORTHONORMAL = 1e-12
MAX_PASSES = 10
# Directions whose spread is a smaller share of the largest one have none.
NO_SPREAD = 1e-11


def finite(vector: Column) -> Column:
    """Whether a vector is there, with no component that is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: the sum of each dimension, and per
    component (a column each) its direction over its standard deviation, and its
    share of the total variance."""

    n: int = 0
    sums: list = field(default_factory=list)
    directions: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    explained: np.ndarray = field(default_factory=lambda: np.empty(0))


def _matrices(batches: Iterator[pa.RecordBatch], column: str, mean: np.ndarray) -> Iterator[np.ndarray]:
    """The vectors of each batch as rows, less the mean."""
    for batch in batches:
        if batch.num_rows:
            flat = batch[column].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield flat.reshape(-1, len(mean)) - mean


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The X of X R = rows, for an upper triangular R, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(vectors: DataFrame, mean: np.ndarray, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The Gram matrix of the changed rows. Each task adds up its own; the sums
    over tasks are made entry by entry, in parallel."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for rows in _matrices(batches, "vector", mean):
            rows = change(rows)
            total += rows.T @ rows
        row, column = np.triu_indices(size)
        yield pa.record_batch([pa.array(x) for x in (row, column, total[row, column])], ["i", "j", "value"])

    sums = vectors.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    out = np.zeros((size, size))
    for i, j, value in sums.collect():
        out[i, j] = out[j, i] = value
    return out


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor, after ``shift`` times the trace is added to
    the diagonal; without a shift, one is only used where there is no factor."""
    added = shift * np.trace(gram) * np.eye(len(gram))
    try:
        return np.linalg.cholesky(gram + added).T
    except np.linalg.LinAlgError:
        return _factor(gram, max(10 * shift, len(gram) ** 2 * np.finfo(float).eps))


def _same_length(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """The vectors of the commonest length (of the longer one in a tie), how many they are and their length."""
    most = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    n, size = (most["count"], most["size"]) if most else (0, 0)
    return rows.where(F.size("vector") == size), n, size


def learn(vectors: DataFrame, vector_column: str, components: int = 8) -> Whitening:
    """Principal components of the given vectors, ``components`` at most, by
    falling variance.

    Vectors that are null, or hold a null or non-finite component, take no part,
    and neither do those of another length than most. Directions without any
    spread are no components, so equal vectors, a single one or none give none.
    """
    rows = vectors.select(F.col(vector_column).alias("vector")).where(finite(F.col("vector")))
    rows, n, size = _same_length(rows)
    if not size:
        return Whitening()
    sums = rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect()
    sums = [total for _, total in sorted(sums)]
    mean = np.array([s / n for s in sums])
    factors: list[np.ndarray] = []

    def solved(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    total = np.eye(size)
    for step in range(MAX_PASSES):
        gram = _gram(rows, mean, solved, size)
        if not gram.any():
            return Whitening(n, sums)
        if step and np.abs(gram @ gram - gram).max() < ORTHONORMAL * size:
            break
        # The shift that keeps rounding errors of the sums from making the matrix indefinite.
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2
        factors.append(_factor(gram, 0.0 if step else min(shift, 1e-3)))
        total = factors[-1] @ total
    _, spread, directions = np.linalg.svd(total)
    kept = np.flatnonzero(spread > NO_SPREAD * spread[0])[:components]
    deviations = spread[kept] / np.sqrt(n)
    return Whitening(n, sums, directions[kept].T / deviations, spread[kept] ** 2 / (spread**2).sum())


def whiten(vectors: DataFrame, vector_column: str, model: Whitening) -> DataFrame:
    """The rows of ``vectors`` that can take part, as the struct ``row``, with
    ``whitened``: the vector less the mean, along each component, in standard
    deviations. An empty model gives no rows."""
    rows = vectors.select(F.struct("*").alias("row"), F.col(vector_column).alias("vector"))
    rows = rows.where(finite(F.col("vector")) & (F.size("vector") == len(model.sums)) & F.lit(model.n > 0))
    mean, directions = np.array([s / model.n for s in model.sums]), model.directions

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix in _matrices([batch], "vector", mean):
                found = matrix @ directions if directions.size else np.empty((len(matrix), 0))
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.record_batch([batch["row"], pa.ListArray.from_arrays(offsets, found.ravel())], ["row", "whitened"])

    return rows.mapInArrow(run, rows.select("row", F.array(F.lit(0.0)).alias("whitened")).schema)


def identity_error(vectors: DataFrame, vector_column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity:
    the largest difference of an entry, 0 for an empty model."""
    size = len(model.explained)
    if not size:
        return 0.0
    rows = vectors.select(F.col(vector_column).alias("vector")).where(finite(F.col("vector")))
    rows = rows.where(F.size("vector") == len(model.sums))
    mean = np.array([s / model.n for s in model.sums])
    gram = _gram(rows, mean, lambda x: x @ model.directions, size)
    return float(np.abs(gram / model.n - np.eye(size)).max())
