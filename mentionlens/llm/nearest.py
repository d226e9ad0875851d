"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and every pair of blocks meets
in one task. There the vectors are rounded to int8, one matrix product gives
all distances of a tile, and the known rounding error bounds each of them from
both sides. Only pairs that the bounds leave possible are computed again from
the original vectors, in double precision, so the result is exact. Each task
keeps a heap of the best candidates per query; Spark merges the heaps.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_BYTES = 32 << 20
TILE = (512, 4096)


def usable(vector: Column) -> Column:
    """Whether a vector can take part: no null, no component that is null or
    not finite, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    queries: DataFrame, candidates: DataFrame, id_column: str, vector_column: str, k: int = 10
) -> DataFrame:
    """For each query, its k nearest candidates by Euclidean distance:
    ``query_id``, ``rank`` (from 1), ``id`` and ``distance``, ties to the
    smaller id.

    A candidate with the query's own id is left out. Vectors that are null,
    all zero, or hold a null or non-finite component take no part; vectors of
    different length are not compared. Rows that repeat an id count as one
    candidate, at its nearest vector. With fewer than k candidates all are
    returned; empty inputs give an empty result. Other columns are ignored.

    Work and shuffle follow the number of block pairs: candidates are sent once
    per block of queries, and a block holds ``BLOCK_BYTES`` of vectors.
    """
    sides = []
    for table in (queries, candidates):
        rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
        sides.append(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))))
    sizes = [side.agg(F.count("*"), F.max(F.size("vector"))).first() for side in sides]
    (n_queries, _), (n_candidates, length) = sizes
    per_block = max(1, BLOCK_BYTES // (8 * (length or 1)))
    tasks = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(1, math.ceil(n_queries / per_block))
    # At least one block per core, unless blocks would become very small.
    candidate_blocks = max(1, math.ceil(n_candidates / per_block), min(tasks, n_candidates // 1024))

    def dealt(side: DataFrame, own: int, other: int, cell: Column) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "vector"), F.lit(own))
        return (
            side.withColumn("own", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1))))
            .select(cell.alias("cell"), "id", "vector")
        )

    left = dealt(sides[0], query_blocks, candidate_blocks, F.col("own") * candidate_blocks + F.col("other"))
    right = dealt(sides[1], candidate_blocks, query_blocks, F.col("other") * candidate_blocks + F.col("own"))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [row for q, c in _same_length(a, b) for row in search_block(*q, *c, k)]
        columns = zip(*found, strict=True) if found else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["query_id", "id", "distance"])

    best = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(
        search, "query_id long, id long, distance double"
    )
    best = best.groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "distance")


def _same_length(a: pa.Table, b: pa.Table) -> Iterator[tuple]:
    """Ids and matrices of both sides, for each vector length they share."""

    def by_length(table: pa.Table) -> dict:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(lengths) - lengths
        out = {}
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            out[int(n)] = (ids[rows], flat[starts[rows][:, None] + np.arange(n)])
        return out

    if a.num_rows and b.num_rows:
        left, right = by_length(a), by_length(b)
        for n in left.keys() & right.keys():
            yield left[n], right[n]


class Rounded:
    """Vectors as int8 codes times a scale, and how far that is from them."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = codes * self.scale[:, None]
        self.norm = np.sqrt((near * near).sum(axis=1))
        self.error = np.sqrt(((vectors - near) ** 2).sum(axis=1))
        # Sums of int8 products are whole numbers, exact in single precision below 2**24.
        self.codes = codes.astype(np.float32 if vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64)


def distance_bounds(q: Rounded, c: Rounded, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances of a tile."""
    dots = (q.codes[rows] @ c.codes[columns].T).astype(np.float64)
    dots *= q.scale[rows][:, None] * c.scale[columns]
    norms = q.norm[rows][:, None], c.norm[columns]
    near = np.sqrt(np.maximum(norms[0] ** 2 + norms[1] ** 2 - 2 * dots, 0))
    # The last term covers the double-precision rounding of this formula.
    slack = q.error[rows][:, None] + c.error[columns] + 1e-7 * (norms[0] + norms[1])
    return near - slack, near + slack


def first_copies(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows without repeats of (id, vector), and of each distinct vector only
    the ``keep`` smallest ids: no other copy can be among the nearest."""
    whole = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, kind = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, kind))
    ids, kind = ids[order], kind[order]
    new = np.ones(len(ids), bool)
    new[1:] = (kind[1:] != kind[:-1]) | (ids[1:] != ids[:-1])
    order, kind = order[new], kind[new]
    place = np.arange(len(kind)) - np.searchsorted(kind, kind)
    return order[place < keep]


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, int, float]]:
    """The k nearest of a block of candidates for each of a block of queries."""
    kept = first_copies(ids, vectors, k + 1)
    ids, vectors = ids[kept], vectors[kept]
    q, c = Rounded(queries), Rounded(vectors)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    # The k-th distinct id is among so many rows, whatever ids repeat.
    enough = k + len(ids) - len(np.unique(ids))
    for top in range(0, len(query_ids), TILE[0]):
        rows = slice(top, top + TILE[0])
        limit = np.full(len(query_ids[rows]), np.inf)
        for at in range(0, len(ids), TILE[1]):
            columns = slice(at, at + TILE[1])
            lower, upper = distance_bounds(q, c, rows, columns)
            own = query_ids[rows][:, None] == ids[columns]
            upper[own] = np.inf
            if upper.shape[1] >= enough:
                limit = np.minimum(limit, np.partition(upper, enough - 1, axis=1)[:, enough - 1])
            i, j = np.nonzero((lower <= limit[:, None]) & ~own)
            for part in range(0, len(i), 1 << 16):
                x, y = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
                gap = queries[top + x] - vectors[at + y]
                _push(heaps, top + x, np.sqrt((gap * gap).sum(axis=1)), ids[at + y], k)
            full = [len(h) == k for h in heaps[rows]]
            worst = np.array([h[-1][0] if f else np.inf for h, f in zip(heaps[rows], full, strict=True)])
            limit = np.minimum(limit, worst)
    for query, heap in zip(query_ids.tolist(), heaps, strict=True):
        for distance, other in heap:
            yield query, other, distance


def _push(heaps: list, rows: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Merge exact distances into the sorted lists of the queries they belong to."""
    cuts = np.flatnonzero(np.diff(rows, prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(rows)], strict=True):
        best: dict[int, float] = {}
        new = sorted(zip(distances[a:b].tolist(), ids[a:b].tolist(), strict=True))
        for distance, other in heapq.merge(heaps[rows[a]], new):
            if len(best) == k:
                break
            best.setdefault(other, distance)
        heaps[rows[a]] = [(distance, other) for other, distance in best.items()]
