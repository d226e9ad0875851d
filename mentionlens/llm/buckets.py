"""Comparing items that share a bucket, however large a bucket is."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A bucket with more items than this is compared in parts.
PART = 8192

# near(shift, compare) says for each i marked in compare whether items i and i + shift are close.
Near = Callable[[int, np.ndarray], np.ndarray]


def dealt(items: DataFrame, bucket: str, key: str, sizes: DataFrame) -> DataFrame:
    """The ``items`` of buckets that hold two or more, with a number ``group``,
    so that rows of a group are adjacent in one partition and any two items of
    a bucket share a group.

    ``sizes`` has the ``count`` of each ``bucket``. A large bucket is cut into
    parts by a hash of ``key``, and each pair of parts is a group.
    """
    rows = items.join(sizes.where(F.col("count") > 1), bucket)
    rows = rows.withColumn("parts", F.ceil(F.col("count") / PART).cast("int"))
    own = F.pmod(F.xxhash64(key), F.col("parts")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.where((F.col("parts") == 1) | (F.col("own") != F.col("other")))
    group = F.xxhash64(bucket, F.least("own", "other"), F.greatest("own", "other"))
    kept = [c for c in items.columns if c != bucket]
    return rows.select(group.alias("group"), *kept).repartition("group").sortWithinPartitions("group", key)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of a dealt table, cut only between groups."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]) if rest else table
        groups = rest["group"].to_numpy()
        cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
        if cut:
            yield rest.slice(0, cut).combine_chunks()
        rest = rest.slice(cut)
    if rest and rest.num_rows:
        yield rest.combine_chunks()


def spanning_links(groups: np.ndarray, prepare: Callable[[np.ndarray], Near]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all items of a group (equal, adjacent numbers in
    ``groups``) which chains of close pairs join, as two arrays of places.

    Every item is compared with the one ``shift`` places on, for all shifts that
    stay within a group. Large groups stand first, so later shifts only pass
    over those; ``prepare`` gets that order of the items. Pairs that are joined
    already are not compared.
    """
    _, start, size = np.unique(groups, return_index=True, return_counts=True)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    ends = np.cumsum(size)
    rows = np.arange(len(groups)) - np.repeat(ends - size, size) + np.repeat(start, size)
    end_of_group = np.repeat(ends, size)
    label = np.arange(len(groups))
    near = prepare(rows)
    found = []
    for shift in range(1, int(size[0]) if len(size) else 1):
        n = int(ends[np.searchsorted(-size, -shift) - 1])
        here = np.arange(n - shift)
        compare = (here + shift < end_of_group[here]) & (label[here] != label[here + shift])
        if not compare.any():
            continue
        close = np.flatnonzero(near(shift, compare))
        for a, b in zip(close.tolist(), (close + shift).tolist(), strict=True):
            a, b = _root(label, a), _root(label, b)
            if a != b:
                label[max(a, b)] = min(a, b)
                found.append((a, b))
        if len(close):
            while not np.array_equal(label, label[label]):
                label = label[label]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return rows[a], rows[b]


def _root(label: np.ndarray, at: int) -> int:
    while label[at] != at:
        at = int(label[at])
    return at
