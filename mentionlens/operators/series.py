"""What needs an entity's whole daily series at once: level shifts, and how far
a correlation can be trusted.

A task receives one series, a value for each day of the calendar, however many
messages there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import pearson

SHORTEST_LEVEL = 7
BLOCK_DAYS = 14
RESAMPLES = 5000
# Resamples that are held in memory at once.
HELD = 500


def level_starts(values: np.ndarray, shortest: int = SHORTEST_LEVEL) -> tuple[int, ...]:
    """Where the levels of a series start, each at least ``shortest`` values long.

    The split has the smallest sum of squared distances from the levels' means,
    plus a price for each level that grows with the noise between neighbours.
    Ties go to fewer levels, then to the earlier start. The best split up to
    each place is found from the best splits up to the places before it.
    """
    n = len(values)
    if n < 2 * shortest:
        return (0,)
    price = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    # Relative to the first value, so a constant series costs exactly nothing.
    x = values - values[0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    same = 1e-12 * squares[-1]
    costs = np.zeros(n + 1)
    splits: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(shortest, n + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        distance = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        cost = costs[starts] + distance + price
        costs[end] = cost.min()
        tied = starts[cost <= costs[end] + same].tolist()
        splits[end] = min(((*splits[s], s) for s in tied), key=lambda split: (len(split), split))
    return splits[n]


def level_shifts(shares: DataFrame) -> DataFrame:
    """The lasting levels of each entity's share of the discussion, in day order.

    ``shares`` holds (entity, day, share). Every level after the first starts
    with a shift.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        days, values = rows["day"].to_numpy(), rows["share"].to_numpy(float)
        starts = level_starts(values)
        ends = [*starts[1:], len(values)]
        levels = [
            (rows["entity"].iloc[0], i + 1, days[a], days[b - 1], values[a:b].mean())
            for i, (a, b) in enumerate(zip(starts, ends, strict=True))
        ]
        return pd.DataFrame(levels, columns=["entity", "segment", "first_day", "last_day", "level"])

    series = shares.select("entity", "day", "share")
    return series.groupBy("entity").applyInPandas(split, "entity string, segment int, first_day date, last_day date, level double")


def resampled_correlations(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, resamples: int = RESAMPLES) -> np.ndarray:
    """Pearson's r of resamples that join blocks of neighbouring days; those in
    which a series is constant are left out."""
    n = len(x)
    size = min(BLOCK_DAYS, n)
    found = []
    for first in range(0, resamples, HELD):
        starts = rng.integers(0, n - size + 1, (min(HELD, resamples - first), -(-n // size), 1))
        days = (starts + np.arange(size)).reshape(len(starts), -1)[:, :n]
        a, b = x[days], y[days]
        vary = (np.ptp(a, axis=1) > 0) & (np.ptp(b, axis=1) > 0)
        a, b = (v[vary] - v[vary].mean(axis=1, keepdims=True) for v in (a, b))
        found.append((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)))
    return np.concatenate(found)


def correlation_intervals(panel: DataFrame) -> DataFrame:
    """r of combined mentions and cases per entity, and between which values
    (``low``, ``high``) it lies in 90 % of resamples of the days.

    Neighbouring days are alike, so days are drawn in blocks. The draws have a
    fixed seed for each entity. The bounds are NULL where r is.
    """
    r = pearson("posts_comments", "cases", over=Window.partitionBy("entity"))
    rows = panel.select("entity", "idx", "date", "posts_comments", "cases", r.alias("r"))

    def interval(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        low = high = None
        if pd.notna(first["r"]):
            rows = rows.sort_values("date")
            x, y = (rows[c].to_numpy(float) for c in ("posts_comments", "cases"))
            found = resampled_correlations(x, y, np.random.default_rng(int(first["idx"])))
            if len(found):
                low, high = np.quantile(found, [0.05, 0.95])
        return pd.DataFrame([(first["entity"], first["idx"], first["r"], low, high)], columns=["entity", "idx", "r", "low", "high"])

    return rows.groupBy("entity").applyInPandas(interval, "entity string, idx int, r double, low double, high double")
