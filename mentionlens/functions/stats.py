"""Aggregate expressions for correlation and least squares.

Pearson r is built from the regr_* sums rather than ``corr``: ``corr``
raises under ANSI mode when a series is constant, while dividing with
``try_divide`` returns NULL, which is what every report wants for a series
with zero variance. The same expressions work as grouped aggregates and over
window frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column, over: WindowSpec | None = None) -> Column:
    """Pearson correlation of x and y over the group, or over the window
    frame ``over``; NULL on zero variance."""
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    sums = [F.regr_sxy(yc, xc), F.regr_sxx(yc, xc), F.regr_syy(yc, xc)]
    if over is not None:
        sums = [s.over(over) for s in sums]
    sxy, sxx, syy = sums
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def ols(x: str | Column, y: str | Column) -> dict[str, Column]:
    """Ordinary least squares of y on x over the group.

    slope and intercept are NULL when x has zero variance; r2 is also NULL
    when y has zero variance (``regr_r2`` would say 1 there).
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    slope = F.when(sxx > 0, F.try_divide(sxy, sxx))
    intercept = F.when(sxx > 0, F.avg(yc) - F.try_divide(sxy, sxx) * F.avg(xc))
    r2 = F.when((sxx > 0) & (syy > 0), F.try_divide(sxy * sxy, sxx * syy))
    return {"slope": slope, "intercept": intercept, "r2": r2}
