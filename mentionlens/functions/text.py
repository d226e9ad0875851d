"""Text expressions shared by matching and naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: str | Column) -> Column:
    """Unicode lowercasing only: no trimming, accent or space folding."""
    return F.lower(_col(c))


def entity_slug(c: str | Column) -> Column:
    """Table-name form of an entity: whitespace runs become '_', then lowercase.

    Dots, apostrophes and accents are kept ('St. Aldric' gives 'st._aldric').
    """
    return F.lower(F.regexp_replace(_col(c), r"\s+", "_"))
