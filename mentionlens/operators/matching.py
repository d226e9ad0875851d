"""Matching message text against the entity dictionary.

A message mentions an entity when its lowercased text contains the
lowercased name as a substring, counted once per message and entity.
Nested names both match ('Upper Tarn' text mentions Tarn and Upper Tarn),
and names inside ordinary words match too ('narrow' mentions Arrow). A
single regex alternation would miss such overlaps, so every name is tested.

The names become literals of one projection: per message, an array of the
entities it contains. The text never leaves the scan task, the match fuses
with the scan in whole-stage code generation, and no join or shuffle is
needed. Cost grows with text size times dictionary size, which suits
dictionaries of up to some thousands of names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_case

TEXT_LC = "_text_lc"


class EntityDictionary:
    """The ordered entity dictionary: ``entries`` holds (idx, entity) in idx
    order, ``df`` the same as a DataFrame."""

    def __init__(self, terms: DataFrame):
        self.df = terms.select(F.col("idx").cast("int").alias("idx"), F.col("entity"))
        self.entries = [(int(r["idx"]), r["entity"]) for r in self.df.orderBy("idx").collect()]

    # -- literals -------------------------------------------------------
    def entity_array(self) -> Column:
        """Literal array of struct(idx, entity) in dictionary order."""
        return F.array(
            *[
                F.struct(F.lit(i).cast("int").alias("idx"), F.lit(e).alias("entity"))
                for i, e in self.entries
            ]
        )

    def digest(self) -> str:
        """Tells whether stored results come from the same dictionary."""
        return hashlib.sha256(repr(self.entries).encode()).hexdigest()

    def names(self) -> list[str]:
        return [e for _, e in self.entries]

    def places(self, text_lc: Column) -> list[Column]:
        """For each entity its place in the dictionary, from 0, if a lowercased
        text mentions it, else NULL."""
        return [F.when(text_lc.contains(fold_case(F.lit(e))), F.lit(i)) for i, (_, e) in enumerate(self.entries)]

    def matches(self, text_lc: Column) -> Column:
        """Array of struct(idx, entity) of the entities a lowercased text
        mentions, in dictionary order; empty for NULL text."""
        return F.transform(F.array_compact(F.array(*self.places(text_lc))), lambda i: F.get(self.entity_array(), i))

    def flags(self, text_lc: Column) -> Column:
        """Array of 0/1 per entity in dictionary order; all zeros for NULL text."""
        return F.array(
            *[
                F.coalesce(text_lc.contains(fold_case(F.lit(e))).cast("int"), F.lit(0))
                for _, e in self.entries
            ]
        )

    # -- grids ----------------------------------------------------------
    def densify(self, keys: DataFrame) -> DataFrame:
        """Every row of ``keys`` paired with every entity (idx, entity), by
        exploding a literal array: no join."""
        return keys.select("*", F.explode(self.entity_array()).alias("_e")).select(
            *[F.col(c) for c in keys.columns], F.col("_e.idx").alias("idx"), F.col("_e.entity").alias("entity")
        )


def lowered(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by its lowercased form, computed once."""
    return df.withColumn(TEXT_LC, fold_case(text_col)).drop(text_col)


def explode_mentions(
    msgs: DataFrame, dictionary: EntityDictionary, text_col: str = "text", keep_unmatched: bool = False
) -> DataFrame:
    """One row per (message row, mentioned entity), with the message's other
    columns, ``idx`` and ``entity``; the text column is dropped.

    With ``keep_unmatched`` a message that mentions nothing gives one row
    with NULL idx and entity, so callers still see its keys.
    """
    other = [c for c in msgs.columns if c != text_col]
    low = lowered(msgs, text_col)
    if keep_unmatched:
        found = low.select(*other, F.explode_outer(dictionary.matches(F.col(TEXT_LC))).alias("_m"))
    else:
        # Filtering after the explode keeps matching in generated code.
        places = low.select(*other, F.explode(F.array(*dictionary.places(F.col(TEXT_LC)))).alias("_i"))
        found = places.where("_i is not null").select(*other, F.get(dictionary.entity_array(), F.col("_i")).alias("_m"))
    return found.select(
        *other, F.col("_m.idx").alias("idx"), F.col("_m.entity").alias("entity")
    )


def mention_flags(msgs: DataFrame, dictionary: EntityDictionary, text_col: str = "text") -> DataFrame:
    """Add ``flags``: one 0/1 per dictionary entity, in idx order."""
    other = [c for c in msgs.columns if c != text_col]
    low = lowered(msgs, text_col)
    return low.select(*other, dictionary.flags(F.col(TEXT_LC)).alias("flags"))
