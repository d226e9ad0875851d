"""Exact duplicates of texts, found by progressive refinement.

Texts can only be equal if their lengths are, and then the hashes of their
beginnings, and then those of the whole texts. Each step looks closer at the
groups that the step before it left with two members or more, so a text that
differs early is never hashed whole. White space counts as equal to one blank.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.session import shared_dir

PREFIX_CHARACTERS = 64
# Groups of equal length and beginning that are sent to every task. With more of
# them, sending texts to their groups would cost more than hashing all texts.
BROADCAST_GROUPS = 500_000


def normalised(text: Column) -> Column:
    """The text with each run of blanks and control white space as one blank;
    a null text is empty."""
    # A single blank is left as it is, so most words cost no replacement.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_copies(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every row of ``documents`` with its group of equal texts.

    Gives ``id``; ``row``, a struct of all columns but the text; ``keep_id``, the
    smallest id of the group; ``group_size``; and ``kept``, which holds for one
    row of each group, one with that id. Null texts equal empty ones. Rows that
    repeat an id are rows like others, and those without an id are only kept
    where the whole group has none. No rows give no rows.

    Only hashes are shuffled, never texts. A group of any size is counted before
    it is shuffled.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/copies-{uuid.uuid4().hex}"
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column]
    texts = documents.select(F.col(id_column).alias("id"), F.struct(*others).alias("row"), normalised(F.col(text_column)).alias("text"))
    beginning = F.xxhash64(F.substring("text", 1, PREFIX_CHARACTERS))
    sized = texts.select("id", "row", "text", F.length("text").alias("length"), beginning.alias("beginning"))

    groups = sized.groupBy("length", "beginning").count().where(F.col("count") > 1).select("length", "beginning")
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups").withColumn("shared", F.lit(True))
    if groups.count() <= BROADCAST_GROUPS:
        sized = sized.join(F.broadcast(groups), ["length", "beginning"], "left")
    else:
        sized = sized.withColumn("shared", F.lit(True))
    whole = F.when(F.col("shared"), F.sha2("text", 256))
    # The number tells rows with equal ids apart; it is fixed once written.
    sized.select("id", "row", whole.alias("whole"), F.monotonically_increasing_id().alias("number")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "number"))
    copies = rows.where("whole is not null").groupBy("whole").agg(first.alias("first"), F.count("*").alias("group_size"))
    copies = copies.where("group_size > 1").select("whole", "first.id", "first.number", "group_size").toDF(
        "whole", "keep_id", "keep_number", "group_size"
    )
    # Written first, so that Spark can join the rows of a very large group in parts.
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    # Rows without a group would all meet in one task of the join.
    key = F.coalesce("whole", F.col("number").cast("string"))
    marked = rows.withColumn("whole", key).join(copies, "whole", "left")
    alone = F.col("group_size").isNull()
    return marked.select(
        "id",
        "row",
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("number") == F.col("keep_number"))).alias("kept"),
    )
