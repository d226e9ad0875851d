"""Reply trees of discussions, rebuilt from each comment's parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def reply_trees(comments: DataFrame) -> DataFrame:
    """Per comment id: ``root``, the parent_id at which its chain of parents ends
    (a post, or a comment that is missing); ``depth``, the comments on that chain,
    itself included; and ``replies``, how many comments stand below it. All three
    are NULL where the chain runs into a cycle.

    Every round doubles the distance that a comment sees up and down its chain,
    so rounds grow with the logarithm of the deepest thread. Each one is written
    to the checkpoint folder. Of rows that repeat an id, the latest fetch counts.
    """
    shared_dir(comments.sparkSession)
    latest = comments.groupBy("id").agg(F.max_by("parent_id", "retrieved_on").alias("parent_id"))
    parent = F.when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", 4, 1 << 30))
    known = latest.select(F.col("id").alias("above"))
    nodes = latest.withColumn("up", parent).join(known, F.col("up") == F.col("above"), "left")
    # ``above`` is the comment so many steps up, until the chain has ended at ``root``;
    # ``size`` counts the comments as far below, the comment itself included.
    nodes = nodes.select(
        "id", "above", F.when(F.col("above").isNull(), F.col("parent_id")).alias("root"), F.lit(1).alias("depth"), F.lit(1).cast("long").alias("size")
    ).checkpoint()
    before, left = None, nodes.where("above is not null").count()
    # Each round ends some chain, until only those are left that run into a cycle.
    while left and left != before:
        ahead = nodes.select(*(F.col(c).alias(f"_{c}") for c in ("id", "above", "root", "depth")))
        below = nodes.where("above is not null").groupBy(F.col("above").alias("_below")).agg(F.sum("size").alias("more"))
        moved = nodes.join(ahead, F.col("above") == F.col("_id"), "left").join(below, F.col("id") == F.col("_below"), "left")
        # Around a cycle, figures grow without end, and aren't used.
        nodes = moved.select(
            "id",
            F.col("_above").alias("above"),
            F.coalesce("root", "_root").alias("root"),
            F.try_add("depth", F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.try_add("size", F.coalesce("more", F.lit(0))).alias("size"),
        ).checkpoint()
        before, left = left, nodes.where("above is not null").count()
    ended = F.col("above").isNull()
    return nodes.select(
        "id", F.when(ended, F.col("root")).alias("root"), F.when(ended, F.col("depth")).alias("depth"), F.when(ended, F.col("size") - 1).alias("replies")
    )
