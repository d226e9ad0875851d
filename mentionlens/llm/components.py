"""Connected components of a large graph, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``node`` and
    ``component``, its smallest node.

    ``edges`` has two columns of one orderable type. Repeated edges and loops
    are harmless; a null end drops the edge; no edges give no rows.

    Each round points nodes at the smallest node nearby: first every larger
    neighbour of a node, then the node itself with its smaller neighbours.
    Rounds grow with the logarithm of the longest path. Every round is written
    to the shared checkpoint folder, so a lost executor costs one round at most.
    A hub's edges are never gathered in one task: minima are combined before
    the shuffle, and the joins back to them can be split.
    """
    shared_dir(edges.sparkSession)
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, state = _written(links)
    while True:
        links, new_state = _written(_towards_smallest(links))
        if new_state == state:
            break
        state = new_state
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Distinct links in the checkpoint folder, and a digest of them."""
    links = links.distinct().checkpoint()
    digest = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return links, tuple(digest)


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round; ``links`` point from larger to smaller nodes."""
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
    larger = links.select(F.col("to").alias("node"), F.col("node").alias("other"))
    links = larger.join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("to"))
    smallest = links.groupBy("node").agg(F.min("to").alias("low"))
    moved = links.join(smallest, "node").where(F.col("to") != F.col("low"))
    return smallest.withColumnRenamed("low", "to").union(moved.select(F.col("to").alias("node"), F.col("low").alias("to")))
