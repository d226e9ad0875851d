"""Streaming landing of raw comments into community, kind and weekly
period partitions, exactly once across restarts.

The file sink commits each micro-batch's files in its metadata log only
after they are written, and the checkpoint records which input was
consumed; readers of the sink folder see committed files only. A restart
therefore neither loses nor repeats a batch. Late rows land in the period
of their creation time, however late they arrive, since the period is a
pure function of created_utc and no watermark is involved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators.landing import LANDED_COLUMNS, PARTITION_COLUMNS, landing_rows
from ..sources.schemas import COMMENTS_SCHEMA
from ..sources.tables import file_stream


def run_comment_landing(
    spark: SparkSession, comments_path: str, sink: str, checkpoint: str, files_per_batch: int | None = None
):
    """Land every available comment file, then stop; returns the query."""
    stream = file_stream(spark, COMMENTS_SCHEMA, comments_path, files_per_batch)
    query = (
        landing_rows(stream, "comments")
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return query


def read_landed_comments(spark: SparkSession, sink: str):
    """The committed landed rows, in the landed layout."""
    return spark.read.parquet(sink).select(*LANDED_COLUMNS)
