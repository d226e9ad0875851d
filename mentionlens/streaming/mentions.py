"""Streaming mention counts over posts and comments as they arrive.

``run_daily_mentions`` keeps daily counts in a stored table that is exact
whatever the batch split and however late rows arrive: nothing is dropped
for lateness. Each micro-batch is reduced to its own small dense count
table and written under its batch id, replacing any earlier attempt of the
same batch; progress is checkpointed by Structured Streaming. A restart
re-runs at most the unfinished batch, and its output replaces the partial
one, so no batch is lost or counted twice. Reading the table sums the
per-batch partials, a few rows per day and entity.

``run_windowed_mentions`` is the event-time variant: daily tumbling windows
with a watermark, emitting each window once when it closes and dropping
rows that arrive after their window closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import drop_incomplete, message_texts
from ..operators.matching import EntityDictionary, explode_mentions
from ..operators.mentions import mention_grid
from ..sources.schemas import COMMENT_REQUIRED, COMMENTS_SCHEMA, POSTS_SCHEMA
from ..sources.tables import file_stream


def message_stream(
    spark: SparkSession, posts_path: str, comments_path: str, files_per_batch: int | None = None, extra: list[str] | None = None
) -> DataFrame:
    """Cleaned messages (kind, day, text and ``extra``) from two Parquet file streams."""
    posts = file_stream(spark, POSTS_SCHEMA, posts_path, files_per_batch)
    comments = file_stream(spark, COMMENTS_SCHEMA, comments_path, files_per_batch)
    return message_texts(posts, comments, extra)


def run_daily_mentions(
    messages: DataFrame, dictionary: EntityDictionary, store: str, checkpoint: str, available_now: bool = True
):
    """Start (and with ``available_now``, finish) the streaming count.

    Returns the StreamingQuery; with ``available_now`` it has already
    processed everything available and stopped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = mention_grid(batch, dictionary, ["day"]).select(
            "day", "entity", "idx", "posts", "comments", "posts_comments"
        )
        partial.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_daily_mentions(spark: SparkSession, store: str) -> DataFrame:
    """The stored daily counts: per-batch partials summed per day and entity."""
    partials = spark.read.parquet(store)
    return partials.groupBy("day", "entity", "idx").agg(
        F.sum("posts").alias("posts"), F.sum("comments").alias("comments"), F.sum("posts_comments").alias("posts_comments")
    )


def run_windowed_mentions(
    spark: SparkSession,
    comments_path: str,
    dictionary: EntityDictionary,
    sink: str,
    checkpoint: str,
    delay: str = "2 days",
    files_per_batch: int | None = None,
):
    """Mentions per entity in daily event-time windows over a comment stream.

    Rows later than ``delay`` behind the newest event time seen are dropped;
    each window is written once, when the watermark passes its end.
    """
    comments = file_stream(spark, COMMENTS_SCHEMA, comments_path, files_per_batch)
    clean = drop_incomplete(comments, COMMENT_REQUIRED).select(
        F.timestamp_seconds("created_utc").alias("event_time"), F.col("body").alias("text")
    )
    # The watermark is set before matching: messages without a mention advance it too.
    hits = explode_mentions(clean.withWatermark("event_time", delay), dictionary)
    counts = (
        hits.groupBy(F.window("event_time", "1 day").alias("w"), "entity")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "entity", "mentions")
    )
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    return query

