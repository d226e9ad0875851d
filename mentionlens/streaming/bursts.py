"""Bursts of attention: stretches in which an entity is mentioned again and
again without a long pause.

Each micro-batch is reduced to spans of mentions and written under its batch id,
replacing any earlier attempt. Spans of different batches are joined when the
table is read. So no mention is dropped for being late, however late it is: it
may lengthen a burst or join two. Spark's session windows would have to drop late
ones, or keep all sessions in memory for ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_to_day, epoch_to_timestamp
from ..operators.matching import EntityDictionary, explode_mentions
from ..sources.tables import read_log

PAUSE = 1800
SPANS = "entity string, started long, ended long, messages long"


def _join_within(spans: DataFrame, keys: list[str], pause: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("started", "ended")
    before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("started") - before <= pause, 0).otherwise(1)
    runs = spans.withColumn("_new", new).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = runs.groupBy(*keys, "_run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("messages").alias("messages")
    )
    return joined.drop("_run")


def join_spans(spans: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Join an entity's spans (started and ended in epoch seconds) that lie at
    most ``pause`` seconds apart.

    Those that start on the same day are joined first. What is left of a day is
    bounded by its length, so an entity with most of the mentions is spread over
    tasks.
    """
    by_day = _join_within(spans.withColumn("_day", epoch_to_day("started")), ["entity", "_day"], pause)
    return _join_within(by_day.drop("_day"), ["entity"], pause)


def mention_spans(messages: DataFrame, dictionary: EntityDictionary, pause: int = PAUSE) -> DataFrame:
    """Spans of mentions in cleaned messages (created_utc, text)."""
    hits = explode_mentions(messages.select("created_utc", "text"), dictionary)
    seconds = hits.groupBy("entity", "created_utc").agg(F.count("*").alias("messages"))
    return join_spans(seconds.select("entity", F.col("created_utc").alias("started"), F.col("created_utc").alias("ended"), "messages"), pause)


def run_bursts(messages: DataFrame, dictionary: EntityDictionary, store: str, checkpoint: str, pause: int = PAUSE) -> None:
    """Add all messages of the stream that have arrived to the stored spans."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        mention_spans(batch, dictionary, pause).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_bursts(spark: SparkSession, store: str, fewest: int = 3, pause: int = PAUSE) -> DataFrame:
    """Bursts of at least ``fewest`` messages, with their first and last time."""
    spans = join_spans(read_log(spark, store, SPANS), pause).where(F.col("messages") >= fewest)
    return spans.select("entity", epoch_to_timestamp("started").alias("started"), epoch_to_timestamp("ended").alias("ended"), "messages")
