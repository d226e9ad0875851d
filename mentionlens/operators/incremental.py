"""Daily mention counts kept up to date from changed weeks only.

The stored aggregate is Parquet partitioned by week (the Sunday on or
before the day). A log records a digest of the messages that each week had when
it was counted, and of the dictionary. An update hashes all messages, which costs
far less than matching them, and counts those weeks again, whole, whose digests
differ. It replaces their partitions and only then records them. So late, edited
and removed messages are followed, no week is counted twice, and a run stopped
before its log entry is repaired by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import week_start
from ..sources.tables import read_log, rows_digest
from .matching import EntityDictionary
from .mentions import mention_grid

# A week that has no messages any more has no digest.
WEEK_LOG_SCHEMA = "week date, digest decimal(38,0), dictionary string, at timestamp"


class DailyMentionStore:
    """Stored daily mention counts under ``root`` (``counts`` and ``digests``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.counts_dir = f"{root.rstrip('/')}/counts"
        self.log_dir = f"{root.rstrip('/')}/digests"

    def counted_weeks(self) -> DataFrame:
        """Each stored week with the digests it was counted from."""
        log = read_log(self.spark, self.log_dir, WEEK_LOG_SCHEMA)
        latest = log.groupBy("week").agg(F.max_by(F.struct("digest", "dictionary"), "at").alias("_l"))
        return latest.select("week", "_l.*").where("digest is not null")

    def update(self, messages: DataFrame, dictionary: EntityDictionary, all_weeks: bool = False) -> int:
        """Bring the store up to date with ``messages`` (kind, day, text), which
        hold every week in them completely; returns how many weeks have changed.
        With ``all_weeks``, stored weeks that they lack have no messages any more."""
        weekly = messages.where("day is not null").withColumn("week", week_start("day"))
        now = weekly.groupBy("week").agg(rows_digest(["kind", "day", "text"]).alias("digest"))
        now = now.withColumn("dictionary", F.lit(dictionary.digest()))
        # One row per week of the calendar, however many messages there are.
        held = {r["week"]: tuple(r) for r in self.counted_weeks().collect()}
        now = {r["week"]: tuple(r) for r in now.collect()}
        changed = [week for week, row in now.items() if held.get(week) != row]
        gone = [(week, None, None) for week in held if all_weeks and week not in now]
        if changed:
            counts = mention_grid(weekly.where(F.col("week").isin(changed)), dictionary, ["week", "day"]).select(
                "week", "day", "entity", "idx", "posts", "comments", "posts_comments"
            )
            (
                counts.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("week")
                .parquet(self.counts_dir)
            )
        entries = [(*row, dt.datetime.now(dt.UTC)) for row in [*(now[week] for week in changed), *gone]]
        if entries:
            self.spark.createDataFrame(entries, WEEK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_dir)
        return len(entries)

    def read(self) -> DataFrame:
        """The stored daily counts, same columns as the full daily count."""
        counts = read_log(self.spark, self.counts_dir, "day date, entity string, idx int, posts long, comments long, posts_comments long, week date")
        return counts.join(self.counted_weeks(), "week", "left_semi").select(
            "day", "entity", "idx", "posts", "comments", "posts_comments"
        )
