"""Landing raw messages by community, kind and weekly period, and reading
slices of the message log back.

The landed table is Parquet partitioned by community, kind and period
(Sunday-anchored 7-day windows of created_utc, UTC), so later jobs read
only the periods they need. Resumable landing writes each run to a folder of
its own and then records, per period, the run that holds it and a digest of
its rows. Readers take the recorded runs only, so a half-written period is
never seen, and a period whose rows have changed since is landed again.

Folder names can't tell an empty community from a missing one, nor '007' from
the number 7. Folders are therefore named by a marked copy, and the files keep
the community itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_to_day, epoch_to_timestamp, period_label, unix_seconds_literal
from ..sources.tables import read_log

PARTITION_COLUMNS = ["community_folder", "kind", "period"]
EPOCH_COLUMNS = {"posts": ["created_utc", "retrieved_on", "created"], "comments": ["created_utc", "retrieved_on", "created", "edited"]}
LANDED_COLUMNS = ["kind", "community", "period", "id", "created_utc", "retrieved_on"]


def community_folder() -> Column:
    """A name for the community's folder that stands for it exactly."""
    return F.concat(F.lit("c-"), F.col("community")).alias("community_folder")


def landing_rows(df: DataFrame, kind: str) -> DataFrame:
    """All raw columns, epoch seconds as UTC timestamps, plus the folder of the
    community, kind and period."""
    period = period_label(epoch_to_day("created_utc"))
    epoch = EPOCH_COLUMNS[kind]
    cols = [epoch_to_timestamp(c).alias(c) if c in epoch else F.col(c) for c in df.columns]
    return df.select(*cols, community_folder(), F.lit(kind).alias("kind"), period.alias("period"))


def write_landed(rows: DataFrame, root: str) -> None:
    """Write landed rows, replacing what ``root`` held.

    Rows are rebalanced over the partition columns first: adaptive execution
    splits a community that holds most of the rows over several tasks and puts
    small ones together, so files are few and even.
    """
    rows.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(root)


def weekly_landing(posts: DataFrame, comments: DataFrame, root: str) -> None:
    """Land both kinds under one root, replacing earlier output of a rerun."""
    write_landed(landing_rows(posts, "posts"), f"{root}/posts")
    write_landed(landing_rows(comments, "comments"), f"{root}/comments")


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed table with its listed columns; periods read back as text,
    the NULL period as NULL."""
    posts, comments = (spark.read.parquet(f"{root}/{kind}").select(*LANDED_COLUMNS) for kind in ("posts", "comments"))
    return posts.unionByName(comments)


COMMIT_SCHEMA = "period string, run string, at timestamp, rows long, digest decimal(38,0)"


def committed_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per landed period, the run that holds it, and the number and digest of its rows."""
    log = read_log(spark, f"{root}/commits", COMMIT_SCHEMA)
    latest = log.groupBy("period").agg(F.max_by(F.struct("run", "rows", "digest"), "at").alias("_l"))
    return latest.select("period", "_l.*")


def resume_landing(spark: SparkSession, rows: DataFrame, root: str) -> int:
    """Land the periods of ``rows`` that are new or have changed, all in one
    pass; returns how many those are.

    ``rows`` is the output of :func:`landing_rows` for the whole message log of
    one kind, so a late row brings its whole period with it. A run that stops
    anywhere records nothing, and the next one lands the same periods.
    """
    digest = F.sum(F.xxhash64("id", "retrieved_on").cast("decimal(38,0)")).alias("digest")
    now = rows.groupBy("period").agg(F.count("*").alias("rows"), digest)
    landed = committed_periods(spark, root)
    same = now["period"].eqNullSafe(landed["period"]) & (now["rows"] == landed["rows"]) & (now["digest"] == landed["digest"])
    # One row per week of the calendar, however many messages there are.
    changed = now.join(landed, same, "left_anti").collect()
    if not changed:
        return 0
    labels = [r["period"] for r in changed if r["period"] is not None]
    pending = F.col("period").isin(labels)
    if len(labels) < len(changed):
        pending = F.col("period").isNull() | pending
    run = f"r-{uuid.uuid4().hex}"
    write_landed(rows.where(pending), f"{root}/runs/run={run}")
    entries = [(r["period"], run, dt.datetime.now(dt.UTC), r["rows"], r["digest"]) for r in changed]
    spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return len(changed)


def read_committed(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all committed periods of one kind, with the listed columns."""
    landed = spark.read.parquet(f"{root}/runs")
    held = committed_periods(spark, root).select("run", F.col("period").alias("_period"))
    return landed.join(
        held, (landed["run"] == held["run"]) & landed["period"].eqNullSafe(held["_period"]), "left_semi"
    ).select(*LANDED_COLUMNS)


DELIVERY_SCHEMA = "delivery string, run string"
DELIVERED_SCHEMA = "kind string, community string, period string, id string, created_utc timestamp, retrieved_on timestamp, run string"


def land_delivery(spark: SparkSession, rows: DataFrame, root: str, delivery: str) -> None:
    """Add a delivery of landing rows to what is landed.

    Late rows get files of their own beside those of their week, so no week is
    rewritten. The delivery counts once it is recorded; one that is recorded
    already changes nothing.
    """
    if read_log(spark, f"{root}/deliveries", DELIVERY_SCHEMA).where(F.col("delivery") == delivery).limit(1).count():
        return
    run = f"r-{uuid.uuid4().hex}"
    write_landed(rows, f"{root}/runs/run={run}")
    spark.createDataFrame([(delivery, run)], DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/deliveries")


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """All delivered rows, with the listed columns and their ``delivery``."""
    recorded = read_log(spark, f"{root}/deliveries", DELIVERY_SCHEMA)
    rows = read_log(spark, f"{root}/runs", DELIVERED_SCHEMA)
    return rows.join(recorded, "run").select(*LANDED_COLUMNS, "delivery")


def late_rows_report(landed: DataFrame, first: str, second: str) -> DataFrame:
    """Per kind, community and period: the rows of two deliveries, how many of
    the second came late, and the ids that only the second one holds."""
    rows = [F.count_if(F.col("delivery") == d).alias(n) for d, n in ((first, "first_rows"), (second, "second_rows"))]
    # By id first, so a week that holds most of the rows is spread over tasks.
    by_id = landed.groupBy("kind", "community", "period", "id").agg(*rows)
    only_second = (F.col("first_rows") == 0) & (F.col("second_rows") > 0)
    sums = by_id.groupBy("kind", "community", "period").agg(
        F.count_if(only_second).alias("new_ids"), F.sum("first_rows").alias("first_rows"), F.sum("second_rows").alias("second_rows")
    )
    late = F.when(F.col("first_rows") > 0, F.col("second_rows")).otherwise(0)
    return sums.select("kind", "community", "period", "first_rows", "second_rows", late.alias("late_rows"), "new_ids")


def landing_manifest(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per (community, kind, period) holding rows: rows, distinct ids and the
    first and last creation times."""
    rows = landing_rows(posts.select("id", "community", "created_utc"), "posts").unionByName(
        landing_rows(comments.select("id", "community", "created_utc"), "comments")
    )
    return rows.groupBy("community", "kind", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.min("created_utc").alias("first"),
        F.max("created_utc").alias("last"),
    )


def time_range_extract(
    posts: DataFrame, comments: DataFrame, communities: list[str], lo: str, hi: str
) -> DataFrame:
    """Messages of the listed communities with lo <= created_utc < hi (UTC
    'yyyy-MM-dd HH:mm:ss' bounds). The predicates compare the raw epoch
    column, so they reach the Parquet scan as pushed filters."""
    lo_s, hi_s = unix_seconds_literal(lo), unix_seconds_literal(hi)

    def one(df: DataFrame, kind: str) -> DataFrame:
        return df.where(
            F.col("community").isin(communities) & (F.col("created_utc") >= lo_s) & (F.col("created_utc") < hi_s)
        ).select(
            F.lit(kind).alias("kind"), "id", "community", epoch_to_timestamp("created_utc").alias("created_utc"), "retrieved_on"
        )

    return one(posts, "post").unionByName(one(comments, "comment"))


def page_after_cursor(
    messages: DataFrame, community: str, cursor_time: str, cursor_id: str, n: int = 500
) -> DataFrame:
    """The next n distinct (created_utc, id) after a cursor, in time then id
    order, numbered from 1. Paging again from the last row's pair visits
    every message once, even with many messages in one second."""
    t = unix_seconds_literal(cursor_time)
    after = (F.col("created_utc") > t) | ((F.col("created_utc") == t) & (F.col("id") > F.lit(cursor_id)))
    candidates = (
        messages.where((F.col("community") == community) & F.col("created_utc").isNotNull() & after)
        .select("created_utc", "id")
        .distinct()
    )
    page = candidates.orderBy("created_utc", "id").limit(n)
    w = Window.orderBy("created_utc", "id")
    return page.select(
        F.row_number().over(w).cast("int").alias("pos"), "id", epoch_to_timestamp("created_utc").alias("created_utc")
    )
