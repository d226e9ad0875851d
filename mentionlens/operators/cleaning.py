"""Cleaning of raw posts and comments into one message table.

Cleaning keeps the eight message columns, drops every row that misses one
of its required values, turns epoch seconds into UTC timestamps and, for
comments, gives them the post layout. Nothing is deduplicated: exact
repeats and re-fetched ids are kept as often as they occur.

All steps are narrow projections and filters, so they fuse into the scan
and the NULL tests reach Parquet as pushed IsNotNull filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_to_day, epoch_to_timestamp
from ..sources.schemas import COMMENT_REQUIRED, MESSAGE_COLUMNS, POST_REQUIRED

POST = "post"
COMMENT = "comment"


def all_present(columns: list[str]) -> Column:
    """True when none of the columns is NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop a row if any required column is NULL (empty strings are values)."""
    return df.where(all_present(required))


def clean_posts(posts: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Raw posts to the eight-column message table.

    ``required`` defaults to all eight columns, so a post without flair or
    body is dropped; pass a shorter list to keep such posts.
    """
    required = POST_REQUIRED if required is None else required
    return drop_incomplete(posts.select(*MESSAGE_COLUMNS), required).withColumn(
        "created_utc", epoch_to_timestamp("created_utc")
    )


def conform_comments(comments: DataFrame) -> DataFrame:
    """Give comments the post layout: body becomes selftext, flair and title
    are empty strings and num_comments is 0."""
    return comments.select(
        F.col("author"),
        epoch_to_timestamp("created_utc").alias("created_utc"),
        F.col("id"),
        F.lit("").alias("link_flair_text"),
        F.lit(0).cast("bigint").alias("num_comments"),
        F.col("body").alias("selftext"),
        F.col("community"),
        F.lit("").alias("title"),
    )


def clean_comments(comments: DataFrame) -> DataFrame:
    """Raw comments, cleaned and conformed to the message layout."""
    return conform_comments(drop_incomplete(comments, COMMENT_REQUIRED))


def union_messages(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Cleaned posts and comments stacked by column name, tagged by kind."""
    p = clean_posts(posts).select(F.lit(POST).alias("kind"), *MESSAGE_COLUMNS)
    c = clean_comments(comments).select(F.lit(COMMENT).alias("kind"), *MESSAGE_COLUMNS)
    return p.unionByName(c)


def message_texts(
    posts: DataFrame,
    comments: DataFrame,
    extra: list[str] | None = None,
    post_required: list[str] = POST_REQUIRED,
    comment_required: list[str] = COMMENT_REQUIRED,
) -> DataFrame:
    """The narrow form of the cleaned messages that mention counting needs.

    Columns: kind, day (UTC date), text, plus ``extra`` raw columns. Only
    these columns are read from the files, and the cleaning filters are
    pushed to the scan. A row that misses one of the required columns is
    dropped.
    """
    extra = extra or []
    p = drop_incomplete(posts, post_required).select(
        F.lit(POST).alias("kind"),
        epoch_to_day("created_utc").alias("day"),
        F.col("selftext").alias("text"),
        *[F.col(c) for c in extra],
    )
    c = drop_incomplete(comments, comment_required).select(
        F.lit(COMMENT).alias("kind"),
        epoch_to_day("created_utc").alias("day"),
        F.col("body").alias("text"),
        *[F.col(c) for c in extra],
    )
    return p.unionByName(c)


def raw_message_texts(posts: DataFrame, comments: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Like :func:`message_texts` but over raw, uncleaned rows.

    ``day`` is NULL where created_utc is NULL.
    """
    extra = extra or []
    p = posts.select(
        F.lit(POST).alias("kind"),
        epoch_to_day("created_utc").alias("day"),
        F.col("selftext").alias("text"),
        *[F.col(c) for c in extra],
    )
    c = comments.select(
        F.lit(COMMENT).alias("kind"),
        epoch_to_day("created_utc").alias("day"),
        F.col("body").alias("text"),
        *[F.col(c) for c in extra],
    )
    return p.unionByName(c)


def missing_fields(required: list[str]) -> Column:
    """Comma-joined names of the NULL required columns, in the listed order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def quarantine(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Rows that fail cleaning, with the names of their missing fields.

    Columns: kind, id, retrieved_on (UTC timestamp), missing.
    """
    p = posts.where(~all_present(POST_REQUIRED)).select(
        F.lit(POST).alias("kind"),
        "id",
        epoch_to_timestamp("retrieved_on").alias("retrieved_on"),
        missing_fields(POST_REQUIRED).alias("missing"),
    )
    c = comments.where(~all_present(COMMENT_REQUIRED)).select(
        F.lit(COMMENT).alias("kind"),
        "id",
        epoch_to_timestamp("retrieved_on").alias("retrieved_on"),
        missing_fields(COMMENT_REQUIRED).alias("missing"),
    )
    return p.unionByName(c)


def validate_and_route(posts: DataFrame, comments: DataFrame, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Write valid rows on to the clean message table and failing rows, whole,
    to a quarantine table; return the quarantine report.

    The clean table is partitioned by kind; quarantined posts and comments
    keep all their raw columns in their own folders.
    """
    msgs = union_messages(posts, comments)
    msgs.write.mode("overwrite").partitionBy("kind").parquet(clean_dir)
    posts.where(~all_present(POST_REQUIRED)).withColumn(
        "missing", missing_fields(POST_REQUIRED)
    ).write.mode("overwrite").parquet(f"{quarantine_dir}/kind=post")
    comments.where(~all_present(COMMENT_REQUIRED)).withColumn(
        "missing", missing_fields(COMMENT_REQUIRED)
    ).write.mode("overwrite").parquet(f"{quarantine_dir}/kind=comment")
    return quarantine(posts, comments)
