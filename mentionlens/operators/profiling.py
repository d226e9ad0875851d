"""Row-count profiles and data-quality reports of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_to_day
from ..sources.schemas import COMMENT_REQUIRED, POST_REQUIRED
from .cleaning import all_present
from .matching import EntityDictionary

LATE_SECONDS = 30 * 86400


def _stages(df: DataFrame, stages: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("row_count")) for s in stages])
    return df.select(F.explode(cells).alias("_s")).select("_s.stage", "_s.row_count")


def profile_messages(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Rows before and after cleaning, over both message kinds.

    One pass per table: the cleaned count is a conditional count of the
    same scan, not a second read.
    """
    p = posts.agg(F.count(F.lit(1)).alias("original"), F.count_if(all_present(POST_REQUIRED)).alias("cleaned"))
    c = comments.agg(F.count(F.lit(1)).alias("original"), F.count_if(all_present(COMMENT_REQUIRED)).alias("cleaned"))
    both = p.unionByName(c).agg(F.sum("original").alias("original"), F.sum("cleaned").alias("cleaned"))
    return _stages(both, ["original", "cleaned"])


def profile_lines(profile: DataFrame) -> DataFrame:
    """Report lines such as 'Original count: N', one per stage."""
    return profile.select(F.concat(F.initcap("stage"), F.lit(" count: "), F.col("row_count").cast("string")).alias("line"))


def profile_metrics(reports: DataFrame) -> DataFrame:
    """Metric rows raw, cleaned (no NULL date, state, cases, deaths) and
    pivoted (distinct dates among cleaned rows: the wide tables' rows)."""
    complete = (
        F.col("date").isNotNull() & F.col("state").isNotNull() & F.col("cases").isNotNull() & F.col("deaths").isNotNull()
    )
    counts = reports.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(complete).alias("cleaned"),
        F.count_distinct(F.when(complete, F.col("date"))).alias("pivoted"),
    )
    return _stages(counts, ["raw", "cleaned", "pivoted"])


def duplicate_report(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Rows, distinct ids, exact repeats and re-fetched ids per kind.

    Whole rows are compared through a 64-bit hash of all columns (lists
    by value) together with id and retrieved_on, so long texts never enter
    the shuffle.
    """

    def one(df: DataFrame, kind: str) -> DataFrame:
        # The hash passes over NULLs, so which columns are NULL is hashed as well.
        values = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
        keyed = df.select("id", "retrieved_on", F.xxhash64(*values).alias("_h"))
        per_version = keyed.groupBy("id", "retrieved_on", "_h").agg(F.count(F.lit(1)).alias("n"))
        per_id = per_version.groupBy("id").agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("retrieved_on").alias("fetches"),
        )
        return per_id.agg(
            F.lit(kind).alias("kind"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.count(F.col("id")).cast("bigint").alias("ids"),
            (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("exact_repeats"),
            F.count_if(F.col("fetches") > 1).cast("bigint").alias("refetched_ids"),
        )

    return one(posts, "post").unionByName(one(comments, "comment"))


def late_arrival_profile(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How late rows were fetched after creation, per kind and UTC day."""

    def one(df: DataFrame, kind: str) -> DataFrame:
        return df.where(F.col("created_utc").isNotNull()).select(
            F.lit(kind).alias("kind"),
            epoch_to_day("created_utc").alias("day"),
            (F.col("retrieved_on") - F.col("created_utc")).alias("lag"),
        )

    rows = one(posts, "post").unionByName(one(comments, "comment"))
    return rows.groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag") > LATE_SECONDS).alias("late"),
        F.max("lag").alias("max_lag"),
    )


def unmatched_entities(daily: DataFrame, reports: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Entities never mentioned, entities never reported, and reported
    names outside the dictionary (compared exactly)."""
    no_mentions = (
        daily.groupBy("entity").agg(F.sum("posts_comments").alias("n"))
        .join(dictionary.df, "entity", "right")
        .where(F.coalesce(F.col("n"), F.lit(0)) == 0)
        .select(F.lit("no_mentions").alias("issue"), F.col("entity").alias("name"))
    )
    states = reports.select(F.col("state").alias("entity")).distinct()
    no_reports = dictionary.df.join(states, "entity", "left_anti").select(
        F.lit("no_reports").alias("issue"), F.col("entity").alias("name")
    )
    outside = states.join(dictionary.df, "entity", "left_anti").select(
        F.lit("not_in_dictionary").alias("issue"), F.col("entity").alias("name")
    )
    return no_mentions.unionByName(no_reports).unionByName(outside)
