"""The (entity, date) panel of daily mentions and cumulative metrics.

Two alignments are offered. ``entity_panel`` matches mentions to metrics
by date, the default. ``panel_by_position`` pairs the nth value of each
series with the nth metric date instead, which shifts mentions against
metrics whenever the series start on different days; it is kept so that
the effect of that shift on the correlations can be measured.

Panels are small (entities x report dates), so windows partitioned by
entity hold one entity's dates each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.schemas import MEASURES


def entity_panel(daily: DataFrame, metrics: DataFrame) -> DataFrame:
    """Metrics per entity and date in D, with that day's mention counts (0 on
    days without messages). Mention days outside D are left out."""
    m = daily.select(F.col("day").alias("date"), "idx", "posts", "comments", "posts_comments")
    return metrics.join(m, ["date", "idx"], "left").select(
        "entity",
        "idx",
        "date",
        F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("comments", F.lit(0)).alias("comments"),
        F.coalesce("posts_comments", F.lit(0)).alias("posts_comments"),
        "cases",
        "deaths",
    )


def panel_by_position(scoped: DataFrame, metrics: DataFrame) -> DataFrame:
    """Pair the nth element of each series, in date order, per entity.

    ``scoped`` is the long form of the three wide mention tables (scope,
    day, entity, idx, mentions), each scope over its own days; ``metrics``
    the dense metrics over D. Row pos = n holds the nth value of every
    series and the nth date of D; rows stop at the shortest series.
    """
    w_scope = Window.partitionBy("scope", "idx").orderBy("day")
    numbered = scoped.withColumn("pos", F.row_number().over(w_scope))
    series = numbered.groupBy("idx", "pos").pivot("scope", ["posts", "comments", "posts_comments"]).agg(
        F.first("mentions")
    )
    w_date = Window.partitionBy("idx").orderBy("date")
    m = metrics.withColumn("pos", F.row_number().over(w_date))
    return (
        m.join(series, ["idx", "pos"])
        .where(F.col("posts").isNotNull() & F.col("comments").isNotNull() & F.col("posts_comments").isNotNull())
        .select(
            "entity",
            "idx",
            "date",
            F.col("posts").cast("bigint").alias("posts"),
            F.col("comments").cast("bigint").alias("comments"),
            F.col("posts_comments").cast("bigint").alias("posts_comments"),
            "cases",
            "deaths",
            F.col("pos").cast("int").alias("pos"),
        )
    )


def normalized_panel(panel: DataFrame) -> DataFrame:
    """(x - min) / max per entity and measure; x itself where max is 0.

    This divides by the maximum, not by max - min, so published series keep
    their established scale. All five measures become doubles.
    """
    w = Window.partitionBy("entity")
    out = []
    for c in MEASURES:
        lo = F.min(c).over(w)
        hi = F.max(c).over(w)
        x = F.col(c).cast("double")
        out.append(F.when(hi != 0, (x - lo) / hi).otherwise(x).alias(c))
    return panel.select("entity", "date", *out)


def series_min_max(panel: DataFrame) -> DataFrame:
    """Minimum and maximum of every measure per entity, one row per measure."""
    aggs = []
    for c in MEASURES:
        aggs += [F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi")]
    wide = panel.groupBy("entity").agg(*aggs)
    cells = F.array(
        *[F.struct(F.lit(c).alias("measure"), F.col(f"{c}_lo").alias("lo"), F.col(f"{c}_hi").alias("hi")) for c in MEASURES]
    )
    return wide.select("entity", F.explode(cells).alias("_m")).select(
        "entity", "_m.measure", F.col("_m.lo").cast("bigint").alias("lo"), F.col("_m.hi").cast("bigint").alias("hi")
    )


def last_report_panel(daily: DataFrame, reports: DataFrame) -> DataFrame:
    """Each row of the daily mentions with the entity's latest report on or
    before that day, NULL before the first one.

    Reports are summed per date and region first, so split and repeated rows add
    up; those with a missing value are left out. Mentions and reports of an
    entity are put in one order, one row a day each, instead of comparing all
    days with all reports.
    """
    complete = reports.dropna(subset=["date", "state", "cases", "deaths"])
    sums = complete.groupBy("date", "state").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    report = F.struct(F.col("date").alias("report_date"), "cases", "deaths")
    sums = sums.select(F.col("date").alias("day"), F.col("state").alias("entity"), report.alias("report"))
    rows = daily.select("day", "entity", "idx", "posts_comments").unionByName(sums, allowMissingColumns=True)
    so_far = Window.partitionBy("entity").orderBy("day")
    rows = rows.withColumn("report", F.last("report", ignorenulls=True).over(so_far))
    return rows.where("idx is not null").select("day", "entity", "idx", "posts_comments", "report.*")
