"""Correlations and fits between mention series and metrics, per entity.

All are grouped aggregates or window frames over the small panel, so the
number of jobs does not depend on the number of entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import ols, pearson
from ..functions.time import week_start
from ..sources.schemas import MENTION_MEASURES, METRIC_MEASURES

CORRELATION_COLUMNS = [f"{m}_{k}" for m in MENTION_MEASURES for k in METRIC_MEASURES]


def correlation_report(panel: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pearson r of each mention series with each metric, per entity and what
    else ``by`` names.

    Columns: entity, idx and posts_cases ... posts_comments_deaths; NULL
    where a series is constant.
    """
    aggs = [pearson(m, k).alias(f"{m}_{k}") for m in MENTION_MEASURES for k in METRIC_MEASURES]
    return panel.groupBy(*by, "entity", "idx").agg(*aggs).select(*by, "entity", "idx", *CORRELATION_COLUMNS)


def report_history(counts: DataFrame, metrics: DataFrame) -> DataFrame:
    """The correlation report as it would have stood on every Sunday after the
    first report, up to the first one after the last.

    ``counts`` holds daily mentions by ``known``, the first Sunday after the
    messages were fetched. Texts are therefore matched once, not for each
    Sunday; a count only joins the reports from that Sunday on.
    """
    ends = metrics.agg(*(F.date_add(week_start(f("date")), 7) for f in (F.min, F.max))).first()
    first, last = (F.lit(e).cast("date") for e in ends)

    def sundays_from(sunday: Column) -> Column:
        return F.explode(F.when(sunday <= last, F.sequence(sunday, last, F.expr("interval 7 days")))).alias("as_of")

    reports = metrics.select("*", sundays_from(F.date_add(week_start("date"), 7)))
    known = counts.where("posts_comments > 0").select("*", sundays_from(F.greatest("known", first)))
    sums = [F.sum(m).alias(m) for m in MENTION_MEASURES]
    known = known.groupBy("as_of", F.col("day").alias("date"), "idx").agg(*sums)
    panel = reports.join(known, ["as_of", "date", "idx"], "left").fillna(0, MENTION_MEASURES)
    return correlation_report(panel, ("as_of",))


def lookup(report: DataFrame, name: str, column: str = "posts_comments_cases") -> DataFrame:
    """One entity's coefficient; exact, case-sensitive name; no rows if unknown."""
    return report.where(F.col("entity") == F.lit(name)).select("entity", column)


def lagged_correlations(daily: DataFrame, metrics: DataFrame, lags: range = range(-14, 15)) -> DataFrame:
    """r of combined mentions on day t - L with cases on t, over t in D, for
    each entity and lag L (positive L: mentions lead).

    The metric rows are fanned out once per lag and equi-joined with the
    daily counts on (idx, t - L); days without messages count 0.
    """
    lag_arr = F.array(*[F.lit(L) for L in lags])
    fanned = metrics.select("entity", "idx", "date", "cases", F.explode(lag_arr).alias("lag")).withColumn(
        "day", F.date_sub("date", F.col("lag"))
    )
    x = daily.select("day", "idx", F.col("posts_comments").alias("x"))
    joined = fanned.join(x, ["day", "idx"], "left").withColumn("x", F.coalesce("x", F.lit(0)))
    return joined.groupBy("entity", "lag").agg(pearson("x", "cases").alias("r")).select(
        "entity", F.col("lag").cast("int").alias("lag"), "r"
    )


def best_lag(lagged: DataFrame) -> DataFrame:
    """Per entity, the lag with the largest r; ties to the smaller |lag|,
    then the negative one. Entities with no non-NULL r give no row.

    Coefficients are ranked at 10 decimal places: lags whose r is equal in
    exact arithmetic differ only in the last bits of a double, and must tie.
    """
    w = Window.partitionBy("entity").orderBy(
        F.round("r", 10).desc(), F.abs("lag").asc(), F.col("lag").asc()
    )
    return (
        lagged.where(F.col("r").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("entity", "lag", "r")
    )


def rolling_correlation(panel: DataFrame, width: int = 28) -> DataFrame:
    """r of combined mentions and cases over the ``width`` dates of D ending
    at each date, for dates with at least ``width - 1`` earlier dates."""
    w = Window.partitionBy("entity").orderBy("date")
    frame = w.rowsBetween(-(width - 1), 0)
    return (
        panel.select(
            "entity",
            "date",
            F.row_number().over(w).alias("_n"),
            pearson("posts_comments", "cases", over=frame).alias("r"),
        )
        .where(F.col("_n") >= width)
        .select("entity", "date", "r")
    )


def mention_regression(panel: DataFrame, new_metrics: DataFrame) -> DataFrame:
    """Least-squares line new_cases = intercept + slope * posts_comments per
    entity over D, with r2 and the number of dates."""
    pairs = panel.select("entity", "date", "posts_comments").join(
        new_metrics.select("entity", "date", "new_cases"), ["entity", "date"]
    )
    fit = ols("posts_comments", "new_cases")
    return pairs.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n"), fit["slope"].alias("slope"), fit["intercept"].alias("intercept"), fit["r2"].alias("r2")
    )


def alignment_drift(by_date: DataFrame, by_position: DataFrame) -> DataFrame:
    """r of combined mentions and cases under both alignments, and the change."""
    a = by_date.groupBy("entity").agg(pearson("posts_comments", "cases").alias("r_date"))
    b = by_position.groupBy("entity").agg(pearson("posts_comments", "cases").alias("r_position"))
    return a.join(b, "entity", "full").select(
        "entity", "r_date", "r_position", (F.col("r_position") - F.col("r_date")).alias("drift")
    )


def chosen_correlations(daily: DataFrame, values: DataFrame, series: list[str], metrics: list[str]) -> DataFrame:
    """r of each mention series with each metric, per entity, aligned by date.

    ``values`` (date, entity, metric, value) may hold any metrics; ``series``
    are mention columns of ``daily``. Days without messages count 0. With r
    comes the sum of the series over the metric's dates.
    """
    chosen = values.where(F.col("metric").isin(metrics))
    pairs = chosen.join(daily.withColumnRenamed("day", "date"), ["date", "entity"], "left")
    cells = F.array(*[F.struct(F.lit(s).alias("series"), F.coalesce(s, F.lit(0)).alias("n")) for s in series])
    rows = pairs.select("entity", "metric", "value", F.inline(cells))
    return rows.groupBy("entity", "series", "metric").agg(F.sum("n").alias("mentions"), pearson("n", "value").alias("r"))
