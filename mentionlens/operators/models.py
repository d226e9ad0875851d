"""Models over the panel: clustering of entity curves and a next-week
forecast of new cases.

Both use Spark MLlib, so fitting is distributed over entities and dates.
Feature rows are built with windows over the small (entity, date) panel.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cluster_entities(normalized: DataFrame, dictionary_df: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group entities whose normalized combined-mention and case curves move
    alike, with k-means over the concatenated curves.

    Each entity's feature vector is its normalized posts_comments series
    followed by its normalized cases series, both in date order; every
    entity has one value per date in D, so vectors align. The per-entity
    collection is bounded by the number of report dates.
    """
    curves = normalized.groupBy("entity").agg(
        F.array_sort(F.collect_list(F.struct("date", "posts_comments", "cases"))).alias("_s")
    )
    feats = curves.select(
        "entity",
        array_to_vector(
            F.concat(
                F.transform("_s", lambda s: s["posts_comments"]), F.transform("_s", lambda s: s["cases"])
            )
        ).alias("features"),
    )
    n = feats.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    return (
        model.transform(feats)
        .join(dictionary_df, "entity")
        .select("entity", "idx", F.col("cluster").cast("int").alias("cluster"))
    )


def forecast_features(panel: DataFrame, new_metrics: DataFrame, horizon: int = 7) -> DataFrame:
    """Per entity and date: mentions and new cases over the last ``horizon``
    dates (inclusive), and the label, new cases over the next ``horizon``
    dates (NULL where the future is not fully observed)."""
    w = Window.partitionBy("entity").orderBy("date")
    past = w.rowsBetween(-(horizon - 1), 0)
    future = w.rowsBetween(1, horizon)
    rows = panel.select("entity", "idx", "date", "posts_comments").join(
        new_metrics.select("entity", "date", "new_cases"), ["entity", "date"]
    )
    return rows.select(
        "entity",
        "idx",
        "date",
        F.sum("posts_comments").over(past).cast("double").alias("mentions_recent"),
        F.sum("new_cases").over(past).cast("double").alias("new_cases_recent"),
        F.count(F.lit(1)).over(past).alias("_past_n"),
        F.sum("new_cases").over(future).cast("double").alias("label"),
        F.count(F.lit(1)).over(future).alias("_future_n"),
    ).where(F.col("_past_n") == horizon).withColumn(
        "label", F.when(F.col("_future_n") == horizon, F.col("label"))
    ).drop("_past_n", "_future_n")


def forecast_next_week(panel: DataFrame, new_metrics: DataFrame, horizon: int = 7) -> DataFrame:
    """Next-week new cases per entity from its recent mentions and new cases.

    A least-squares model is fitted on every (entity, date) whose next week
    is observed, then applied at each entity's last date. Columns: entity,
    idx, origin (the last date), forecast.
    """
    feats = forecast_features(panel, new_metrics, horizon)
    assembler = VectorAssembler(inputCols=["mentions_recent", "new_cases_recent"], outputCol="features")
    train = assembler.transform(feats.where(F.col("label").isNotNull()))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(train)
    last = feats.groupBy("entity").agg(F.max("date").alias("date"))
    origin = assembler.transform(feats.join(last, ["entity", "date"]))
    return model.transform(origin).select(
        "entity", "idx", F.col("date").alias("origin"), F.col("prediction").alias("forecast")
    )
