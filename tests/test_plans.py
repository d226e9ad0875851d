"""Physical plan properties the jobs rely on at scale."""

import pytest

from handmade import comment, d, frames
from mentionlens.operators import models
from mentionlens.plans import queries
from mentionlens.plans.analysis import Analysis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_aggregate_has_no_python_and_no_text_in_shuffle(spark, data_dir):
    a = Analysis(spark, f"{data_dir}/sf0.001")
    plan = _plan(a.grid)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    # Only the partial counts of (day, entity) cross the first shuffle, and days the second.
    assert len(exchanges) == 2
    below = lines[exchanges[-1] + 1]
    assert "HashAggregate(keys=[day" in below and "partial_count" in below
    a.grid.collect()
    final = a.grid._jdf.queryExecution()
    final.executedPlan().execute().count()
    heavy = [line for line in final.executedPlan().toString().split("== Initial Plan ==")[0].splitlines() if "_count" in line or "Generate explode" in line]
    assert heavy and all("*(" in line for line in heavy)


def test_text_scan_prunes_columns_and_pushes_null_filters(spark, data_dir):
    a = Analysis(spark, f"{data_dir}/sf0.001")
    plan = a.grid._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(body)" in plan
    assert "retrieved_on" not in plan and "all_awardings" not in plan


def test_partition_scan_prunes_folders(spark, data_dir):
    df = queries.entity_partition_scan(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(entity" in plan and "St. Aldric" in plan


def test_time_range_pushes_filters(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = queries.time_range_extract(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "GreaterThanOrEqual(created_utc" in plan and "LessThan(created_utc" in plan
    assert "In(community" in plan


def test_top_threads_limits_rows_before_the_entity_shuffle(spark, data_dir):
    df = queries.top_threads_by_mentions(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(("query", "fit"), [("entity_series_clustering", "cluster_entities"), ("mention_forecast", "forecast_next_week")])
def test_models_are_fitted_without_reading_the_messages_again(spark, tmp_path, monkeypatch, query, fit):
    rows = frames(spark, [], [comment("a", "2020-03-01 00:00:00", "Maine")], [(d("2020-03-01"), "Maine", 1, 5, 1)], [(0, "Maine")])
    for name, table in zip(("posts", "comments", "case_reports", "entity_terms"), rows, strict=True):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(models, fit, lambda rows, *other: rows)
    files = getattr(queries, query)(spark, str(tmp_path)).inputFiles()
    assert not [f for f in files if "/posts.parquet" in f or "/comments.parquet" in f]
