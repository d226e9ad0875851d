"""A hand-written end-to-end case: four entities, six messages, nine
metric rows, checked against values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from handmade import comment, d, frames, post
from mentionlens.operators import cleaning, correlation, mentions, metrics, panel, profiling
from mentionlens.operators.matching import EntityDictionary

TERMS = [(0, "Kansas"), (1, "Arkansas"), (2, "Maine"), (3, "Guam")]
POSTS = [
    post("m1", "2020-03-01 09:00:00", "Testing opens in ARKANSAS"),
    post("m5", "2020-03-04 08:00:00", "Maine and Kansas"),
]
COMMENTS = [
    comment("m2", "2020-03-01 23:59:59", "Kansas, kansas and Kansas"),
    comment("m3", "2020-03-02 00:00:00", "Schools remained shut"),
    comment("m4", "2020-03-03 12:00:00", "Nothing to report"),
    comment("m7", "2020-03-03 13:00:00", None),
    comment("m6", None, "Kansas"),
]
REPORTS = [
    (d("2020-03-02"), "Kansas", 20, 2, 0),
    (d("2020-03-03"), "Kansas", 20, 4, 1),
    (d("2020-03-04"), "Kansas", None, 8, 0),
    (d("2020-03-02"), "Maine", 23, 1, 0),
    (d("2020-03-03"), "Maine", 23, 3, 0),
    (d("2020-03-04"), "Arkansas", 5, 5, 1),
    (d("2020-03-04"), "Arkansas", 5, 1, 0),
    (d("2020-03-03"), "Guam", 66, None, 0),
    (d("2020-03-04"), "Guam", 66, 0, 0),
]


@pytest.fixture(scope="module")
def case(spark):
    posts, comments, reports, terms = frames(spark, POSTS, COMMENTS, REPORTS, TERMS)
    dictionary = EntityDictionary(terms)
    msgs = cleaning.message_texts(posts, comments)
    grid = mentions.mention_grid(msgs, dictionary, ["day"])
    daily = grid.select("day", "entity", "idx", "posts", "comments", "posts_comments")
    met = metrics.entity_metrics(reports, dictionary)
    pnl = panel.entity_panel(daily, met)
    return dict(posts=posts, comments=comments, reports=reports, dictionary=dictionary, grid=grid,
                daily=daily, metrics=met, panel=pnl)


def series(df, entity, col, order="date"):
    return [r[col] for r in df.where(F.col("entity") == entity).orderBy(order).collect()]


def test_daily_counts_keep_days_without_matches(case):
    daily = case["daily"]
    assert series(daily, "Kansas", "posts_comments", "day") == [2, 0, 0, 1]
    assert series(daily, "Arkansas", "posts_comments", "day") == [1, 0, 0, 0]
    assert series(daily, "Maine", "posts_comments", "day") == [0, 1, 0, 1]
    assert daily.count() == 4 * 4


def test_metrics_zero_fill_and_duplicate_keys(case):
    met = case["metrics"]
    assert series(met, "Kansas", "cases") == [2, 4, 8]
    assert series(met, "Arkansas", "cases") == [0, 0, 6]
    assert series(met, "Maine", "cases") == [1, 3, 0]
    assert series(met, "Guam", "cases") == [0, 0, 0]


def test_panel_aligned_by_date(case):
    pnl = case["panel"]
    assert series(pnl, "Kansas", "posts_comments") == [0, 0, 1]
    assert series(pnl, "Maine", "posts_comments") == [1, 0, 1]


def test_normalization_divides_by_max(case):
    norm = panel.normalized_panel(case["panel"])
    assert series(norm, "Kansas", "cases") == pytest.approx([0.0, 0.25, 0.75])
    got = series(norm, "Maine", "cases")
    assert got == pytest.approx([1 / 3, 1.0, 0.0])
    assert series(norm, "Guam", "cases") == [0.0, 0.0, 0.0]


def test_correlations_by_date(case):
    rep = {r["entity"]: r for r in correlation.correlation_report(case["panel"]).collect()}
    assert rep["Kansas"]["posts_comments_cases"] == pytest.approx(0.944911, abs=1e-6)
    assert rep["Maine"]["posts_comments_cases"] == pytest.approx(-0.944911, abs=1e-6)
    assert rep["Arkansas"]["posts_comments_cases"] is None
    assert rep["Guam"]["posts_comments_cases"] is None


def test_panel_by_position_stops_at_shortest_series(case):
    scoped = mentions.mentions_wide_long(case["grid"])
    by_pos = panel.panel_by_position(scoped, case["metrics"])
    rows = by_pos.where(F.col("entity") == "Kansas").orderBy("pos").collect()
    assert [(r["pos"], r["date"], r["posts"], r["comments"], r["posts_comments"], r["cases"]) for r in rows] == [
        (1, d("2020-03-02"), 1, 1, 2, 2),
        (2, d("2020-03-03"), 1, 0, 0, 4),
    ]


def test_latest_totals_use_last_date(case):
    totals = metrics.latest_totals(case["metrics"]).agg(F.sum("cases"), F.sum("deaths")).first()
    assert tuple(totals) == (14, 1)


def test_metric_profile_counts(case):
    prof = {r["stage"]: r["row_count"] for r in profiling.profile_metrics(case["reports"]).collect()}
    assert prof == {"raw": 9, "cleaned": 8, "pivoted": 3}


def test_combined_equals_posts_plus_comments(case):
    bad = case["daily"].where(F.col("posts_comments") != F.col("posts") + F.col("comments")).count()
    assert bad == 0


def test_constant_series_gives_null_not_error(spark):
    df = spark.createDataFrame([("e", 0, i, 5) for i in range(4)], "entity string, idx int, x long, y long")
    from mentionlens.functions.stats import pearson

    assert df.agg(pearson("x", "y").alias("r")).first()["r"] is None
    assert not math.isnan(df.agg(pearson("x", "x").alias("r")).first()["r"])
