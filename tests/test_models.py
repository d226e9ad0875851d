"""Model jobs checked on panels built in the test where the answer is known."""

import datetime as dt

from mentionlens.operators import metrics, models
from mentionlens.plans import queries


def test_forecast_recovers_a_known_relation(spark):
    """Daily new cases are constant per entity, so next week repeats this one,
    whatever the mentions do."""
    start, daily = dt.date(2020, 1, 1), {"A": 3, "B": 5, "C": 9}
    rows = [
        (e, i, start + dt.timedelta(days=t), 0, 0, (t * 7 + i * 3) % 11, n * (t + 1), 0)
        for i, (e, n) in enumerate(daily.items())
        for t in range(60)
    ]
    panel = spark.createDataFrame(
        rows, "entity string, idx int, date date, posts long, comments long, posts_comments long, cases long, deaths long"
    )
    out = models.forecast_next_week(panel, metrics.daily_new_metrics(panel)).collect()
    assert {r["entity"]: round(r["forecast"], 3) for r in out} == {e: 7 * n for e, n in daily.items()}
    assert {r["origin"] for r in out} == {start + dt.timedelta(days=59)}


def test_estimates_stay_within_their_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {(r["day"], r["entity"]): r["authors"] for r in queries.distinct_mentioning_authors(spark, root).collect()}
    near = {(r["day"], r["entity"]): r["authors"] for r in queries.approx_distinct_authors(spark, root).collect()}
    assert near.keys() == exact.keys()
    gaps = [(abs(near[k] - n), n) for k, n in exact.items()]
    assert sum(gap <= 0.05 * n + 1 for gap, n in gaps) >= 0.95 * len(gaps)
    assert all(gap <= 0.2 * n + 2 for gap, n in gaps)

    counts = {}
    for r in queries.daily_mentions(spark, root).collect():
        counts.setdefault(r["entity"], []).append(r["posts_comments"])
    for r in queries.approx_mention_quantiles(spark, root).collect():
        values = sorted(counts[r["entity"]])
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(i - share * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_clustering_separates_distinct_curves(spark):
    start = dt.date(2020, 1, 1)
    rows = []
    for e, shape in {"up1": 1.0, "up2": 0.9, "down1": -1.0, "down2": -0.9}.items():
        for t in range(20):
            v = t / 19 if shape > 0 else 1 - t / 19
            rows.append((e, start + dt.timedelta(days=t), v * abs(shape), v))
    norm = spark.createDataFrame(rows, "entity string, date date, posts_comments double, cases double")
    dictionary = spark.createDataFrame([(i, e) for i, e in enumerate(["up1", "up2", "down1", "down2"])], "idx int, entity string")
    got = {r["entity"]: r["cluster"] for r in models.cluster_entities(norm, dictionary, k=2).collect()}
    assert got["up1"] == got["up2"] != got["down1"] == got["down2"]
