"""Level shifts, correlation intervals, typical words, bursts and past reports,
against plain versions on rows made up for the tests."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from handmade import comment, d, epoch, frames, post
from mentionlens.functions.time import epoch_to_day, week_start
from mentionlens.operators import cleaning, correlation, mentions, metrics, panel, series, words
from mentionlens.operators.matching import EntityDictionary
from mentionlens.session import shared_dir
from mentionlens.streaming import bursts
from mentionlens.streaming.mentions import message_stream

TERMS = [(0, "Kansas"), (1, "Maine"), (2, "Arkansas"), (3, "Nowhere")]


def _cheapest_split(values, shortest):
    n = len(values)
    price = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    best = None
    for levels in range(1, n // shortest + 1):
        for cuts in combinations(range(shortest, n), levels - 1):
            bounds = [0, *cuts, n]
            if min(b - a for a, b in zip(bounds, bounds[1:])) < shortest:
                continue
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(bounds, bounds[1:]))
            if best is None or cost < best[0] - 1e-12:
                best = cost, tuple(bounds[:-1])
    return best[1]


def test_level_starts_equal_the_cheapest_of_all_splits():
    rng = np.random.default_rng(3)
    for n in (14, 15, 21, 26, 30):
        for size in (0, 0.5, 3):
            values = rng.normal(size=n) + size * (np.arange(n) > n // 2) - size * (np.arange(n) > n - 8)
            assert series.level_starts(values) == _cheapest_split(values, 7)
    assert series.level_starts(np.full(60, 0.1)) == (0,)
    assert series.level_starts(np.r_[np.zeros(20), np.ones(9)]) == (0, 20)
    assert series.level_starts(np.r_[np.zeros(6), np.ones(7)]) == (0,)


def test_level_shifts_of_each_entity(spark):
    rows = [("Kansas", d(f"2020-03-{i + 1:02d}"), 0.1 + 0.4 * (i >= 12)) for i in range(30)] + [("Maine", d("2020-03-01"), 0.5)]
    found = series.level_shifts(spark.createDataFrame(rows[::-1], "entity string, day date, share double")).collect()
    assert {(r["entity"], r["segment"]): (str(r["first_day"]), str(r["last_day"]), round(r["level"], 9)) for r in found} == {
        ("Kansas", 1): ("2020-03-01", "2020-03-12", 0.1),
        ("Kansas", 2): ("2020-03-13", "2020-03-30", 0.5),
        ("Maine", 1): ("2020-03-01", "2020-03-01", 0.5),
    }


def test_correlation_intervals(spark):
    # Two possible starts and two blocks: the four resamples are equally likely.
    n = 15
    x, y = np.arange(n) % 4 + 0.0, np.arange(n) ** 2 % 11 + 0.0
    exact = []
    for a in (0, 1):
        for b in (0, 1):
            days = [*range(a, a + 14), b]
            exact.append(np.corrcoef(x[days], y[days])[0, 1])
    found = series.resampled_correlations(x, y, np.random.default_rng(0))
    shares = Counter(np.round(found, 9))
    assert set(shares) == set(np.round(exact, 9)) and all(abs(c / len(found) - 0.25) < 0.04 for c in shares.values())

    rows = [("Kansas", 0, d(f"2020-03-{i + 1:02d}"), int(x[i]), int(y[i])) for i in range(n)]
    rows += [("Maine", 1, d(f"2020-03-{i + 1:02d}"), 5, i) for i in range(n)] + [("Arkansas", 2, d("2020-03-01"), 1, 1)]
    table = spark.createDataFrame(rows, "entity string, idx int, date date, posts_comments long, cases long")
    found = {r["entity"]: r for r in series.correlation_intervals(table).collect()}
    assert found["Kansas"]["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert found["Kansas"]["low"] == pytest.approx(min(exact)) and found["Kansas"]["high"] == pytest.approx(max(exact))
    assert all(tuple(found[e])[2:] == (None, None, None) for e in ("Maine", "Arkansas"))


def test_distinctive_words(spark):
    texts = ["Kansas wheat wheat", "wheat in Arkansas", "the lobster of MAINE", "lobster, lobster; maine's", "the the", "", "été Maine", "the Kansas-1"]
    comments = [comment(f"c{i}", "2020-03-01 00:00:00", t) for i, t in enumerate(texts)]
    posts, comments, _, terms = frames(spark, [], comments, [], TERMS)
    shared_dir(spark)
    found = words.distinctive_words(cleaning.message_texts(posts, comments), EntityDictionary(terms), k=3)
    want = {}
    for _, entity in TERMS:
        name = entity.lower()
        held = [(name in t.lower(), set(re.findall("[^\\W\\d_́]+(?:́[^\\W\\d_]*)*", t.lower()))) for t in texts]
        m = sum(has for has, _ in held)
        scores = []
        for word in set().union(*(h for _, h in held)) - {name}:
            a, w = sum(has and word in h for has, h in held), sum(word in h for _, h in held)
            if a and a * len(texts) > m * w:
                scores.append((-a * math.log(a * len(texts) / (m * w)), word, a))
        for rank, (score, word, a) in enumerate(sorted(scores)[:3], 1):
            want[entity, rank] = (word, a, round(-score, 9))
    assert {(r["entity"], r["rank"]): (r["word"], r["messages"], round(r["score"], 9)) for r in found.collect()} == want


def test_bursts_in_any_batches_and_after_a_restart(spark, tmp_path):
    start = epoch("2020-03-01 23:00:00")
    rng = np.random.default_rng(5)
    seconds = [start, start + 1800, start + 3600, start + 5401, start + 5401, *(start + 90_000 + rng.integers(0, 200_000, 200)).tolist()]
    rows = []
    for i, second in enumerate(seconds):
        row = list(comment(f"c{i}", "2020-03-01 00:00:00", "Arkansas" if i % 3 else "kansas"))
        row[3] = int(second)
        rows.append(tuple(row))
    posts, comments, _, terms = frames(spark, [post("p", "2020-03-01 23:10:00", "Maine")], rows, [], TERMS)
    posts.write.parquet(f"{tmp_path}/posts/a")
    dictionary = EntityDictionary(terms)
    store = f"{tmp_path}/store"
    for part in range(3):
        comments.where(f"pmod(hash(id), 3) = {part}").repartition(2).write.parquet(f"{tmp_path}/comments/{part}")
        stream = message_stream(spark, f"{tmp_path}/posts/*", f"{tmp_path}/comments/*", 1, ["created_utc"])
        bursts.run_bursts(stream, dictionary, store, f"{tmp_path}/checkpoint")
    want = set()
    for entity, of in (("Kansas", seconds), ("Arkansas", [s for i, s in enumerate(seconds) if i % 3])):
        runs = []
        for second in sorted(of):
            if runs and second - runs[-1][-1] <= 1800:
                runs[-1].append(second)
            else:
                runs.append([second])
        want |= {(entity, r[0], r[-1], len(r)) for r in runs if len(r) >= 3}
    found = bursts.read_bursts(spark, store).select("entity", F.unix_seconds("started"), F.unix_seconds("ended"), "messages")
    assert {tuple(r) for r in found.collect()} == want and len(want) > 4


def test_past_reports_equal_reports_on_what_was_known(spark):
    rows = []
    for i in range(60):
        day = 1 + i % 28
        fetched = epoch(f"2020-03-{day:02d} 12:00:00") + 86400 * (i * 7 % 12)
        rows.append(comment(f"c{i}", f"2020-03-{day:02d} 12:00:00", "Kansas" if i % 3 else "Maine", retrieved=fetched))
    rows.append(comment("edge", "2020-03-03 12:00:00", "Maine", retrieved=epoch("2020-03-15 00:00:00")))
    reports = [(d(f"2020-03-{i:02d}"), "Kansas", 1, i * i % 17, i) for i in range(4, 23)]
    posts, comments, reports, terms = frames(spark, [post("p", "2020-03-05 00:00:00", "Kansas")], rows, reports, TERMS)
    dictionary = EntityDictionary(terms)

    def grid(posts, comments, keys):
        msgs = cleaning.message_texts(posts, comments, ["retrieved_on"])
        msgs = msgs.withColumn("known", F.date_add(week_start(epoch_to_day("retrieved_on")), 7))
        return mentions.mention_grid(msgs, dictionary, keys)

    found = correlation.report_history(grid(posts, comments, ["known", "day"]), metrics.entity_metrics(reports, dictionary))
    found = {(str(r["as_of"]), r["entity"]): tuple(r)[3:] for r in found.collect()}
    dates = ["2020-03-08", "2020-03-15", "2020-03-22", "2020-03-29"]
    assert {day for day, _ in found} == set(dates) and len(found) == 16
    for day in dates:
        known = F.col("retrieved_on") < epoch(f"{day} 00:00:00")
        then = metrics.entity_metrics(reports.where(F.col("date") < F.lit(day).cast("date")), dictionary)
        report = correlation.correlation_report(panel.entity_panel(grid(posts.where(known), comments.where(known), ["day"]), then))
        for r in report.collect():
            assert found[day, r["entity"]] == pytest.approx(tuple(r)[2:], nan_ok=True)
