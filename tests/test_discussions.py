"""Paging, reply trees, large dictionaries, author sketches, rollups and as-of
reports on rows made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from handmade import comment, d, frames
from mentionlens.operators import cleaning, landing, large_dictionary, mentions, panel, threads
from mentionlens.operators.matching import EntityDictionary
from mentionlens.operators.message_store import MessageStore

TERMS = [(0, "Kansas"), (1, "Maine")]


def test_paging_through_the_store_visits_every_message_once(spark, tmp_path):
    same_second = [comment(f"c{i:03d}", "2020-03-01 00:00:00", "x") for i in range(300)]
    later = [comment(f"d{i:03d}", f"2020-03-{2 + i // 60:02d} 00:{i % 60:02d}:00", "x", community="" if i % 3 else "c1") for i in range(900)]
    _, comments, _, _ = frames(spark, [], [*same_second, *later, *same_second[:9], comment("none", None, "x")], [], TERMS)
    store = MessageStore(spark, str(tmp_path / "a + store"))
    assert not store.exists()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write(landing.landing_rows(comments, "comments"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert store.exists() and store.index().select("file").distinct().count() > 4
    seen, time, last = [], "1970-01-01 00:00:00", ""
    while True:
        at = F.to_timestamp(F.lit(time))
        page = store.page_after("comments", "c1", at, last, 100).withColumn("t", F.col("created_utc").cast("string")).orderBy("pos").collect()
        if not page:
            break
        assert len(store.files_after("comments", "c1", F.struct(at.alias("created_utc"), F.lit(last).alias("id")), 100)) <= 4
        seen += [r["id"] for r in page]
        time, last = page[-1]["t"], page[-1]["id"]
    assert seen == [r[0] for r in same_second] + [f"d{i:03d}" for i in range(0, 900, 3)]
    pages = store.pages(100).where("community = 'c1'").orderBy("first_created", "first_id").collect()
    assert sum(r["messages"] for r in pages) == 600 and pages[0]["first_id"] == "c000" and pages[0]["last_id"] == "c099"
    store.write(landing.landing_rows(comments.limit(0), "comments"))
    assert store.pages().count() == 0 and store.page_after("comments", "c1", F.to_timestamp(F.lit(time)), "", 5).count() == 0


def test_reply_trees(spark):
    parents = {"a": "t3_p", "b": "t1_a", "c": "t1_b", "d": "t1_b", "e": "t1_gone", "f": "t1_f", "g": "t1_h", "h": "t1_g", "i": "t1_h", "j": None}
    chain = {f"n{i:02d}": f"t1_n{i - 1:02d}" if i else "t3_q" for i in range(40)}
    rows = [(k, p, 2) for k, p in (parents | chain).items()] + [("b", "t3_old", 1)]
    found = threads.reply_trees(spark.createDataFrame(rows, "id string, parent_id string, retrieved_on long"))
    got = {r["id"]: tuple(r)[1:] for r in found.collect()}
    want = {"a": ("t3_p", 1, 3), "b": ("t3_p", 2, 2), "c": ("t3_p", 3, 0), "d": ("t3_p", 3, 0), "e": ("t1_gone", 1, 0), "j": (None, 1, 0)}
    want |= {k: (None, None, None) for k in "fghi"} | {f"n{i:02d}": ("t3_q", i + 1, 39 - i) for i in range(40)}
    assert got == want


@pytest.mark.parametrize("characters", [2_000_000, 5])
def test_large_dictionary_equals_substring_search(spark, monkeypatch, characters):
    monkeypatch.setattr(large_dictionary, "BLOCK_CHARACTERS", characters)
    names = ["he", "she", "hers", "HERS", "É a", "zz", "", None, " "]
    texts = ["ushers", "She said é A", None, "", "hehe", "HERS", "HERS"]
    found = large_dictionary.count_names(
        spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(n,) for n in names], "name string")
    )
    distinct = {n.lower() for n in names if n}
    want = {n: sum(n in (t or "").lower() for t in texts) for n in distinct}
    assert {r["name"]: r["texts"] for r in found.collect()} == {n: c for n, c in want.items() if c}


def test_texts_are_read_once_for_any_number_of_names(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(i):
        read.add(1)
        return (f"from {i * 1000:016d} to É{i}",)

    texts = spark.createDataFrame(spark.sparkContext.parallelize(range(100), 4).map(seen), "text string")
    names = spark.range(200_000).selectExpr("lpad(id, 16, '0') as name").union(spark.createDataFrame([("to é9",)], "name string"))
    found = {r["name"]: r["texts"] for r in large_dictionary.count_names(texts, names).collect()}
    assert found == {f"{i * 1000:016d}": 1 for i in range(100)} | {"to é9": 11}
    assert read.value == 100


def _messages(spark):
    rows = [
        ("2020-03-01", "ann", "c1", "Kansas"), ("2020-03-02", "ann", "c2", "kansas and Maine"), ("2020-03-10", "bob", "c1", "Kansas"),
        ("2020-03-10", "[deleted]", "c1", "Maine"), ("2020-03-17", "ann", "c1", "nothing"),
    ]
    comments = [comment(f"c{i}", f"{day} 10:00:00", text, author=author, community=c) for i, (day, author, c, text) in enumerate(rows)]
    posts, comments, _, terms = frames(spark, [], comments, [], TERMS)
    return cleaning.message_texts(posts, comments, ["author", "community"]), EntityDictionary(terms)


def test_rollup_counts_authors_once_in_each_subtotal(spark):
    found = mentions.mention_rollup(*_messages(spark)).where("entity = 'Kansas'").collect()
    assert {(r["level"], r["community"], str(r["week"])): (r["mentions"], r["authors"]) for r in found} == {
        ("community_week", "c1", "2020-03-01"): (1, 1), ("community_week", "c2", "2020-03-01"): (1, 1),
        ("community_week", "c1", "2020-03-08"): (1, 1), ("community", "c1", "None"): (2, 2), ("community", "c2", "None"): (1, 1),
        ("week", None, "2020-03-01"): (2, 1), ("week", None, "2020-03-08"): (1, 1), ("total", None, "None"): (3, 2),
    }


def test_author_reach_of_ranges(spark):
    found = mentions.author_reach(mentions.author_sketches(*_messages(spark))).collect()
    weeks = [d("2020-03-01"), d("2020-03-08"), d("2020-03-15")]
    want = {("Kansas", 0, 0): 1, ("Kansas", 0, 1): 2, ("Kansas", 0, 2): 2, ("Kansas", 1, 1): 1, ("Kansas", 1, 2): 1}
    want |= {("Maine", 0, 0): 1, ("Maine", 0, 1): 1, ("Maine", 0, 2): 1, ("Maine", 1, 1): 0, ("Maine", 1, 2): 0}
    assert {tuple(r)[:3]: r["authors"] for r in found} == {(e, weeks[a], weeks[b]): n for (e, a, b), n in want.items()}


def test_last_report_on_or_before_each_day(spark):
    daily = [(d(f"2020-03-0{i}"), "Maine", 1, i) for i in range(1, 7)] + [(d("2020-03-02"), "Kansas", 0, 9)]
    daily = spark.createDataFrame(daily, "day date, entity string, idx int, posts_comments long")
    reports = [("2020-03-02", 5, 1), ("2020-03-02", 2, 0), ("2020-03-03", None, 1), ("2020-03-05", 9, 1)]
    reports = frames(spark, [], [], [(d(day), "Maine", 1, cases, deaths) for day, cases, deaths in reports], TERMS)[2]
    found = panel.last_report_panel(daily, reports).orderBy("entity", "day").collect()
    assert [r["cases"] for r in found] == [None, None, 7, 7, 7, 9, 9]
    assert Counter(str(r["report_date"]) for r in found) == {"None": 2, "2020-03-02": 3, "2020-03-05": 2}
