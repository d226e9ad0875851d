"""Landing periods, resumable landing, latest-version merges and
incremental counts: idempotent under reruns and any batch order."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from handmade import comment, frames, post
from mentionlens.operators import cleaning, landing
from mentionlens.operators.incremental import DailyMentionStore
from mentionlens.operators.matching import EntityDictionary
from mentionlens.operators.mentions import daily_mentions
from mentionlens.operators.versions import LatestVersionTable, message_versions
from mentionlens.plans import queries

TERMS = [(0, "Kansas"), (1, "Maine")]


def test_period_boundaries(spark):
    posts, comments, _, _ = frames(
        spark,
        [post("p1", "2019-12-07 23:59:59", "x"), post("p2", "2019-12-08 00:00:00", "x"), post("p3", None, "x")],
        [],
        [],
        TERMS,
    )
    rows = {r["id"]: r["period"] for r in landing.landing_rows(posts, "posts").collect()}
    assert rows == {"p1": "2019-12-01_2019-12-08", "p2": "2019-12-08_2019-12-15", "p3": None}


def _comments(spark):
    rows = [comment(f"c{i}", f"2020-0{1 + i % 3}-{10 + i % 9:02d} 10:00:00", "Kansas" if i % 2 else "maine")
            for i in range(30)]
    rows.append(rows[0])  # an exact repeat
    _, comments, _, _ = frames(spark, [], rows, [], TERMS)
    return comments


def test_resume_landing_never_duplicates_and_takes_late_rows(spark, tmp_path):
    comments = _comments(spark)
    rows = landing.landing_rows(comments, "comments")
    root = str(tmp_path / "landed")
    # A stopped run: one period written but never recorded.
    first = sorted(r["period"] for r in rows.select("period").distinct().collect())[0]
    landing.write_landed(rows.where(F.col("period") == first), f"{root}/runs/run=r-stopped")
    assert landing.resume_landing(spark, rows.where(F.col("period") != first), root) > 0
    assert first not in {r["period"] for r in landing.read_committed(spark, root).collect()}
    assert landing.resume_landing(spark, rows, root) == 1
    assert landing.resume_landing(spark, rows, root) == 0
    assert Counter(r["id"] for r in landing.read_committed(spark, root).collect()) == Counter(r["id"] for r in comments.collect())

    _, late, _, _ = frames(spark, [], [comment("late", "2020-01-10 09:00:00", "Kansas"), comment("none", None, "x")], [], TERMS)
    more = rows.unionByName(landing.landing_rows(late, "comments"))
    assert landing.resume_landing(spark, more, root) == 2
    assert landing.resume_landing(spark, more, root) == 0
    got = Counter(r["id"] for r in landing.read_committed(spark, root).collect())
    assert got == Counter(r["id"] for r in more.collect())


def test_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    posts, _, _, _ = frames(spark, [post(f"p{i}", "2020-01-01 00:00:00", "x", retrieved=100) for i in range(200)], [], [], TERMS)
    rows = message_versions(posts, "post", "selftext")
    table = LatestVersionTable(spark, str(tmp_path / "t"))
    table.merge(rows, "all")
    before = table.files()
    table.merge(rows.where("id = 'p7'"), "one")
    after = table.files()
    assert len(before) > 20 and sum(before[b] != after[b] for b in before) == 1
    assert {r["id"]: r["versions"] for r in table.read().collect()} == {f"p{i}": 2 if i == 7 else 1 for i in range(200)}


def test_latest_version_any_order_and_replay(spark, tmp_path):
    base = [
        post("p1", "2020-01-01 00:00:00", "old", retrieved=100, score=1),
        post("p1", "2020-01-01 00:00:00", "new", retrieved=200, score=5),
        post("p2", "2020-01-02 00:00:00", "only", retrieved=150),
        post("p2", "2020-01-02 00:00:00", "only", retrieved=150),
    ]
    posts, _, _, _ = frames(spark, base, [], [], TERMS)
    rows = message_versions(posts, "post", "selftext")
    a_rows = rows.where(F.col("retrieved_on") <= F.timestamp_seconds(F.lit(150)))
    b_rows = rows.where(F.col("retrieved_on") > F.timestamp_seconds(F.lit(150)))

    t1 = LatestVersionTable(spark, str(tmp_path / "t1"))
    t1.merge(a_rows, "a")
    t1.merge(b_rows, "b")
    t2 = LatestVersionTable(spark, str(tmp_path / "t2"))
    t2.merge(b_rows, "b")
    t2.merge(a_rows, "a")
    assert not t2.merge(a_rows, "a")
    one = sorted(tuple(r) for r in t1.read().collect())
    assert one == sorted(tuple(r) for r in t2.read().collect())
    got = {r["id"]: (r["text"], r["score"], r["versions"]) for r in t1.read().collect()}
    assert got == {"p1": ("new", 5, 2), "p2": ("only", 1, 2)}


def test_batches_merged_together_give_the_same_table_as_one_by_one(spark, tmp_path):
    day = "2020-01-01 00:00:00"
    posts = [post("1", day, "old", retrieved=100), post("1", day, "new", retrieved=200), post("1", day, "new", retrieved=200),
             post(None, day, "no id"), post("2", None, None, author=None), post("", day, "")]
    comments = [comment("1", day, "same id, other kind"), comment(None, None, None), comment("3", day, "x"), comment("3", day, "x")]
    posts, comments, _, _ = frames(spark, posts, comments, [], TERMS)
    posts, comments = message_versions(posts, "post", "selftext"), message_versions(comments, "comment", "body")
    together, apart = (LatestVersionTable(spark, str(tmp_path / name)) for name in ("together", "apart"))
    assert together.merge(posts.unionByName(comments), "p", "c") and together.merged() == {"p", "c"}
    assert apart.merge(posts, "p") and apart.merge(comments, "c")
    assert not together.merge(comments, "c") and not together.merge(posts.unionByName(comments), "p", "c")
    with pytest.raises(ValueError, match="merged before: c"):
        together.merge(comments, "c", "d")
    assert together.merge(posts.limit(0), "nothing")
    rows = Counter(map(tuple, together.read().collect()))
    assert rows == Counter(map(tuple, apart.read().collect())) and sum(rows.values()) == 7


def test_messages_that_arrive_together_are_stored_once(spark, tmp_path):
    root = str(tmp_path / "tables")
    day = "2020-02-01 10:00:00"
    _tables(spark, root, [post(f"m{i}", day, "x") for i in range(50)], [comment(f"m{i}", day, "y") for i in range(50)], TERMS)
    spark.conf.set("mentionlens.output.dir", str(tmp_path))
    try:
        for times in (1, 2):
            found = {(r["kind"], r["id"]): r["versions"] for r in queries.message_latest_version(spark, root).collect()}
            assert found == {(kind, f"m{i}"): times for kind in ("post", "comment") for i in range(50)}
            assert len([*tmp_path.glob("latest-*/s-*/v-*")]) == times
            for name in ("posts", "comments"):
                again = spark.read.parquet(f"{root}/{name}.parquet").limit(50)
                again.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    finally:
        spark.conf.unset("mentionlens.output.dir")


def test_incremental_weeks_in_any_order_match_full_count(spark, tmp_path):
    comments = _comments(spark)
    posts, _, _, terms = frames(spark, [post("p1", "2020-02-11 10:00:00", "Kansas and Maine")], [], [], TERMS)
    dictionary = EntityDictionary(terms)
    msgs = cleaning.message_texts(posts, comments)
    weeks = [r["w"] for r in msgs.select(F.date_sub("day", F.dayofweek("day") - 1).alias("w")).distinct().collect()]
    store = DailyMentionStore(spark, str(tmp_path / "store"))
    week_of = F.date_sub("day", F.dayofweek("day") - 1)
    for w in reversed(sorted(weeks)):
        store.update(msgs.where(week_of == F.lit(w)), dictionary)
    assert store.update(msgs, dictionary) == 0
    _, late, _, _ = frames(spark, [], [comment("late", "2020-01-10 09:00:00", "Kansas")], [], TERMS)
    msgs = cleaning.message_texts(posts, comments.unionByName(late))
    assert store.update(msgs, dictionary) == 1
    full = daily_mentions(msgs, dictionary)
    assert Counter(tuple(r) for r in store.read().collect()) == Counter(
        tuple(r) for r in full.select(*store.read().columns).collect()
    )


def test_time_range_is_half_open(spark):
    posts, comments, _, _ = frames(
        spark,
        [post("in", "2020-02-02 00:00:00", "x", community="Outbreak"),
         post("out", "2020-02-09 00:00:00", "x", community="Outbreak"),
         post("other", "2020-02-03 00:00:00", "x", community="Else")],
        [comment("cin", "2020-02-08 23:59:59", "x", community="FluWatch")],
        [],
        TERMS,
    )
    got = landing.time_range_extract(posts, comments, ["Outbreak", "FluWatch"], "2020-02-02 00:00:00", "2020-02-09 00:00:00")
    assert sorted(r["id"] for r in got.collect()) == ["cin", "in"]


def test_paging_visits_every_message_once(spark):
    same_second = [comment(f"c{i:02d}", "2020-03-01 00:00:00", "x", community="Outbreak") for i in range(7)]
    later = [comment(f"d{i}", "2020-03-01 00:00:01", "x", community="Outbreak") for i in range(3)]
    _, comments, _, _ = frames(spark, [], same_second + later + same_second[:2], [], TERMS)
    seen, cursor = [], ("2020-03-01 00:00:00", "")
    while True:
        page = landing.page_after_cursor(comments, "Outbreak", cursor[0], cursor[1], n=3).orderBy("pos").collect()
        if not page:
            break
        seen += [r["id"] for r in page]
        last = page[-1]
        utc = dt.datetime.fromtimestamp(last["created_utc"].timestamp(), dt.timezone.utc)
        cursor = (utc.strftime("%Y-%m-%d %H:%M:%S"), last["id"])
    assert seen == [f"c{i:02d}" for i in range(7)] + [f"d{i}" for i in range(3)]


def _tables(spark, root, posts, comments, terms):
    """Each table replaces the one before; given files are added to a folder."""
    tables = frames(spark, posts, comments, [], terms)
    for name, table in zip(("posts", "comments", "case_reports", "entity_terms"), tables, strict=True):
        table.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("job", ["streaming_daily_mentions", "incremental_daily_mentions"])
def test_stored_counts_follow_their_input(spark, tmp_path, job):
    root = str(tmp_path / "tables")
    posts = [post(f"p{i}", f"2020-02-{1 + i:02d} 10:00:00", "Kansas") for i in range(20)]
    comments = [comment(f"c{i}", f"2020-02-{1 + i:02d} 11:00:00", "Maine and Kansas") for i in range(20)]

    def follows():
        got = getattr(queries, job)(spark, root)
        return Counter(map(tuple, got.collect())) == Counter(map(tuple, queries.daily_mentions(spark, root).select(*got.columns).collect()))

    _tables(spark, root, posts, comments, TERMS)
    assert follows() and follows()
    # A file is added, texts change but not their number, the dictionary grows, rows go.
    more = frames(spark, [], [comment("late", "2020-02-03 11:00:00", "Maine")], [], TERMS)[1]
    more.coalesce(1).write.mode("append").parquet(f"{root}/comments.parquet")
    assert follows()
    _tables(spark, root, posts, [comment(r[0], f"2020-02-{1 + i:02d} 11:00:00", "nothing") for i, r in enumerate(comments)], TERMS)
    assert follows()
    _tables(spark, root, posts, comments, [*TERMS, (2, "thing")])
    assert follows()
    _tables(spark, root, posts[:3], comments[15:], TERMS)
    assert follows()


def test_latest_versions_follow_added_and_changed_files(spark, tmp_path):
    root = str(tmp_path / "tables")
    posts = [post(f"p{i}", "2020-02-01 10:00:00", "old", retrieved=100) for i in range(100)]
    _tables(spark, root, posts, [], TERMS)

    def read():
        return {r["id"]: (r["text"], r["versions"]) for r in queries.message_latest_version(spark, root).collect()}

    def folders():
        return {path.parent.name for path in tmp_path.glob("latest-*/s-*/v-*/bucket=*")}

    spark.conf.set("mentionlens.output.dir", str(tmp_path))
    try:
        assert read() == {f"p{i}": ("old", 1) for i in range(100)}
        first = folders()
        frames(spark, [post("p7", "2020-02-01 10:00:00", "new", retrieved=200)], [], [], TERMS)[0].coalesce(1).write.mode("append").parquet(
            f"{root}/posts.parquet"
        )
        want = {f"p{i}": ("new", 2) if i == 7 else ("old", 1) for i in range(100)}
        assert read() == want and read() == want
        added = [path for name in folders() - first for path in tmp_path.glob(f"latest-*/s-*/{name}/bucket=*")]
        assert len(added) == 1
        _tables(spark, root, posts[:5], [], TERMS)
        assert read() == {f"p{i}": ("old", 1) for i in range(5)}
    finally:
        spark.conf.unset("mentionlens.output.dir")


def test_community_names_stay_as_they_are(spark, tmp_path):
    names = ["", "007", "12", "1e3", "null", "a/b=c", "2020-01-01"]
    root = str(tmp_path / "tables")
    posts = [post(f"p{i}", "2020-02-01 10:00:00", "x", community=c) for i, c in enumerate(names)]
    _tables(spark, root, posts, [comment(f"c{i}", "2020-02-01 10:00:00", "x", community=c) for i, c in enumerate(names)], TERMS)
    for job in ("weekly_landing", "landing_restart", "streaming_landing", "csv_sink_append"):
        found = {r["id"]: r["community"] for r in getattr(queries, job)(spark, root).collect()}
        kinds = {"streaming_landing": "c", "csv_sink_append": "p"}.get(job, "cp")
        assert found == {f"{k}{i}": c for i, c in enumerate(names) for k in kinds}, job
