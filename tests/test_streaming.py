"""Streaming jobs over files arriving in several batches, with a restart
in between, end with the same result as the batch jobs."""

from collections import Counter

from handmade import comment, frames, post
from mentionlens.operators import cleaning, landing
from mentionlens.operators.matching import EntityDictionary
from mentionlens.operators.mentions import daily_mentions, mention_grid
from mentionlens.streaming import landing as stream_landing
from mentionlens.streaming import mentions as stream_mentions

TERMS = [(0, "Kansas"), (1, "Maine"), (2, "Arkansas")]


def _inputs(spark):
    posts = [post(f"p{i}", f"2020-03-{1 + i % 5:02d} 0{i % 9}:00:00", "Kansas news" if i % 2 else "arkansas")
             for i in range(12)]
    comments = [comment(f"c{i}", f"2020-0{1 + i % 3}-{1 + i % 7:02d} 12:00:00", "Maine" if i % 3 else "nothing")
                for i in range(20)]
    comments.append(comment("late", "2019-12-02 12:00:00", "Kansas", retrieved=1590000000))
    comments.append(comments[0])
    return frames(spark, posts, comments, [], TERMS)


def _split(df, path, parts):
    for i in range(parts):
        df.where(f"pmod(hash(id), {parts}) = {i}").coalesce(1).write.parquet(f"{path}/part{i}")


def test_streaming_daily_mentions_survives_restart(spark, tmp_path):
    posts, comments, _, terms = _inputs(spark)
    dictionary = EntityDictionary(terms)
    src = tmp_path / "src"
    _split(posts, f"{src}/posts/a", 2)
    _split(comments, f"{src}/comments/a", 3)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    msgs = stream_mentions.message_stream(spark, f"{src}/posts/a/*", f"{src}/comments/a/*")
    stream_mentions.run_daily_mentions(msgs, dictionary, store, ckpt)
    # New files arrive, and a batch stops after writing part of its output.
    more = [comment(f"n{i}", "2020-03-02 12:00:00", "Kansas") for i in range(4)]
    _, more, _, _ = frames(spark, [], more, [], TERMS)
    more.coalesce(1).write.parquet(f"{src}/comments/a/part9")
    batch = max(int(p.name.split("=")[1]) for p in (tmp_path / "store").iterdir()) + 1
    mention_grid(cleaning.message_texts(posts, more), dictionary, ["day"]).write.parquet(f"{store}/batch_id={batch}")
    comments = comments.unionByName(more)
    msgs = stream_mentions.message_stream(spark, f"{src}/posts/a/*", f"{src}/comments/a/*")
    stream_mentions.run_daily_mentions(msgs, dictionary, store, ckpt)
    got = stream_mentions.read_daily_mentions(spark, store)
    want = daily_mentions(cleaning.message_texts(posts, comments), dictionary)
    cols = ["day", "entity", "idx", "posts", "comments", "posts_comments"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(tuple(r) for r in want.select(*cols).collect())


def test_streaming_landing_exactly_once(spark, tmp_path):
    _, comments, _, _ = _inputs(spark)
    src = tmp_path / "src"
    _split(comments, f"{src}", 3)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    stream_landing.run_comment_landing(spark, f"{src}/*", sink, ckpt)
    stream_landing.run_comment_landing(spark, f"{src}/*", sink, ckpt)
    got = stream_landing.read_landed_comments(spark, sink).collect()
    want = landing.landing_rows(comments, "comments").select(*landing.LANDED_COLUMNS).collect()
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in want)
    late = [r for r in got if r["id"] == "late"]
    assert late[0]["period"] == "2019-12-01_2019-12-08"


def test_windows_drop_rows_later_than_the_watermark(spark, tmp_path):
    """Each file is a batch of its own; messages without a mention advance the watermark."""
    terms = frames(spark, [], [], [], TERMS)[3]
    batches = [
        [("a", "2020-03-01 10:00:00", "Kansas"), ("b", "2020-03-01 11:00:00", "Maine, Kansas")],
        [("c", "2020-03-09 10:00:00", "nothing")],
        [("late", "2020-03-01 12:00:00", "Kansas"), ("d", "2020-03-09 11:00:00", "Maine")],
        [("e", "2020-03-19 10:00:00", "nothing")],
        [("f", "2020-03-19 11:00:00", "nothing")],
    ]
    run = [EntityDictionary(terms), str(tmp_path / "windows"), str(tmp_path / "ckpt")]
    for i, batch in enumerate(batches):
        _, comments, _, _ = frames(spark, [], [comment(*row) for row in batch], [], TERMS)
        comments.coalesce(1).write.parquet(f"{tmp_path}/src/part{i}")
        stream_mentions.run_windowed_mentions(spark, f"{tmp_path}/src/*", *run)
    got = {(r["window_start"].day, r["entity"]): r["mentions"] for r in spark.read.parquet(run[1]).collect()}
    assert got == {(1, "Kansas"): 2, (1, "Maine"): 1, (9, "Maine"): 1}
