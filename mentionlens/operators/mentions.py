"""Mention counts per day (or other keys) and entity.

The input is the narrow message table of
:func:`mentionlens.operators.cleaning.message_texts`: kind, day, text and
any extra key columns. The text is reduced to counts inside the scan tasks;
only small partial aggregates cross the shuffle.

A dense count table comes from one aggregation over (key, entity) pairs: each
message gives one for every entity it mentions, and one more for itself.
Matching, pairing and counting are one generated function, whatever the size of
the dictionary. Map-side partial aggregation collapses every task's pairs to one
row per key and entity before the shuffle, so a hot key (one community or one day
holding a third of the rows) costs no more than any other. A second, small
aggregation fills in the entities that a key doesn't mention.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_case
from ..functions.time import week_start
from .cleaning import POST
from .matching import TEXT_LC, EntityDictionary, explode_mentions, lowered

DENSE_COLUMNS = ["idx", "entity", "posts", "comments", "posts_comments", "n_posts", "n_comments"]


def mention_grid(msgs: DataFrame, dictionary: EntityDictionary, keys: list[str]) -> DataFrame:
    """Dense mention counts for every key value with a message and every entity.

    Columns: keys..., idx, entity, posts, comments, posts_comments (the
    mentioning messages of each kind and both), n_posts, n_comments (all
    messages of each kind under the key).
    """
    # The message itself counts in place -1. Empty places are filtered after the
    # explode: compacting the array first would leave generated code.
    places = F.array(F.lit(-1), *dictionary.places(F.col(TEXT_LC)))
    pairs = lowered(msgs).select(*keys, (F.col("kind") == F.lit(POST)).alias("_post"), F.explode(places).alias("_i"))
    counts = pairs.where("_i is not null").groupBy(*keys, "_i").agg(
        F.count_if("_post").alias("posts"), F.count_if(~F.col("_post")).alias("comments")
    )
    found = F.map_from_entries(F.collect_list(F.struct("_i", F.struct("posts", "comments"))))
    by_key = counts.groupBy(*keys).agg(found.alias("_found"))
    cells = by_key.select(*keys, "_found", F.posexplode(dictionary.entity_array()).alias("_i", "_e"))

    def count(place: Column, kind: str) -> Column:
        return F.coalesce(F.try_element_at("_found", place)[kind], F.lit(0))

    posts, comments = (count(F.col("_i"), kind) for kind in ("posts", "comments"))
    return cells.select(
        *keys,
        F.col("_e.idx").alias("idx"),
        F.col("_e.entity").alias("entity"),
        posts.alias("posts"),
        comments.alias("comments"),
        (posts + comments).alias("posts_comments"),
        count(F.lit(-1), "posts").alias("n_posts"),
        count(F.lit(-1), "comments").alias("n_comments"),
    )


def daily_mentions(msgs: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Per day with a cleaned message and per entity: mentioning posts,
    comments and both (0 when none)."""
    return mention_grid(msgs, dictionary, ["day"]).select(
        "day", "entity", "idx", "posts", "comments", "posts_comments"
    )


def mentions_wide_long(grid: DataFrame) -> DataFrame:
    """The long form of the three wide mention tables, from a daily grid.

    Each scope keeps its own days: 'posts' the days with a cleaned post,
    'comments' the days with a cleaned comment, 'posts_comments' all days.
    """
    scopes = F.array(
        F.struct(F.lit("posts").alias("scope"), F.col("posts").alias("mentions"), (F.col("n_posts") > 0).alias("has")),
        F.struct(
            F.lit("comments").alias("scope"), F.col("comments").alias("mentions"), (F.col("n_comments") > 0).alias("has")
        ),
        F.struct(F.lit("posts_comments").alias("scope"), F.col("posts_comments").alias("mentions"), F.lit(True).alias("has")),
    )
    return (
        grid.select("day", "entity", "idx", F.explode(scopes).alias("_s"))
        .where(F.col("_s.has"))
        .select(F.col("_s.scope").alias("scope"), "day", "entity", "idx", F.col("_s.mentions").alias("mentions"))
    )


def wide_table(long: DataFrame, dictionary: EntityDictionary, scope: str) -> DataFrame:
    """One scope's date-by-entity table: day, then a column per entity in
    dictionary order, sorted by day. Pivot values are passed, so no extra
    job discovers them."""
    names = dictionary.names()
    return (
        long.where(F.col("scope") == scope)
        .groupBy("day")
        .pivot("entity", names)
        .agg(F.first("mentions"))
        .select("day", *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).alias(n) for n in names])
        .orderBy("day")
    )


def community_mentions(msgs: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Mentioning messages per community, day and entity, where at least one."""
    return (
        mention_grid(msgs, dictionary, ["community", "day"])
        .where(F.col("posts_comments") > 0)
        .select("community", "day", "entity", F.col("posts_comments").alias("mentions"))
    )


def weekly_mentions(msgs: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Mentions per Sunday-based week with a message and per entity."""
    weekly = msgs.withColumn("week", week_start("day")).drop("day")
    return mention_grid(weekly, dictionary, ["week"]).select(
        "week", "entity", F.col("posts_comments").alias("mentions")
    )


def mention_share(msgs: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Each entity's share of the day's cleaned messages that mention it."""
    g = mention_grid(msgs, dictionary, ["day"])
    messages = F.col("n_posts") + F.col("n_comments")
    return g.select(
        "day",
        "entity",
        messages.alias("messages"),
        F.col("posts_comments").alias("mentions"),
        (F.col("posts_comments") / messages).alias("share"),
    )


def co_mentions(msgs: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Messages per day mentioning both of two entities (idx_a < idx_b).

    Pairs are formed inside one message from its own matches only, so the
    work is bounded by the matches of a message, not by the day's volume.
    """
    # The matches are bound to a column first, so each text is tested once.
    ids = F.transform(dictionary.matches(F.col(TEXT_LC)), lambda s: s["idx"])
    rows = lowered(msgs.select("day", "text")).select("day", F.explode(F.array(ids)).alias("_ids"))
    ids = F.col("_ids")
    pairs = F.flatten(
        F.transform(ids, lambda a: F.transform(F.filter(ids, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    return (
        rows.select("day", F.explode(pairs).alias("_p"))
        .groupBy("day", F.col("_p.a").alias("idx_a"), F.col("_p.b").alias("idx_b"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


DELETED_AUTHOR = "[deleted]"


def distinct_mentioning_authors(msgs: DataFrame, dictionary: EntityDictionary, approximate: bool = False) -> DataFrame:
    """Distinct authors among the mentioning messages per day and entity.

    '[deleted]' is not an author, but a (day, entity) mentioned only by
    deleted accounts still gives a row, with 0. ``approximate`` uses
    HyperLogLog++ (about 2% relative error) so very large inputs need no
    exact distinct shuffle.
    """
    rows = explode_mentions(msgs.select("day", "author", "text"), dictionary)
    who = F.when(F.col("author") != F.lit(DELETED_AUTHOR), F.col("author"))
    agg = F.approx_count_distinct(who, 0.02) if approximate else F.count_distinct(who)
    return rows.groupBy("day", "entity").agg(agg.cast("bigint").alias("authors"))


def top_threads(comment_msgs: DataFrame, dictionary: EntityDictionary, k: int = 3) -> DataFrame:
    """Per entity, the k discussion threads (link_id) with the most mentioning
    comments; ties go to the smaller link_id.

    Counts are aggregated per (entity, thread) with map-side combining, and
    the rank filter lets Spark keep only the top k per partition before the
    per-entity shuffle, so a thread holding a tenth of all comments is one
    counter, not a hot group.
    """
    rows = explode_mentions(comment_msgs.select("link_id", "text"), dictionary)
    counts = rows.groupBy("entity", "link_id").agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("entity").orderBy(F.col("mentions").desc(), F.col("link_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("entity", F.col("rank").cast("int").alias("rank"), "link_id", "mentions")
    )


def mention_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each entity's daily combined
    mentions, with rank error about 1/accuracy."""
    q = F.percentile_approx("posts_comments", [0.5, 0.9], accuracy)
    return daily.groupBy("entity").agg(q.alias("_q")).select(
        "entity", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def _counts_per_entity(rows: DataFrame, keys: list[str], dictionary: EntityDictionary, measures: dict) -> DataFrame:
    """Per key and entity, how many rows each measure holds for.

    ``measures`` maps a name to a function of an entity's place in the
    dictionary that returns a boolean column. All entities are counted in one
    aggregation, combined in the scan tasks first.
    """
    size = range(len(dictionary.entries))
    wide = rows.groupBy(*keys).agg(
        *[F.count_if(F.coalesce(of(i), F.lit(False))).alias(f"_{m}{i}") for i in size for m, of in measures.items()]
    )
    cells = [
        F.struct(F.lit(e).alias("entity"), F.lit(idx).cast("int").alias("idx"), *[F.col(f"_{m}{i}").alias(m) for m in measures])
        for i, (idx, e) in enumerate(dictionary.entries)
    ]
    return wide.select(*keys, F.inline(F.array(*cells)))


def title_mentions(posts: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Per day with a post and entity: posts that mention it in the title, in
    the body, and in either, from cleaned posts (day, title, text)."""
    names = [fold_case(F.lit(e)) for e in dictionary.names()]
    found = posts.select(
        "day",
        *[fold_case(c).contains(e).alias(f"_{c}{i}") for i, e in enumerate(names) for c in ("title", "text")],
    )
    measures = {
        "titles": lambda i: F.col(f"_title{i}"),
        "bodies": lambda i: F.col(f"_text{i}"),
        "either": lambda i: F.col(f"_title{i}") | F.col(f"_text{i}"),
    }
    return _counts_per_entity(found, ["day"], dictionary, measures)


def _genuine_pattern(name: str, names: list[str]) -> str:
    """Matches ``name`` where no letter or digit adjoins it, unless it stands
    there inside a longer one of ``names`` that none adjoins either."""
    before, after = r"(?<![\p{L}\p{Nd}])", r"(?![\p{L}\p{Nd}])"
    longer = ""
    for other in names:
        for at in range(len(other) - len(name) + 1 if len(other) > len(name) else 0):
            if other.startswith(name, at):
                longer += f"(?!(?<={before}{re.escape(other[:at])}){re.escape(other[at:])}{after})"
    return f"{before}{longer}{re.escape(name)}{after}"


def false_mentions(msgs: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Per entity: mentioning messages, those that hold the name itself, and
    those that hold it only within other words or longer names."""
    names = [r[0] for r in dictionary.df.orderBy("idx").select(fold_case("entity")).collect()]
    found = lowered(msgs.select("text")).select(
        *[F.col(TEXT_LC).contains(n).alias(f"_has{i}") for i, n in enumerate(names)],
        *[
            F.when(F.col(TEXT_LC).contains(n), F.col(TEXT_LC).rlike(_genuine_pattern(n, names))).alias(f"_real{i}")
            for i, n in enumerate(names)
        ],
    )
    counts = _counts_per_entity(
        found, [], dictionary, {"mentions": lambda i: F.col(f"_has{i}"), "genuine": lambda i: F.col(f"_real{i}")}
    )
    return counts.select("*", (F.col("mentions") - F.col("genuine")).alias("spurious"))


def thread_mentions(posts: DataFrame, comments: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Per day and entity: comments that name it, and others under a post that does.

    ``posts`` are raw (id, title, selftext), ``comments`` cleaned (day,
    link_id, text). Comments are reduced to counts per day, post and named
    entities before they meet the posts, so a thread that holds many comments
    is no hot key.
    """

    def named(text: str) -> Column:
        return F.transform(dictionary.matches(fold_case(text)), lambda m: m["idx"])

    by_post = posts.select("id", F.explode(F.array_union(named("title"), named("selftext"))).alias("_i"))
    by_post = by_post.groupBy("id").agg(F.collect_set("_i").alias("_post"))
    post = F.when(F.col("link_id").startswith("t3_"), F.substring("link_id", 4, 1 << 30))
    counted = comments.select("day", post.alias("id"), named("text").alias("_own")).groupBy("day", "id", "_own").count()
    none = F.array().cast("array<int>")
    both = counted.join(by_post, "id", "left").withColumn("_post", F.array_except(F.coalesce("_post", none), "_own"))
    places = F.concat(
        F.transform("_own", lambda i: F.struct(i.alias("idx"), F.lit(True).alias("own"))),
        F.transform("_post", lambda i: F.struct(i.alias("idx"), F.lit(False).alias("own"))),
    )
    rows = both.select("day", "count", F.inline(places))
    own, thread = (F.sum(F.when(F.col("own") == side, F.col("count")).otherwise(0)) for side in (True, False))
    sums = rows.groupBy("day", "idx").agg(own.alias("own"), thread.alias("thread"))
    return sums.join(dictionary.df, "idx").select("day", "entity", "idx", "own", "thread", (F.col("own") + F.col("thread")).alias("total"))


def mention_rollup(msgs: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Mentioning messages and distinct authors per entity by community and
    week, with subtotals for each and a total; ``level`` names the grouping.

    Messages are reduced to one row per author, community and week before they
    are spread over the levels. '[deleted]' is not an author.
    """
    rows = explode_mentions(msgs.select("community", week_start("day").alias("week"), "author", "text"), dictionary)
    keys = ["entity", "community", "week"]
    rows = rows.groupBy(*keys, "author").agg(F.count(F.lit(1)).alias("n"))
    levels = [["entity", "community", "week"], ["entity", "community"], ["entity", "week"], ["entity"]]
    name = F.element_at(F.array(*map(F.lit, ("community_week", "community", "week", "total"))), F.grouping_id().cast("int") + 1)
    who = F.when(F.col("author") != F.lit(DELETED_AUTHOR), F.col("author"))
    sums = rows.groupingSets([[F.col(c) for c in level] for level in levels], *keys).agg(
        name.alias("level"), F.sum("n").alias("mentions"), F.count_distinct(who).alias("authors")
    )
    return sums.select("level", *keys, "mentions", "authors")


def author_sketches(msgs: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Per week with a message and entity: a sketch of the distinct authors that
    mention it, of 16 kB at most, or NULL where no message does. Sketches of
    several weeks can be merged, so authors of any range need no messages."""
    rows = msgs.select(week_start("day").alias("week"), "author", "text")
    hits = explode_mentions(rows, dictionary)
    who = F.when(F.col("author") != F.lit(DELETED_AUTHOR), F.col("author"))
    sketches = hits.groupBy("week", "entity").agg(F.hll_sketch_agg(who, 14).alias("sketch"))
    weeks = rows.select("week").distinct()
    return dictionary.densify(weeks).select("week", "entity").join(sketches, ["week", "entity"], "left")


def author_reach(sketches: DataFrame) -> DataFrame:
    """Per entity and range of weeks in which it is mentioned: about how many
    authors mention it (within some 2%), from :func:`author_sketches` alone.

    A range's sketch is that of the range one week shorter, and one more.
    """
    weeks = sketches.select(F.col("week").alias("first_week")).distinct()
    ranges = sketches.join(F.broadcast(weeks), F.col("first_week") <= F.col("week"))
    so_far = Window.partitionBy("entity", "first_week").orderBy("week")
    merged = ranges.select(
        "entity",
        "first_week",
        F.col("week").alias("last_week"),
        F.count("sketch").over(so_far).alias("_n"),
        F.hll_union_agg("sketch").over(so_far).alias("_s"),
    )
    return merged.where("_n > 0").select("entity", "first_week", "last_week", F.hll_sketch_estimate("_s").alias("authors"))
