"""Dictionary matching against a brute-force check, with awkward names and texts."""

import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from mentionlens.operators.matching import EntityDictionary, explode_mentions, mention_flags

TERMS = [(0, "Norvale"), (1, "Vale"), (2, "Upper Tarn"), (3, "Tarn"), (4, "St. Aldric"), (5, "Åsvik"),
         (6, "Arrow"), (7, "Harrow"), (8, "Zz")]
# Made-up texts with nested names, case changes, accents, emoji and blanks.
TEXTS = [
    "Norvale reports", "the VALE of upper tarn", "prevalent narrow harrowing", "ST. ALDRIC, st. aldric",
    "Åsvik and åsvik", "Åsvik decomposed", "", None, "tarnish\ttarn\nTARN", "zzz 🙂 zz",
    "UpperTarn without space", "upper  tarn two spaces", "Norvale Norvale", "Norvale Norvale",
]


def brute_force(texts, terms):
    out = Counter()
    for i, t in enumerate(texts):
        if t is None:
            continue
        for idx, name in terms:
            if name.lower() in t.lower():
                out[(i, idx)] += 1
    return out


def frame(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "mid long, text string")


def test_matches_equal_brute_force(spark):
    dictionary = EntityDictionary(spark.createDataFrame(TERMS, "idx int, entity string"))
    rows = explode_mentions(frame(spark), dictionary).collect()
    assert Counter((r["mid"], r["idx"]) for r in rows) == brute_force(TEXTS, TERMS)


def test_unmatched_messages_are_kept_on_request(spark):
    dictionary = EntityDictionary(spark.createDataFrame(TERMS, "idx int, entity string"))
    rows = explode_mentions(frame(spark), dictionary, keep_unmatched=True)
    mids = {r["mid"] for r in rows.collect()}
    assert mids == set(range(len(TEXTS)))


def test_flags_are_zero_for_null_text(spark):
    dictionary = EntityDictionary(spark.createDataFrame(TERMS, "idx int, entity string"))
    flags = {r["mid"]: r["flags"] for r in mention_flags(frame(spark), dictionary).collect()}
    assert flags[7] == [0] * len(TERMS)
    assert flags[1] == [0, 1, 1, 1, 0, 0, 0, 0, 0]


def test_dense_grid_matches_brute_force(spark):
    from mentionlens.operators.mentions import mention_grid

    msgs = frame(spark).select(
        F.when(F.col("mid") % 2 == 0, "post").otherwise("comment").alias("kind"),
        (F.col("mid") % 3).alias("day"),
        "text",
    )
    dictionary = EntityDictionary(spark.createDataFrame(TERMS, "idx int, entity string"))
    want = Counter()
    for (mid, idx), n in brute_force(TEXTS, TERMS).items():
        want[mid % 3, idx, mid % 2] += n
    rows = mention_grid(msgs, dictionary, ["day"]).collect()
    assert len(rows) == 3 * len(TERMS)
    for r in rows:
        posts, comments = want[r["day"], r["idx"], 0], want[r["day"], r["idx"], 1]
        assert (r["posts"], r["comments"], r["posts_comments"]) == (posts, comments, posts + comments)


def test_genuine_mentions_match_brute_force(spark):
    """Free: no letter or digit adjoins. Genuine: free and not inside a free longer name."""
    from mentionlens.operators.mentions import false_mentions

    def adjoins(c):
        return unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"

    def free(text, name):
        for at in range(len(text) - len(name) + 1):
            end = at + len(name)
            if text.startswith(name, at) and not any(map(adjoins, text[max(0, at - 1) : at] + text[end : end + 1])):
                yield at, end

    texts = [t for t in TEXTS if t] + ["upper tarn, tarn", "upper tarns", "#vale's", "_tarn_ 7tarn tarn7", "xupper tarn", "vale"]
    names = [name.lower() for _, name in TERMS]
    want = {}
    for name in names:
        mentions = genuine = 0
        for text in map(str.lower, texts):
            longer = [span for other in names if len(other) > len(name) for span in free(text, other)]
            mentions += name in text
            genuine += any(not any(a <= at and end <= b for a, b in longer) for at, end in free(text, name))
        want[name] = (mentions, genuine, mentions - genuine)
    rows = false_mentions(
        spark.createDataFrame([(t,) for t in texts], "text string"),
        EntityDictionary(spark.createDataFrame(TERMS, "idx int, entity string")),
    )
    assert {r["entity"].lower(): (r["mentions"], r["genuine"], r["spurious"]) for r in rows.collect()} == want
