"""Language, toxicity and likelihood models on small invented corpora, and
nearest neighbours and URL lists against plain versions."""

import datetime as dt
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm.documents import documents, odd_texts, prose
from mentionlens.llm import kneser_ney, languages, nearest, toxicity, url_lists


def spoken(syllables, seed, words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["the", "ing", "wh", "on"], "bb": ["sch", "ung", "ei", "on"], "cc": ["que", "ión", "ll", "on"]}
    rows = [(spoken(s, i), name) for name, s in syllables.items() for i in range(30)]
    trees = languages.learn(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"), "text", "lang")
    new = [(spoken(s, 1000 + i, 5), name) for name, s in syllables.items() for i in range(20)]
    found = languages.identify(spark.createDataFrame(new, "text string, lang string"), "text", trees).collect()
    assert sum(r["language"] == r["row"]["lang"] for r in found) >= 58
    assert all(0 < r["score"] <= 1 for r in found)
    odd = {r["row"]["doc_id"]: r for r in languages.identify(documents(spark, odd_texts()), "text", trees).collect()}
    assert {i for i, r in odd.items() if r["language"] == "und"} == {0, 1, 2, 3, 13, 14}
    assert languages.learn(documents(spark, []), "text", "lang") is None
    assert {r["language"] for r in languages.identify(documents(spark, ["abc"]), "text", None).collect()} == {"und"}


def test_context_trees_give_probabilities():
    """Over all next bytes, chances after any context sum to at most one."""
    data = np.frombuffer(b"abracadabra", np.uint8)
    codes = languages.byte_strings(data, np.array([0, len(data)]))
    trees = languages.ContextTrees(["x"], *np.unique(codes, return_index=True)[:1], np.zeros(len(set(codes)), int), np.ones(len(set(codes)), int))
    for context in (b"abra", b"zzzz", b"dabr"):
        texts = [context + bytes([b]) for b in range(256) if not 65 <= b <= 90]
        joined, offsets = np.frombuffer(b"".join(texts), np.uint8), np.arange(len(texts) + 1) * 5
        before = trees.code_lengths(np.frombuffer(context, np.uint8), np.array([0, 4]))[0, 0]
        assert np.exp2(before - trees.code_lengths(joined, offsets)[:, 0]).sum() <= 1 + 1e-6


def test_long_texts_are_scored_in_parts(monkeypatch):
    data = np.frombuffer(b"abracadabra alakazam simsalabim", np.uint8)
    codes, counts = np.unique(languages.byte_strings(data[:20], np.array([0, 20])), return_counts=True)
    trees = languages.ContextTrees(["x", "y"], codes, np.arange(len(codes)) % 2, counts)
    offsets = np.array([0, 0, 3, 20, 20, len(data), len(data)])
    whole = trees.code_lengths(data, offsets)
    assert (whole[[0, 3, 5]] == 0).all() and (whole[[1, 2, 4]] > 0).all()
    for part in (1, 7, 20):
        monkeypatch.setattr(languages, "PART_BYTES", part)
        assert np.allclose(trees.code_lengths(data, offsets), whole)


def test_toxicity_of_held_out_texts(spark):
    """Invented insults mark a tenth of the texts; half of those are confirmed."""
    def text(i):
        return prose(i, 40) + (f" {['grumblor', 'snotwick'][i % 20 // 10]} you" if i % 10 == 0 else "")

    docs = documents(spark, [text(i) for i in range(1500)])
    model = toxicity.learn(docs, "doc_id", "text", docs.where("doc_id % 10 = 0 and doc_id % 40 < 20").select("doc_id"))
    new = documents(spark, [text(i) for i in range(2000, 2400)])
    scores = {r["row"]["doc_id"]: r["score"] for r in toxicity.score(new, "text", model).collect()}
    assert all((s >= 0.7) == (i % 10 == 0) for i, s in scores.items())
    odd = toxicity.score(documents(spark, odd_texts()), "text", model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r["score"] < 0.7 for r in odd)
    nothing = toxicity.learn(docs, "doc_id", "text", docs.limit(0).select("doc_id"))
    assert {r["score"] for r in toxicity.score(new, "text", nothing).collect()} == {0.0}


def test_likelihood_equals_a_plain_model(spark):
    texts = [spoken(["a", "b", "É"], i, 30) for i in range(40)] + odd_texts()[:10]
    docs = documents(spark, texts).repartition(3)
    model = kneser_ney.train(docs.where("doc_id % 4 > 0"), "text")
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), 0] for t in texts]
    pairs = Counter(p for i, w in enumerate(tokens) if i % 4 for p in zip([1, *w], w))
    count, before, total, spare = Counter(), Counter(), Counter(), Counter()

    def taken(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        return [0, *kneser_ney.discounts(n)]

    by = taken(pairs.values())
    for (v, w), c in pairs.items():
        count[w] += c
        before[w] += 1
        total[v] += c
        spare[v] += by[min(c, 3)]
    alone_by = taken(before.values())
    left = sum(alone_by[min(c, 3)] for c in before.values()) / len(pairs)

    def alone(w):
        return (before[w] - alone_by[min(before[w], 3)]) / len(pairs) + left / (len(count) + 1)

    def chance(v, w):
        return (pairs[v, w] - by[min(pairs[v, w], 3)] + spare[v] * alone(w)) / total[v] if total[v] else alone(w)

    assert math.isclose(sum(alone(w) for w in count) + left / (len(count) + 1), 1)
    for r in kneser_ney.score(docs, "text", model).collect():
        w = tokens[r["row"]["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(w), sum(x in count for x in w))
        assert math.isclose(r["score"], sum(math.log10(chance(*p)) for p in zip([1, *w], w)), rel_tol=1e-9)
        n, v = count.total(), len(count)
        assert math.isclose(r["base_score"], sum(math.log10((count[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w), rel_tol=1e-9)
    empty = kneser_ney.train(docs.limit(0), "text")
    assert {r["score"] for r in kneser_ney.score(docs, "text", empty).collect()} == {0.0}


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 7)).round(1)
    vectors[100:200] = vectors[0]
    vectors[250] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3, rows[3][1]), (900, None), (901, [1.0, None]), (902, [float("nan")] * 7), (903, [1.0] * 3), (None, [1.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = nearest.nearest(table.where("vec_id % 25 = 0"), table, "vec_id", "v", 10).collect()
    for q in range(0, 300, 25):
        mine = [(r["id"], r["distance"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q]
        gaps = sorted((float(np.sqrt(((vectors[q] - v) ** 2).sum())), i) for i, v in enumerate(vectors) if i not in (q, 250))
        assert [i for i, _ in mine] == ([] if q == 250 else [i for _, i in gaps[:10]])
        assert np.allclose([d for _, d in mine], [] if q == 250 else [d for d, _ in gaps[:10]], atol=1e-12)
    assert nearest.nearest(table.limit(0), table, "vec_id", "v").count() == 0


def test_int8_bounds_hold():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(50, 33)) * 9, rng.normal(size=(80, 33))
    low, high = nearest.distance_bounds(nearest.Rounded(a), nearest.Rounded(b), slice(None), slice(None))
    exact = np.sqrt(((a[:, None] - b) ** 2).sum(axis=2))
    assert (low <= exact).all() and (exact <= high).all()


def test_captures_meet_the_entries_of_their_day(spark):
    def day(n):
        return dt.date(2024, 1, n)

    events = [
        ("adult", "Bad.test", day(5), True), ("adult", "bad.test", day(5), True), ("adult", "bad.test", day(10), False),
        ("adult", "bad.test", day(20), True), ("spam", "www.bad.test", day(1), True), ("spam", "x.test", day(3), False),
        ("spam", "y.test", day(4), True), ("spam", "y.test", day(4), False), (None, "z.test", day(1), True),
    ]
    events = spark.createDataFrame(events, "list string, domain string, at date, added boolean")
    urls = ["http://u:p@WWW.bad.test.:80/x?y", "https://bad.test", "//y.test/a", "no url", None, "http://notbad.test/bad.test"]
    rows = [(i, u, day(n)) for i, u in enumerate(urls) for n in (4, 5, 9, 10, 25)] + [(9, urls[0], None)]
    found = url_lists.judge(spark.createDataFrame(rows, "page long, url string, day date"), "page", "url", "day", events)
    got = {(r["key"], r["fetched"].day if r["fetched"] else None): [x["list"] for x in r["matches"]] for r in found.collect()}
    adult = {4: [], 5: ["adult"], 9: ["adult"], 10: [], 25: ["adult"]}
    want = {(0, n): adult[n] + ["spam"] for n in adult} | {(1, n): adult[n] for n in adult}
    want |= {(2, n): ["spam"] for n in adult} | {(i, n): [] for i in (3, 4, 5) for n in adult} | {(9, None): []}
    assert got == want
    assert found.where(F.col("key").isNull()).count() == 0


@pytest.mark.parametrize("common", [0, 3, 10_000])
def test_captures_equal_a_search_of_all_events(spark, monkeypatch, common):
    """Random events and captures, some of names that most hosts share."""
    monkeypatch.setattr(url_lists, "COMMON_NAMES", common)
    rng = random.Random(3)
    names = ["test", "a.test", "b.a.test", "c.b.a.test", "b.test", "com", "a.com", "x.a.com"]
    day = lambda: dt.date(2024, 1, rng.randint(1, 28))
    events = [(rng.choice("pq"), rng.choice(names[1:]), day(), rng.random() < 0.6) for _ in range(60)]
    captures = [(i, f"http://{rng.choice(names)}/{i}", day()) for i in range(300)]
    found = url_lists.judge(
        spark.createDataFrame(captures, "page long, url string, day date"), "page", "url", "day",
        spark.createDataFrame(events, "list string, domain string, at date, added boolean"),
    )

    def active(name, domain, when):
        past = [(at, added) for n, d, at, added in events if (n, d) == (name, domain) and at <= when]
        return bool(past) and max(past)[1]

    def above(host):
        labels = host.split(".")
        return [".".join(labels[i:]) for i in range(len(labels))]

    want = {i: sorted((n, d) for n in "pq" for d in above(u.split("/")[2]) if active(n, d, when)) for i, u, when in captures}
    assert {r["key"]: [tuple(m) for m in r["matches"]] for r in found.collect()} == want


def test_components_of_long_paths_and_hubs(spark):
    from mentionlens.llm.components import connected_components

    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (7, 6)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert len(found) == 121
