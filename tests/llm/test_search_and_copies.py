"""Ranked search, exact copies and whitening against plain versions, with odd rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from llm.documents import documents, odd_texts, prose
from mentionlens.llm import exact_copies, lexical, whitening


@pytest.mark.parametrize("groups_sent", [exact_copies.BROADCAST_GROUPS, 0])
def test_exact_copies_equal_a_dictionary_of_texts(spark, monkeypatch, groups_sent):
    monkeypatch.setattr(exact_copies, "BROADCAST_GROUPS", groups_sent)
    texts = odd_texts() + [" a  b", " a\tb", " a b", prose(1, 400).replace("\n", " \r\n"), prose(2, 30_000)[:-1] + "x"]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id in (3, 6)")).union(spark.createDataFrame([(None, t, "en", None, None, "") for t in ("One", "?")], docs.schema))
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")].append(r["doc_id"])
    want = Counter()
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids)) for i in ids)
    found = exact_copies.mark_copies(docs, "doc_id", "text").collect()
    assert Counter((r["id"], r["keep_id"], r["group_size"]) for r in found) == want
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["id"] == r["keep_id"] for r in found if r["kept"])
    assert found[0]["row"].asDict().keys() == set(docs.columns) - {"text"}
    assert exact_copies.mark_copies(docs.limit(0), "doc_id", "text").count() == 0


def plain_search(texts, queries, k):
    pattern, lower = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    terms = {i: Counter(pattern.findall((t or "").translate(lower))) for i, t in texts}
    terms = {i: c for i, c in terms.items() if c}
    n, total = len(terms), sum(c.total() for c in terms.values())
    holding = Counter(w for c in terms.values() for w in c)
    for key, text in queries:
        scores = Counter()
        for w in pattern.findall((text or "").translate(lower)):
            for i, c in terms.items():
                if w in c:
                    m = 25 + 75 * c.total() * n // total
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                    scores[i] += weight * (10**9 * c[w] // (1000 * c[w] + 8 * m))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:k]
        yield from ((key, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    texts = odd_texts() + [prose(60 + i % 50, 20 + i % 7) for i in range(300)]
    queries = [("a", prose(61, 12)), ("b", "One one TWO"), ("c", None), ("d", "..."), ("e", "unheard"), ("f", prose(2, 3000)), ("", "42")]
    asked = spark.createDataFrame([*queries, (None, "one")], "item string, text string")
    docs = documents(spark, texts)
    want = sorted(plain_search(enumerate(texts), queries, 10))
    # Parts of the index and blocks of queries of several sizes.
    for part_bytes, block, held in ((8 << 20, 256, 64), (2000, 2, 1)):
        monkeypatch.setattr(lexical, "PART_BYTES", part_bytes)
        monkeypatch.setattr(lexical, "BLOCK_QUERIES", block)
        monkeypatch.setattr(lexical, "HELD_BLOCKS", held)
        index = lexical.build(docs.repartition(3), "doc_id", "text")
        found = lexical.search(index, asked, "item", "text").collect()
        assert sorted(map(tuple, found)) == want
    assert lexical.search(index, asked.limit(0), "item", "text").count() == 0
    assert lexical.search(lexical.build(docs.limit(0), "doc_id", "text"), asked, "item", "text").count() == 0
    assert lexical.search(lexical.build(documents(spark, [None, " "]), "doc_id", "text"), asked, "item", "text").count() == 0


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(8)
    # Spreads from a millionth to a thousand, far from zero; one dimension depends on two others.
    vectors = rng.normal(size=(500, 6)) @ np.diag([1e3, 30, 1, 1e-1, 1e-3, 0]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 100
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, "x"), (-2, [1.0, None, *[1.0] * 4], "x"), (-3, [math.nan] * 6, "x"), (-4, [math.inf] * 6, None), (-5, [1.0], "x"), (-6, [], "x")]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>, row string").repartition(3)
    model = whitening.learn(table, "v", 8)
    centred = vectors - vectors.mean(axis=0)
    _, spread, directions = np.linalg.svd(centred, full_matrices=False)
    assert (model.n, len(model.explained)) == (500, 5)
    assert np.allclose(model.explained, spread[:5] ** 2 / (spread**2).sum(), rtol=1e-6)
    found = {r["row"]["id"]: r["whitened"] for r in whitening.whiten(table, "v", model).collect()}
    assert found.keys() == set(range(500))
    found, want = np.array([found[i] for i in range(500)]), centred @ directions[:5].T / spread[:5] * np.sqrt(500)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-5)
    assert whitening.identity_error(table, "v", model) < 1e-6
    for none in (table.limit(0), table.where("id = 3"), table.where("id = -1")):
        model = whitening.learn(none, "v")
        assert len(model.explained) == 0 and whitening.identity_error(none, "v", model) == 0
        assert all(r["whitened"] == [] for r in whitening.whiten(none, "v", model).collect())
