"""Operators on texts against plain Python versions, with odd rows."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from llm.documents import documents, odd_texts, prose
from mentionlens.llm import byte_pairs, decontamination, line_templates, simhash, token_counts

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def words(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_pairs.read_ranks(spark, path)
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, odd_texts())
    encoded = byte_pairs.encode(docs, "text", path)
    for r in encoded.collect():
        text = r["row"]["text"] or ""
        assert r["ids"] == plain.encode_ordinary(text)
        assert bytes(r["id_bytes"]) == np.array(r["ids"], "<u4").tobytes()
        assert bytes(r["decoded"]).decode() == text
    back = byte_pairs.decode(encoded.select("row.doc_id", "ids"), "ids", path)
    assert {r["row"]["doc_id"]: r["text"] for r in back.collect()} == {i: t or "" for i, t in enumerate(odd_texts())}
    assert byte_pairs.encode(docs.limit(0), "text", path).count() == 0


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(documents(spark, odd_texts()), "text", path).collect():
        text = r["row"]["text"] or ""
        assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert r["n_bytes"] == len(text.encode())


def slow_fingerprint(text):
    w = words(text, r"[^\x20\x09-\x0D]+")
    shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    ones = Counter(j for s in shingles for h in [xxhash.xxh64_intdigest(s.encode(), 42)] for j in range(64) if h >> j & 1)
    return sum(1 << j for j in range(64) if 2 * ones[j] > len(shingles))


def test_near_duplicates_equal_all_pairs(spark):
    texts = odd_texts()
    texts[10] = prose(2, 1000)
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    docs = documents(spark, texts)
    found = {r["id"]: r for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == dict(enumerate(prints))
    assert {i: r["component"] for i, r in found.items()} == dict(enumerate(group))
    kept = simhash.one_per_group(docs.union(docs.where("doc_id = 6")), "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert simhash.near_duplicates(docs.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("radius", [1, 3])
def test_bit_sliced_links_connect_what_close_pairs_connect(radius):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 12, np.uint64)[rng.integers(0, 12, 700)]
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, len(prints), np.uint64)) * (rng.random(len(prints)) < 0.5)
    groups = np.sort(rng.integers(0, 5, len(prints)))
    a, b = simhash.spanning_links(groups, lambda order: simhash.comparer(prints[order].view(np.int64), radius))
    assert (groups[a] == groups[b]).all()

    def labels(links):
        label = np.arange(len(prints))
        while True:
            new = label.copy()
            for x, y in links:
                new[x] = new[y] = min(new[x], new[y])
            if (new == label).all():
                return label
            label = new

    close = np.argwhere((np.bitwise_count(prints[:, None] ^ prints) <= radius) & (groups[:, None] == groups))
    assert (labels(close) == labels(np.stack([a, b], axis=1))).all()


def test_phrases_equal_a_window_scan(spark):
    item = prose(20, 35)
    items = [(1, item), (2, "Short one"), (3, None), (4, "..."), (10, " ".join(item.split()[5:20])), (None, prose(21, 12))]
    items = spark.createDataFrame(items, "item_id long, text string")
    texts = odd_texts() + [f"{prose(22, 40)}. {item.upper()}! {prose(23, 9)}", "a short ONE, short-one", prose(21, 12)]
    phrases = defaultdict(set)
    for r in items.collect():
        w = words(r["text"], r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        for k in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[k : k + 10])] |= {str(r["item_id"])} if r["item_id"] is not None else set()
    docs = documents(spark, texts)
    for r in decontamination.mark_phrases(docs, "text", items, "item_id", "text").collect():
        w = words(r["row"]["text"], r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        hit, names = set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in phrases:
                    hit |= set(range(k, k + n))
                    names |= phrases[tuple(w[k : k + n])]
        assert r["n_words"] == len(w) and r["items"] == sorted(names)
        assert {i for s in r["spans"] for i in range(s["first"], s["last"])} == hit
    clean = decontamination.without_phrases(docs, "text", items, "item_id", "text")
    assert clean.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert [kept[i] for i in range(len(odd_texts()))] == odd_texts()
    assert kept[len(texts) - 2] == "a "
    assert decontamination.mark_phrases(docs, "text", items.limit(0), "item_id", "text").where("size(spans) > 0").count() == 0


def test_phrases_in_several_blocks_give_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, prose(30 + i, 15)) for i in range(6)], "item_id long, text string")
    docs = documents(spark, [" ".join(prose(30 + i, 15) for i in range(6)), prose(33, 15), None])
    one = decontamination.mark_phrases(docs, "text", items, "item_id", "text").drop("row").collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    assert decontamination.mark_phrases(docs, "text", items, "item_id", "text").drop("row").collect() == one


def test_recurring_templates_stay_in_the_first_document_only(spark):
    notice = "this page was last changed on {} by the night editor of our site"
    texts = [
        f"alpha beta gamma delta\n{notice.format('2020-01-02')}\nTail of one",
        f"{notice.format('2021-11-30')}\nepsilon zeta eta theta",
        f"{notice.format('2019-05-06')}\nhi all",
        None, "", "hi all", "same same same\nsame same same\nsame same same",
    ]
    docs = documents(spark, texts)
    found = {r["row"]["doc_id"]: r for r in line_templates.drop_recurring_lines(docs, "doc_id", "text").collect()}
    want = [texts[0], "epsilon zeta eta theta", "hi all", *texts[3:]]
    assert [found[i]["text"] for i in range(len(texts))] == want
    assert [found[i]["n_dropped"] for i in range(len(texts))] == [0, 1, 1, 0, 0, 0, 0]
    passage = "The old mill by the river was sold in spring. Nobody in the village knew who had bought it then."
    texts = [
        f"We begin with a few words of our own. {passage} And so on",
        f"Some other text that only this document has got here. {passage}\nNext line",
        f"{passage} It stands empty. Now and then a light is seen there.\n{passage}\nEnd",
    ]
    found = line_templates.drop_recurring_lines(documents(spark, texts), "doc_id", "text").collect()
    assert {r["row"]["doc_id"]: r["text"] for r in found} == {
        0: texts[0],
        1: "Some other text that only this document has got here. \nNext line",
        2: "It stands empty. Now and then a light is seen there.\nEnd",
    }
    # Rows that repeat an id with another text.
    again = documents(spark, texts).union(documents(spark, ["Its own", "words"]))
    found = line_templates.drop_recurring_lines(again, "doc_id", "text").collect()
    assert sorted((r["row"]["doc_id"], r["n_dropped"]) for r in found) == [(0, 0), (0, 0), (1, 0), (1, 2), (2, 4)]
    odd = line_templates.drop_recurring_lines(documents(spark, odd_texts()), "doc_id", "text")
    odd = {r["row"]["doc_id"]: r["text"] for r in odd.collect()}
    assert odd[7] == "" and [odd[i] for i in (0, 1, 2, 6, 10, 11)] == [odd_texts()[i] for i in (0, 1, 2, 6, 10, 11)]
    assert line_templates.drop_recurring_lines(docs.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("The capital of France is Paris", "The capital of France is Rome"),
        ("She said that he left", "She said that he died"),
        ("Take two pills every morning with food for seven days", "Take two pills every morning with alcohol for ninety days"),
        ("12 of 30", "14 of 31"),
    ],
)
def test_lines_that_differ_in_what_they_say_stay(spark, first, second):
    texts = [first, second, f"{first}\n{second}"]
    found = line_templates.drop_recurring_lines(documents(spark, texts), "doc_id", "text").collect()
    assert {r["row"]["doc_id"]: r["text"] for r in found} == {0: first, 1: second, 2: ""}


def plain_lines_left(texts, many):
    """What is left of documents whose lines are single sentences, line by line."""
    keys, leaves = {}, defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            w = words(line, r"[^\x20\x09-\x0D]+")
            ordinary = [x for x in w if not re.search("[0-9]", x)]
            if len(ordinary) >= 0.8 * len(w):
                w = [x if x in ordinary else None for x in w]
            keys[line] = tuple(w)
            if len(ordinary) > 8:
                leaves[len(w), *w[:4]].add(tuple(w))
    template = {}
    for lines in leaves.values():
        seen = [Counter(column) for column in zip(*lines)]
        for w in lines:
            free = [len(c) >= many and c[x] < many for x, c in zip(w, seen)]
            fixed = sum(x is not None and not f for x, f in zip(w, free))
            if any(free) and fixed >= max(8, 0.8 * len(w)):
                template[w] = (len(w), *w[:4], *(None if f else x for x, f in zip(w, free)))
    common = Counter(template.values())
    first, left = {}, []
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            key = template.get(keys[line])
            key = key if common[key] >= many else keys[line]
            if first.setdefault(key, i) == i:
                kept.append(line)
        left.append(kept)
    return left


def test_templates_equal_a_plain_version(spark):
    """Notices in which a date, a name or both vary, some words with a common
    other form, and lines that begin alike but say different things."""
    rng = np.random.default_rng(9)
    texts = []
    for i in range(120):
        name, day = prose(100 + i % 40, 1), f"{i}-05"
        lines = [
            f"this page was written by {name} for the night readers of {rng.choice(['our', 'their'])} little site",
            f"on {day} the ferry to the island leaves from pier {name} at the usual hour of noon",
            f"we now turn to {' '.join(prose(1000 + i, 9).split())}",
            f"all rights to these pictures belong to their makers and {'nobody' if i % 50 else name} else",
        ]
        texts.append("\n".join(lines[j] for j in rng.permutation(4)[: rng.integers(1, 5)]))
    found = line_templates.drop_recurring_lines(documents(spark, texts), "doc_id", "text").collect()
    found = [r["text"].split("\n") for r in sorted(found, key=lambda r: r["row"]["doc_id"])]
    want = plain_lines_left(texts, line_templates.MANY_LINES)
    assert [[x for x in lines if x] for lines in found] == want
    assert sum(map(len, want)) < sum(t.count("\n") + 1 for t in texts) * 0.6


def test_passages_inside_text_without_full_stops_are_found(spark):
    passage, *others = (" ".join(prose(seed, n).split()) for seed, n in ((40, 70), (41, 45), (42, 38), (43, 51), (44, 60)))
    texts = [f"{others[0]} {passage} {others[1]}", f"{others[2]} {passage} {others[3]}", f"{others[3]} end"]
    found = {r["row"]["doc_id"]: r for r in line_templates.drop_recurring_lines(documents(spark, texts), "doc_id", "text").collect()}
    assert found[0]["text"] == texts[0]
    left = found[1]["text"]
    assert left.startswith(others[2]) and left.endswith(others[3])
    assert len(left.split()) - len(f"{others[2]} {others[3]}".split()) < 35
    assert found[2]["n_dropped"] > 0 and found[2]["text"].endswith("end")


def test_short_lines_go_once_many_documents_have_them(spark):
    # Made up: a paragraph written without blanks, and another that differs from it.
    paragraph = "河边的旧磨坊在2020年春天卖掉了村里没有人知道是谁买的"
    other = paragraph.replace("河", "湖")
    texts = [f"Read more\n{prose(50 + i, 5)}\n}}" for i in range(line_templates.SHORT_DOCUMENTS)]
    texts += [f"Go on\n{paragraph}\n3", f"Go on\n{paragraph}\n4", f"Go on\n{other}"]
    found = line_templates.drop_recurring_lines(documents(spark, texts), "doc_id", "text").collect()
    want = [texts[0], *(t.removeprefix("Read more\n") for t in texts[1:-3]), texts[-3], "Go on\n4", texts[-1]]
    assert [r["text"] for r in sorted(found, key=lambda r: r["row"]["doc_id"])] == want
