"""The queries over whole tables against plain versions of their columns."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from mentionlens.llm import byte_pairs, queries

# As the vocabulary's folder states it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_tokens_and_their_digests(spark, tables):
    root, texts = tables
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_pairs.read_ranks(spark, f"{folder}/byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: plain.encode_ordinary(t or "") for i, t in texts.items()}
    want = {(i, len(x), sha(np.array(x, "<u4").tobytes()), sha((texts[i] or "").encode())) for i, x in ids.items()}
    assert {tuple(r) for r in queries.document_tokens(spark, root).collect()} == want
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    sizes = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    want = {(i, len((texts[i] or "").encode()), n, n > 1024) for i, n in sizes.items()}
    assert {tuple(r) for r in queries.document_token_counts(spark, root).collect()} == want


def test_exact_copies(spark, tables):
    root, texts = tables
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {(i, min(ids), len(ids), i == min(ids), sha(text.encode())) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in queries.exact_copies_of_documents(spark, root).collect()} == want


def test_models_hold_out_their_folds_and_score_every_document(spark, tables):
    root, texts = tables
    for query, folds, fold in ((queries.document_languages, 4, 2), (queries.document_toxicity, 3, 1), (queries.document_likelihood, 5, 1)):
        found = {r["doc_id"]: r for r in query(spark, root).collect()}
        assert found.keys() == texts.keys()
        assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % folds == fold) for i, r in found.items())
        if query is queries.document_toxicity:
            assert all(r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for r in found.values())


def test_groups_and_overlap_are_consistent(spark, tables):
    root, texts = tables
    found = {r["doc_id"]: r for r in queries.near_duplicate_groups(spark, root).collect()}
    assert found.keys() == texts.keys()
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in found.values())
    assert all(r["component_id"] <= i and found[r["component_id"]]["component_id"] == r["component_id"] for i, r in found.items())
    overlap = queries.benchmark_overlap(spark, root).collect()
    assert {r["doc_id"] for r in overlap} == texts.keys()
    assert all(r["contaminated"] == (r["n_hit"] > 0) == (r["n_items"] > 0) == (r["items_sha256"] != sha(b"")) for r in overlap)
