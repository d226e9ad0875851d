"""The operators applied to whole tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import byte_pairs, decontamination, exact_copies, kneser_ney, languages, lexical, line_templates, nearest, simhash, token_counts, toxicity, whitening


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """A row's fold, from 0, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % folds


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = _table(spark, root, "embeddings")
    found = nearest.nearest(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that passages of the benchmark cover, and the items they come from."""
    marked = decontamination.mark_phrases(
        _table(spark, root, "documents").select("doc_id", "text"), "text", _table(spark, root, "benchmark"), "item_id", "text"
    )
    hit = decontamination.n_marked(F.col("spans"))
    return marked.select(
        "row.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), "doc_id", "text")
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, "text", _tokenizer("byte_bpe_50k.json"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the bytes they decode to."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode(documents, "text", _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = _table(spark, root, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    trees = languages.learn(documents.where("not held_out"), "text", "lang")
    found = languages.identify(documents.select("doc_id", "held_out", "text"), "text", trees)
    return found.select("row.doc_id", "row.held_out", F.col("language").alias("lang_pred"), "score")


def toxicity_model(spark: SparkSession, root: str, held_out: Column | None = None) -> toxicity.Classifier:
    """A classifier learned from the labels of documents that are not held out."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where("toxic = 1").select("doc_id")
    if held_out is not None:
        documents, labels = documents.where(~held_out), labels.where(~held_out)
    return toxicity.learn(documents, "doc_id", "text", labels)


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of each document, learned from two thirds of the labels."""
    held_out = _fold("doc_id", 3) == 1
    model = toxicity_model(spark, root, held_out)
    documents = _table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text")
    scored = toxicity.score(documents, "text", model)
    return scored.select(
        "row.doc_id", "row.held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model learned from four fifths of the documents finds each of them."""
    documents = _table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", _fold("doc_id", 5) == 1)
    model = kneser_ney.train(documents.where("not held_out"), "text")
    scored = kneser_ney.score(documents, "text", model)
    return scored.select(
        "row.doc_id",
        "row.held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that recur from earlier documents."""
    found = line_templates.drop_recurring_lines(_table(spark, root, "documents").select("doc_id", "text"), "doc_id", "text")
    return found.select("row.doc_id", "n_dropped", (F.col("n_dropped") > 0).alias("changed"), "text")


def exact_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the one that stays of all with the same text, and a digest of that text."""
    documents = _table(spark, root, "documents")
    digest = F.sha2(exact_copies.normalised(F.col("text")), 256)
    marked = exact_copies.mark_copies(documents.select("doc_id", "text", digest.alias("text_sha256")), "doc_id", "text")
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "row.text_sha256")


def whitened_vectors(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """Each vector along the principal components of all, in whole steps of 1/1024."""
    vectors = _table(spark, root, "embeddings").where(whitening.finite(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = vectors.select("vec_id", steps.alias("steps"))
    model = whitening.learn(vectors, "steps", components)
    error = whitening.identity_error(vectors, "steps", model)
    # An exact number, or null where it exceeds 64 bits.
    sums = F.array(*map(F.lit, model.sums)).cast("array<bigint>")
    gaps = F.zip_with("row.steps", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    squares = F.transform(gaps, lambda g: F.try_multiply(g, g))
    whitened = whitening.whiten(vectors, "steps", model).select(
        "row.vec_id",
        F.lit(model.n).cast("long").alias("n"),
        F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
    )
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whitened.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that each benchmark item's words find first."""
    index = lexical.build(_table(spark, root, "documents"), "doc_id", "text")
    found = lexical.search(index, _table(spark, root, "benchmark"), "item_id", "text")
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
