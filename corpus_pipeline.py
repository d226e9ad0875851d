"""Turns raw documents into token ids for training a language model.

Each stage takes (spark, documents, folder of tables) and works on all that the
stage before it kept. Its result is written as Parquet and read again, so a
lost executor never repeats earlier stages. Documents may have further columns of
any name, and empty tables give an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm import byte_pairs, decontamination, line_templates, simhash, toxicity
from mentionlens.llm.queries import toxicity_model
from mentionlens.session import shared_dir

TOXIC = 0.7
SHINGLE_WORDS = 3
MAX_BITS = 3
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``row``, with its new ``text`` and the length of that."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels doesn't find toxic.
    Null and empty texts are scored as having no words; repeated rows alike."""
    scored = toxicity.score(docs, "text", toxicity_model(spark, sf_dir))
    return scored.where(F.col("score") < TOXIC).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template an earlier document has (by
    id; rows that repeat an id are one document). Null texts stay null."""
    return _with_text(line_templates.drop_recurring_lines(docs, "doc_id", "text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id.
    Texts without words, null ones too, are one group."""
    return simhash.one_per_group(docs, "doc_id", "text", SHINGLE_WORDS, MAX_BITS)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the words that passages of the benchmark cover.
    Null texts stay null, and a text can end up empty."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    clean = decontamination.without_phrases(docs, "text", benchmark, "item_id", "text")
    return _with_text(clean.select(F.struct("*").alias("row"), "text"), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its very text.
    Null and empty texts have none."""
    encoded = byte_pairs.encode(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    same = F.col("decoded") == F.coalesce(F.col("row.text"), F.lit("")).cast("binary")
    return encoded.select("row.doc_id", "row.lang", "row.source", "ids", F.size("ids").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; intermediate tables go to a
    new folder in the shared checkpoint folder."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
