"""Small tables of odd documents, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, row string, id string"


def prose(seed: int, words: int) -> str:
    """Invented words in lines of nine."""
    rng = random.Random(seed)
    made = ["".join(rng.choices(["ka", "to", "ri", "mu", "sel", "von", "é", "ña"], k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 9]) for i in range(0, words, 9))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, signs, repeats, near copies and a very long text."""
    base = prose(1, 400)
    return [
        None, "", " \n\t ", "...", "One", "one two", base, base, base.replace("ka", "KA", 1), base + " tail",
        prose(2, 30_000), "x" * 20_000, "<|endoftext|> it's 42 　 \U0001f600\x1c a  b", "12 34 56", None, prose(3, 50),
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """One row per text; other columns have clashing names and nulls."""
    rows = [(i, t, None if i % 3 else "en", None, "r", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
