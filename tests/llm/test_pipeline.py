"""The corpus pipeline over given tables."""

import os

import corpus_pipeline
from llm.documents import documents, odd_texts


def test_stages_keep_columns_and_the_last_gives_exact_tokens(spark, data_dir, tmp_path):
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        documents = docs = spark.read.parquet(f"{root}/documents.parquet")
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, root).write.parquet(f"{tmp_path}/{scale}-{number}")
            kept = spark.read.parquet(f"{tmp_path}/{scale}-{number}")
            assert 0 < kept.count() <= docs.count()
            assert number == len(corpus_pipeline.STAGES) - 1 or kept.columns == documents.columns
            docs = kept
        assert docs.where("not exact").count() == 0


def test_odd_and_empty_tables_pass_through_all_stages(spark, data_dir, tmp_path):
    """Null, empty, blank and repeated texts, in a table with further columns."""
    source = os.path.join(data_dir, "sf0.001")
    for name, rows in (("odd", odd_texts()), ("none", [])):
        root = f"{tmp_path}/{name}"
        documents(spark, rows).write.parquet(f"{root}/documents.parquet")
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{source}/{table}.parquet").limit(20 if rows else 0).write.parquet(f"{root}/{table}.parquet")
        kept = {r["doc_id"]: r for r in corpus_pipeline.run(spark, root).collect()}
        assert all(r["exact"] for r in kept.values())
        assert (0 in kept and 10 in kept) == bool(rows)
