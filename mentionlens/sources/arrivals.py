"""Which input files a job has read already.

Jobs that keep their results go on from them while their input only grows. As
soon as a file they have read is gone or has been rewritten, those results no
longer follow from the input, and the job starts a store of its own anew.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import as_pattern, read_log

LOG_SCHEMA = "key string, store string, batch string, source string, path string, length long, modified timestamp, at timestamp"
FILE = ["source", "path", "length", "modified"]


@dataclass
class Batch:
    """Files of one source that arrived together."""

    name: str
    source: str
    paths: list[str]


def list_files(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """The files under each path, by the name of their source. None is opened."""
    found = None
    for name, path in sources.items():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        files = files.select(F.lit(name).alias("source"), "path", "length", F.col("modificationTime").alias("modified"))
        found = found.unionByName(files) if found else files
    return found


def current_store(spark: SparkSession, root: str, sources: dict[str, str], key: str = "") -> str:
    """The folder under ``root`` for results of this input, after recording the
    files that are new. It is another one once a recorded file has changed, and
    for another ``key``, which stands for whatever else the results depend on."""
    log = read_log(spark, f"{root}/files", LOG_SCHEMA).where(F.col("key") == key)
    store = log.agg(F.max_by("store", "at")).first()[0]
    held, now = log.where(F.col("store") == store), list_files(spark, sources)
    if store is None or held.join(now, FILE, "left_anti").limit(1).count():
        store, held = f"s-{uuid.uuid4().hex}", held.limit(0)
    batch = F.concat(F.lit(f"{uuid.uuid4().hex}-"), F.col("source"))
    new = now.join(held, FILE, "left_anti").select(
        F.lit(key).alias("key"), F.lit(store).alias("store"), batch.alias("batch"), *FILE, F.current_timestamp().alias("at")
    )
    if new.limit(1).count():
        new.coalesce(1).write.mode("append").parquet(f"{root}/files")
    return f"{root}/{store}"


def batches(spark: SparkSession, store: str) -> list[Batch]:
    """The files that a store is made of, by arrival. The driver holds their
    names, as it does for any table that Spark reads."""
    root, name = store.rsplit("/", 1)
    files = read_log(spark, f"{root}/files", LOG_SCHEMA).where(F.col("store") == name)
    found = files.groupBy("batch", "source").agg(F.collect_list(as_pattern("path")).alias("paths"), F.min("at").alias("at"))
    return [Batch(r["batch"], r["source"], r["paths"]) for r in found.orderBy("at", "batch").collect()]
