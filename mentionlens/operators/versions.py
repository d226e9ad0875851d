"""A table of the current version of every message, merged batch by batch.

Re-fetched messages repeat an id with a later retrieved_on. The table keeps,
per (kind, id), the row with the greatest retrieved_on and the number of
input rows seen for that key. Merges are idempotent by batch id: a batch id
already in the log is skipped, so a replayed batch changes nothing. Batches that
wait together are merged together.

Storage is plain Parquet in buckets by a hash of the key. A merge reads and
writes only the buckets that its batch touches, into a folder of its own, and
then records that they are found there; other buckets' files stay as they are.
Readers take the recorded folders only, so they always see whole merges.
Superseded files are left for the storage's retention rules to remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import epoch_to_timestamp
from ..sources.tables import read_log

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_utc", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("retrieved_on", T.TimestampType()),
        T.StructField("versions", T.LongType()),
    ]
)
LOG_SCHEMA = "seq long, batch_id string, bucket int, version string"
BUCKETS = 64


def message_versions(df: DataFrame, kind: str, text_col: str) -> DataFrame:
    """Raw rows in the table's layout, each counting as one version."""
    return df.select(
        F.lit(kind).alias("kind"),
        "id",
        "author",
        epoch_to_timestamp("created_utc").alias("created_utc"),
        F.col(text_col).alias("text"),
        "score",
        epoch_to_timestamp("retrieved_on").alias("retrieved_on"),
        F.lit(1).cast("bigint").alias("versions"),
    )


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per (kind, id): the values of the row with the greatest retrieved_on
    and the summed version count. Map-side partial aggregation folds repeats
    before the shuffle."""
    value = F.struct("author", "created_utc", "text", "score", "retrieved_on")
    return rows.groupBy("kind", "id").agg(
        F.max_by(value, "retrieved_on").alias("_v"), F.sum("versions").alias("versions")
    ).select("kind", "id", "_v.author", "_v.created_utc", "_v.text", "_v.score", "_v.retrieved_on", "versions")


class LatestVersionTable:
    """The stored table under ``root``: ``log`` and ``v-*`` folders of buckets."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        return read_log(self.spark, f"{self.root}/log", LOG_SCHEMA)

    def files(self) -> dict[int, str]:
        """The folder that holds each bucket: at most ``BUCKETS`` entries."""
        latest = self._log().where("bucket is not null").groupBy("bucket").agg(F.max_by("version", "seq").alias("version"))
        return {r["bucket"]: f"{self.root}/{r['version']}/bucket={r['bucket']}" for r in latest.collect()}

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        return self.spark.read.schema(LATEST_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        return self._read(list(self.files().values()))

    def merged(self) -> set[str]:
        """The ids of all batches merged so far."""
        return {r["batch_id"] for r in self._log().select("batch_id").distinct().collect()}

    def merge(self, batch: DataFrame, batch_id: str, *others: str) -> bool:
        """Merge :func:`message_versions` rows of one batch, or of several taken
        together, which reads and writes each stored bucket once for all of them.
        False if they were merged before."""
        ids = {batch_id, *others}
        known = F.when(F.col("batch_id").isin(ids), F.col("batch_id"))
        seen, last = self._log().agg(F.collect_set(known), F.max("seq")).first()
        if seen:
            if set(seen) != ids:
                raise ValueError(f"some of these batches were merged before: {', '.join(sorted(seen))}")
            return False
        bucket = F.pmod(F.xxhash64("kind", "id"), F.lit(BUCKETS)).cast("int").alias("bucket")
        rows, files = batch, self.files()
        if files:  # else there is nothing to bring along, and no need to look for it
            touched = [r["bucket"] for r in batch.select(bucket).distinct().collect()]
            rows = self._read([files[b] for b in touched if b in files]).unionByName(batch)
        seq = (last or 0) + 1
        version = f"v-{seq:08d}-{uuid.uuid4().hex[:8]}"
        merged = latest_per_key(rows).select("*", bucket).hint("rebalance", "bucket")
        merged.write.partitionBy("bucket").parquet(f"{self.root}/{version}")
        buckets = self._buckets(version) or [None]
        entries = [(seq, i, b, version) for i in sorted(ids) for b in buckets]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True

    def _buckets(self, version: str) -> list[int]:
        """The buckets that a merge has written, from the names of their folders."""
        written = self.spark.read.schema(LATEST_SCHEMA).parquet(f"{self.root}/{version}").inputFiles()
        return sorted({int(file.split("/")[-2].removeprefix("bucket=")) for file in written})
