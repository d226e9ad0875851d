"""A table that grows by many small deliveries, kept in few files.

A log lists, for each state of the table, the files that it is made of. A new
state exists once its list is written, in one file, so readers see whole states
only. Files are never changed or removed: earlier states stay readable, and what a
stopped delivery left behind is in no list. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import file_name, read_log

STATES = "state long, delivery string, file string, rows long"


class SnapshotStore:
    """The states under ``root``.

    Files are written with ``file_rows`` rows or more, where there are as many.
    Once more than ``most_small`` files hold less than half of that, they are
    merged, so a delivery rewrites a bounded number of rows.
    """

    def __init__(self, spark: SparkSession, root: str, file_rows: int = 200_000, most_small: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_rows = file_rows
        self.most_small = most_small
        # The deliveries so far, and the files of the last state with their rows.
        self.deliveries: list[str] | None = None
        self.files: list[tuple[str, int]] = []

    def states(self) -> DataFrame:
        """Per state, from 1: the delivery that led to it, and its files."""
        return read_log(self.spark, f"{self.root}/states", STATES)

    def _load(self) -> None:
        """Find out where the table stands. The driver holds names of files, as
        it does for any table that Spark reads."""
        states = self.states()
        self.deliveries = [r["delivery"] for r in states.select("state", "delivery").distinct().orderBy("state").collect()]
        last = states.where(F.col("state") == len(self.deliveries))
        self.files = [tuple(r) for r in last.select("file", "rows").collect()]

    def _write(self, rows: DataFrame, n: int) -> list[tuple[str, int]]:
        """Write ``n`` rows into even files; returns the files with their rows."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        rows.repartition(max(1, n // self.file_rows)).write.parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).groupBy("_metadata.file_path").count()
        return [tuple(r) for r in written.select(file_name("file_path"), "count").collect()]

    def add(self, delivery: str, rows: DataFrame) -> None:
        """Add a delivery, whole. One that is in the table already, or has no
        rows, changes nothing."""
        if self.deliveries is None:
            self._load()
        n = 0 if delivery in self.deliveries else rows.count()
        if not n:
            return
        files = [*self.files, *self._write(rows, n)]
        small = [f for f in files if f[1] < self.file_rows / 2]
        if len(small) > self.most_small:
            merged = self.spark.read.schema(rows.schema).parquet(*(name for name, _ in small))
            files = [f for f in files if f not in small] + self._write(merged, sum(size for _, size in small))
        entries = [(len(self.deliveries) + 1, delivery, *f) for f in files]
        self.spark.createDataFrame(entries, STATES).coalesce(1).write.mode("append").parquet(f"{self.root}/states")
        self.deliveries.append(delivery)
        self.files = files

    def read(self, state: int) -> DataFrame:
        """The rows of one state."""
        files = [r["file"] for r in self.states().where(F.col("state") == state).collect()]
        return self.spark.read.parquet(*files)

    def history(self, key: list[str]) -> DataFrame:
        """What a reader of each state finds: its files, rows and distinct keys,
        and the rows that its delivery added. Every file is read once, and the cost
        doesn't grow with the number of states that share it."""
        states = self.states()
        files = [r["file"] for r in states.select("file").distinct().collect()]
        if not files:
            return self.spark.createDataFrame([], "delivery string, added long, total long, keys long, files long")
        # Once a file is merged into another one, it never comes back.
        spans = states.groupBy(F.substring_index("file", "/", -1).alias("name")).agg(F.min("state").alias("first"), F.max("state").alias("last"))
        stored = self.spark.read.parquet(*files).select(*key, F.col("_metadata.file_name").alias("name"))
        rows = stored.join(F.broadcast(spans), "name").groupBy(*key, "first", "last").agg(F.count("*").alias("n"))
        # A key is in a state once, however many of its files hold it: it counts
        # from the first state that no earlier file of the key has reached.
        before = Window.partitionBy(*key).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("new", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
        counts = rows.groupBy("first", "last", "new").agg(F.sum("n").alias("n"), F.count("*").alias("keys"))
        counts = counts.withColumn("state", F.explode(F.sequence("first", "last")))
        found = counts.groupBy("state").agg(F.sum("n").alias("total"), F.sum(F.when(F.col("state") >= F.col("new"), F.col("keys")).otherwise(0)).alias("keys"))
        sizes = states.groupBy("state", "delivery").agg(F.count("*").alias("files"), F.sum("rows").alias("rows"))
        earlier = sizes.select((F.col("state") + 1).alias("state"), F.col("rows").alias("before"))
        found = found.join(sizes, "state").join(earlier, "state", "left")
        return found.select("delivery", (F.col("rows") - F.coalesce("before", F.lit(0))).alias("added"), "total", "keys", "files")
