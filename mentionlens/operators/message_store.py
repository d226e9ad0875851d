"""Messages in time order, for fetching them page by page.

The store is sorted by kind, community, time and id over all its files, and an
index holds the first and last message of each. A page reads only the files that
its messages lie in, however many come later, and paging can go on from the last
message of any page.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import file_of_row

GROUP = ["kind", "community", "period"]
MESSAGE = ["created_utc", "id"]


class MessageStore:
    """The stored messages under ``root``: ``messages`` and their ``index``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def exists(self) -> bool:
        try:
            self.index()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def write(self, messages: DataFrame) -> None:
        """Store distinct messages (kind, community, period, created_utc, id).

        Ranges are cut by all columns, so a community or a second that holds most
        of the messages is spread over files. The index comes last: without it,
        nothing is stored.
        """
        order = ["kind", "community", *MESSAGE]
        rows = messages.where("created_utc is not null").select(*GROUP, *MESSAGE).distinct()
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(f"{self.root}/messages")
        stored = self.spark.read.parquet(f"{self.root}/messages")
        message = F.struct(*MESSAGE)
        index = stored.groupBy(file_of_row().alias("file"), *GROUP).agg(
            F.count("*").alias("n"), F.min(message).alias("first"), F.max(message).alias("last")
        )
        index.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/index")

    def index(self) -> DataFrame:
        """Per file and group: its number of messages, and the first and last."""
        return self.spark.read.parquet(f"{self.root}/index")

    def files_after(self, kind: str, community: str, after: Column, n: int) -> list[str]:
        """The files that hold the next ``n`` messages: n + 1 at most."""
        mine = self.index().where((F.col("kind") == kind) & (F.col("community") == community) & (F.col("last") > after))
        files = mine.groupBy("file").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
        order = Window.orderBy("first")
        # The first file may hold earlier messages too, so it isn't counted.
        ranked = files.withColumn("place", F.row_number().over(order))
        ranked = ranked.withColumn("until", F.sum(F.when(F.col("place") > 1, F.col("n")).otherwise(0)).over(order))
        ranked = ranked.where((F.col("place") == 1) | (F.col("until") - F.col("n") < n))
        return [r["file"] for r in ranked.collect()]

    def page_after(self, kind: str, community: str, created_utc: Column, last_id: str, n: int = 500) -> DataFrame:
        """The next ``n`` messages (created_utc, id) of a community after the
        given time and id, in order, numbered from 1 as ``pos``."""
        after = F.struct(created_utc.alias("created_utc"), F.lit(last_id).alias("id"))
        files = self.files_after(kind, community, after, n)
        rows = self.spark.read.parquet(*files) if files else self.spark.read.parquet(f"{self.root}/messages").limit(0)
        rows = rows.where((F.col("kind") == kind) & (F.col("community") == community) & (F.struct(*MESSAGE) > after))
        page = rows.select(*MESSAGE).orderBy(*MESSAGE).limit(n)
        return page.select(F.row_number().over(Window.orderBy(*MESSAGE)).cast("int").alias("pos"), *MESSAGE)

    def pages(self, size: int = 500) -> DataFrame:
        """Every page of ``size`` messages within each kind, community and
        period: its number of messages, and its first and last one.

        Messages are numbered within their file, and files by the index, so no
        task sees more than a file's messages.
        """
        earlier = Window.partitionBy(*GROUP).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
        starts = self.index().select("file", *GROUP, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
        rows = self.spark.read.parquet(f"{self.root}/messages").select("*", file_of_row().alias("file"))
        rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("file", *GROUP).orderBy(*MESSAGE)))
        same = [rows[c].eqNullSafe(starts[c]) for c in ("file", *GROUP)]
        rows = rows.join(starts, same[0] & same[1] & same[2] & same[3]).select(
            *(rows[c] for c in (*GROUP, *MESSAGE)), F.ceil((F.col("start") + F.col("place")) / size).cast("int").alias("page")
        )
        message = F.struct(*MESSAGE)
        found = rows.groupBy(*GROUP, "page").agg(F.count("*").alias("messages"), F.min(message).alias("a"), F.max(message).alias("b"))
        return found.select(
            *GROUP,
            "page",
            "messages",
            F.col("a.created_utc").alias("first_created"),
            F.col("a.id").alias("first_id"),
            F.col("b.created_utc").alias("last_created"),
            F.col("b.id").alias("last_id"),
        )
