"""The whole analysis as one job: raw tables in, every output written.

The text is matched once. The daily mention aggregate (days x entities, a
few thousand rows however large the text) is written to the output folder
and read back, which cuts the lineage: every later output, and any
recomputation after a lost executor, starts from that small table instead
of rescanning the messages. The cleaned metrics and the panel are kept in
the same way: the reports are cleaned, and joined with the mentions, once for
all outputs. The number of Spark jobs is fixed; it does not grow with the
number of entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import correlation
from ..operators.mentions import wide_table
from ..session import ensure_utc
from ..sources import csv as csvio
from ..sources.schemas import TABLE_SCHEMAS
from .analysis import Analysis


def run_analysis(a: Analysis, out: str) -> DataFrame:
    """Write mention tables, panels, normalized panels, correlations and
    totals under ``out``, replacing an earlier run; return the correlations.
    """
    for name in ("daily", "scoped", "panel", "normalized", "correlations"):
        a.__dict__.pop(name, None)
    # Later outputs derive from what is written here, not from the raw tables.
    a.grid = _stored(a.grid, f"{out}/daily_mentions")
    a.metrics = _stored(a.metrics, f"{out}/daily_metrics")
    a.panel = _stored(a.panel, f"{out}/daily_panel")

    for scope in ("posts", "comments", "posts_comments"):
        csvio.write_single_csv(wide_table(a.scoped, a.dictionary, scope), f"{out}/mentions/{scope}", ["day"], mode="overwrite")
    csvio.write_partitioned_csv(a.panel, f"{out}/panels", "entity", ["date"])
    csvio.write_partitioned_csv(a.normalized, f"{out}/panels_normalized", "entity", ["date"])
    csvio.write_single_csv(
        a.correlations, f"{out}/correlations", ["idx"], nan_for_null=correlation.CORRELATION_COLUMNS, mode="overwrite"
    )
    csvio.write_single_csv(a.summary_totals(), f"{out}/totals", ["measure"], mode="overwrite")
    return a.correlations


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table in place of an earlier run's, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def csv_messages(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Raw messages from CSV files below ``path`` that hold all columns of
    ``table``, lists as text and created_utc as UTC timestamp text."""
    text = [T.StructField(f.name, T.StringType()) if isinstance(f.dataType, T.ArrayType) else f for f in TABLE_SCHEMAS[table]]
    fields = [T.StructField(f.name, T.TimestampType()) if f.name == "created_utc" else f for f in text]
    rows = csvio.read_csv(spark, path, T.StructType(fields), multiline=True, recursiveFileLookup="true")
    return rows.withColumn("created_utc", F.unix_timestamp("created_utc"))


def csv_reports(spark: SparkSession, path: str) -> DataFrame:
    """Metric reports from a CSV file, with column types inferred from it."""
    return spark.read.options(**csvio.READ_OPTIONS, inferSchema="true").csv(path)


def run_csv_analysis(spark: SparkSession, posts: str, comments: str, reports: str, terms: DataFrame, out: str) -> DataFrame:
    """The whole analysis from CSV files, as an ingest leaves them."""
    ensure_utc(spark)
    messages = {"posts": csv_messages(spark, posts, "posts"), "comments": csv_messages(spark, comments, "comments")}
    return run_analysis(Analysis(spark, **messages, reports=csv_reports(spark, reports), terms=terms), out)
