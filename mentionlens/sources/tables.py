"""Parquet readers for the four raw inputs, each with its declared schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A file-stream source path for one table file.

    Stream sources watch a folder or a glob; a glob that matches the table's
    file (and any later files named like it) streams it as it stands.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def file_stream(spark: SparkSession, schema: StructType, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a path as a stream; by default a batch takes all new files."""
    stream = spark.readStream.schema(schema)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema.

    Parquet keeps column pruning and predicate pushdown: later selects and
    filters reach the scan as ReadSchema and PushedFilters.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def as_pattern(path: str | Column) -> Column:
    """A file's path as readers take it. They take patterns, in which brackets,
    braces and the like stand for other characters."""
    return F.regexp_replace(path, r"[\[\]{}*?\\]", r"\\$0")


def file_name(path: str | Column) -> Column:
    """A file's path from the metadata of its rows, as readers take it. Spark gives
    it with blanks and other characters encoded as in a URL."""
    # A plus would be decoded as a blank.
    return as_pattern(F.url_decode(F.replace(F.col(path) if isinstance(path, str) else path, F.lit("+"), F.lit("%2B"))))


def file_of_row() -> Column:
    """The file that a row was read from, as readers take it."""
    return file_name("_metadata.file_path")


def read_files(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """Given files of one raw table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def read_comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def read_case_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_reports")


def read_entity_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "entity_terms")


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log table that jobs append to; empty before the first entry."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def rows_digest(columns: list[str]) -> Column:
    """An aggregate that tells whether rows have changed, in whatever order they
    come: the sum of a hash of each row."""
    # Hashing skips nulls, so which columns are null is hashed too.
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    return F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
