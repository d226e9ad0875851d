"""CSV and text sources and sinks.

One CSV dialect is used on both sides: a header line, quotes doubled
inside quoted fields, NULL written as a marker distinct from the empty
string, one more backslash before text that would read as the marker,
leading and trailing blanks kept, and UTC timestamps as
'yyyy-MM-dd HH:mm:ss'. Spark's own defaults would turn '""' into NULL,
trim outer blanks, and use a backslash escape that splits fields holding
doubled quotes.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import as_pattern

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
HEADERS_AT_ONCE = 16

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "mode": "FAILFAST",
}


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    multiline: bool = False,
    null_value: str = NULL_MARKER,
    folders: list[str] | None = None,
    **options: str,
) -> DataFrame:
    """Read headered CSV with a declared schema (no inference).

    ``multiline`` lets quoted fields span lines; such files cannot be split,
    so each file is read by one task. ``null_value`` is the NULL marker;
    pass '' for files that write NULL as an empty unquoted field. Columns that
    come from the names of ``folders`` are read as they are.
    """
    opts = dict(READ_OPTIONS, nullValue=null_value, multiLine=str(multiline).lower(), **options)
    rows = spark.read.options(**opts).schema(schema).csv(paths)
    return _change_markers(rows, r"\\\\+N", lambda c: F.substring(c, 2, 1 << 30), folders or []) if null_value == NULL_MARKER else rows


def _change_markers(df: DataFrame, pattern: str, change: Callable[[Column], Column], folders: list[str]) -> DataFrame:
    """Change text that is a NULL marker with any number of backslashes before it.
    Other text is told apart by its first character. Columns are addressed by
    position, so their names may hold anything."""

    def of(i: int, field: T.StructField) -> Column:
        text = F.col(f"_{i}")
        if field.dataType != T.StringType() or field.name in folders:
            return text
        return F.when(text.startswith("\\") & text.rlike(f"^{pattern}\\z"), change(text)).otherwise(text)

    numbered = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return numbered.select(*[of(i, f) for i, f in enumerate(df.schema.fields)]).toDF(*df.columns)


def keep_markers(df: DataFrame, folders: list[str] | None = None) -> DataFrame:
    """Text that equals the NULL marker, in the form in which it reads back as
    text. Columns that become ``folders`` stay as they are."""
    return _change_markers(df, r"\\+N", lambda c: F.concat(F.lit("\\"), c), folders or [])


def headers(spark: SparkSession, paths: str | list[str]) -> dict[str, list[str]]:
    """The files under each header line, without those whose first line is empty.
    Of each file only the start is read, by a small job of its own; many of them
    run side by side."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).where("length > 0")
    files = [r["path"] for r in found.select(as_pattern("path").alias("path")).distinct().collect()]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        lines = pool.map(lambda file: spark.read.text(file).head()["value"], files)
        groups = defaultdict(list)
        for file, line in zip(files, lines, strict=True):
            groups[line].append(file)
    groups.pop("", None)
    return groups


def read_csv_by_header(
    spark: SparkSession, paths: str | list[str], schema: T.StructType, multiline: bool = True
) -> DataFrame:
    """Read many CSV files whose headers differ, matching columns by name.

    Spark applies one schema by position to every file of a read, which
    shifts values when headers differ. So files are grouped by their header
    line, and each group is read with the schema that this line names.
    Columns a file lacks are NULL; columns outside ``schema`` are dropped;
    files without a header or without rows add none. Headers may have any
    number of columns, but no line breaks.
    """
    types = {f.name: f.dataType for f in schema.fields}
    frames = [spark.createDataFrame([], schema)]
    for header, files in headers(spark, paths).items():
        names = next(csv.reader([header]))
        found = T.StructType([T.StructField(f"_{i}", types.get(n, T.StringType())) for i, n in enumerate(names)])
        rows = read_csv(spark, files, found, multiline=multiline, enforceSchema="true")
        frames.append(rows.select(*[F.col(f"_{i}").alias(n) for i, n in enumerate(names) if n in types]))
    return union_by_name(frames, schema)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV in the shared dialect. ``mode`` is a Spark save mode:
    'append' adds files and leaves earlier ones untouched, 'overwrite'
    replaces the target, 'errorifexists' refuses an existing target."""
    keep_markers(df).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def write_single_csv(
    df: DataFrame, path: str, order_by: list[str], nan_for_null: list[str] | None = None, mode: str = "errorifexists"
) -> None:
    """Write a small result as exactly one CSV file, rows in ``order_by``
    order. By default an existing target is an error and is left unchanged;
    ``mode='overwrite'`` replaces it.

    ``nan_for_null`` columns (doubles) are written as NaN where NULL. Only
    for results already reduced to a handful of rows: everything goes
    through one task.
    """
    if nan_for_null:
        df = df.fillna(float("nan"), nan_for_null)
    out = df.repartition(1).sortWithinPartitions(*order_by)
    write_csv(out, path, mode=mode)


def read_numbered_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a single-file CSV back with pos = its line number after the header."""
    df = read_csv(spark, path, schema).withColumn("_rid", F.monotonically_increasing_id())
    w = Window.orderBy("_rid")
    return df.select(F.row_number().over(w).cast("int").alias("pos"), *schema.fieldNames())


def write_partitioned_csv(df: DataFrame, path: str, partition_col: str, sort_cols: list[str], mode: str = "overwrite") -> None:
    """One folder per value of ``partition_col``, rows inside each folder in
    ``sort_cols`` order, written by one job.

    Rows are hash-partitioned on the folder key so each folder is written by
    one task into one file, then sorted within the task.
    """
    (
        keep_markers(df, [partition_col])
        .repartition(partition_col)
        .sortWithinPartitions(partition_col, *sort_cols)
        .write.mode(mode)
        .options(**WRITE_OPTIONS)
        .partitionBy(partition_col)
        .csv(path)
    )


def write_text_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column string DataFrame as plain text lines."""
    lines.coalesce(1).write.mode(mode).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def union_by_name(frames: list[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Stack frames whose columns differ by name or order; missing fields are
    NULL. With ``schema`` the result has exactly those columns and types."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if schema is not None:
        out = out.select(
            *[
                (F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
            ]
        )
    return out
