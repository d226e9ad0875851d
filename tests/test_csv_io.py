"""CSV round trips keep every character, and differing headers are
matched by name."""

import csv
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionlens.operators import metrics
from mentionlens.sources import csv as csvio

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("body", T.StringType())])
# Made-up bodies holding the characters that break naive CSV handling.
BODIES = [
    ("1", 'a, b and "quoted" text'),
    ("2", "line one\nline two"),
    ("3", "windows\r\nline"),
    ("4", ""),
    ("5", None),
    ("6", "  padded  "),
    ("7", "tab\there"),
    ("8", '""'),
    ("9", "\\N"),
    ("10", "\\\\N"),
    ("11", "\\N\n"),
    ("12", "\\Not"),
]


def test_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame(BODIES, SCHEMA)
    out = str(tmp_path / "rt")
    csvio.write_csv(df, out, mode="errorifexists")
    back = csvio.read_csv(spark, out, SCHEMA, multiline=True)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_single_file_refuses_existing_target(spark, tmp_path):
    df = spark.createDataFrame(BODIES, SCHEMA)
    out = str(tmp_path / "single")
    csvio.write_single_csv(df, out, ["id"])
    data_files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(data_files) == 1
    try:
        csvio.write_single_csv(df, out, ["id"])
        raised = False
    except Exception:
        raised = True
    assert raised


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_headers_matched_by_name(spark, tmp_path):
    folder = tmp_path / "ragged"
    folder.mkdir()
    schema = T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("n", T.LongType()), T.StructField("flair", T.StringType())]
    )
    _write(folder / "a.csv", 'id,n,flair\n"x",1,"hot"\n')
    _write(folder / "b.csv", 'n,id\n2,"y"\n3,"z, with comma"\n')
    _write(folder / "c.csv", 'flair,extra,id,n\n"cold","?","w",4\n')
    _write(folder / "d.csv", "")
    _write(folder / "e.csv", "id,n,flair\n")
    rows = csvio.read_csv_by_header(spark, str(folder / "*.csv"), schema).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [("w", 4, "cold"), ("x", 1, "hot"), ("y", 2, None), ("z, with comma", 3, None)]


def test_union_by_name_fills_missing(spark):
    a = spark.createDataFrame([("1", 5)], "id string, score long")
    b = spark.createDataFrame([(7, "2")], "score long, id string")
    c = spark.createDataFrame([("3",)], "id string")
    out = csvio.union_by_name([a, b, c]).collect()
    assert sorted((r["id"], r["score"]) for r in out) == [("1", 5), ("2", 7), ("3", None)]


def test_headers_may_be_wide_and_differ(spark, tmp_path):
    names = [f"c{i}" for i in range(73)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(73))) + "\n")
    (tmp_path / "turned.csv").write_text('c72,c0\n7,"two\nlines"\n')
    (tmp_path / "empty.csv").write_text("")
    schema = T.StructType([T.StructField("c0", T.StringType()), T.StructField("c72", T.LongType()), T.StructField("c9", T.LongType())])
    rows = csvio.read_csv_by_header(spark, str(tmp_path / "*.csv"), schema).collect()
    assert sorted(tuple(r) for r in rows) == [("0", 72, 9), ("two\nlines", 7, None)]


def test_files_may_have_any_name(spark, tmp_path):
    """Names with a blank, a plus, an encoded colon and characters of patterns."""
    folder = tmp_path / "New York + [x]{y}%3A"
    folder.mkdir()
    (folder / "a b.csv").write_text("id,n\nx,1\n")
    (folder / "c+d.csv").write_text("n,id\n2,y\n")
    (folder / "blank.csv").write_text("\nz,3\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    rows = csvio.read_csv_by_header(spark, str(tmp_path / "*" / "*.csv"), schema).collect()
    assert sorted(tuple(r) for r in rows) == [("x", 1), ("y", 2)]


def test_wide_metrics_keep_names_exactly(spark, tmp_path):
    """Names that differ by case only, with a backtick, a dot and a trailing blank."""
    states = ["Vale", "vale", "St. `X`", "Vale "]
    rows = [(d, s, None, 10 * i + n, n) for n, d in enumerate(["2020-03-02", "2020-03-01"]) for i, s in enumerate(states) if i + n < 4]
    reports = spark.createDataFrame(rows, "date string, state string, fips int, cases long, deaths long").withColumn("date", F.to_date("date"))
    dense = metrics.clean_metrics(reports)
    want = {(str(d), s): 0 for d in ("2020-03-01", "2020-03-02") for s in states} | {(r[0], r[1]): r[3] for r in rows}
    assert {(str(r["date"]), r["state"]): r["cases"] for r in dense.collect()} == want
    wide = metrics.wide_metric(dense, "cases")
    assert wide.columns == ["date", *sorted(states)]
    csvio.write_single_csv(wide, str(tmp_path / "wide"), ["date"])
    (file,) = (tmp_path / "wide").glob("*.csv")
    header, *lines = csv.reader(file.open(newline=""))
    assert header == wide.columns and [line[0] for line in lines] == ["2020-03-01", "2020-03-02"]
    assert {(line[0], s): int(v) for line in lines for s, v in zip(header[1:], line[1:])} == want
    long = metrics.unpivot_wide(wide).collect()
    assert {(str(r["date"]), r["state"]): r["value"] for r in long} == want
