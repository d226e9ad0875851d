"""The whole run writes every output in the promised shape."""

import glob
import os
from collections import Counter

import pytest

from handmade import comment, d, frames, post
from mentionlens.plans import queries
from mentionlens.plans.analysis import Analysis
from mentionlens.plans.full_run import run_analysis
from mentionlens.session import job_dir
from mentionlens.sources import csv as csvio


def test_run_writes_every_output(spark, data_dir, tmp_path):
    out = str(tmp_path / "analysis")
    report = run_analysis(Analysis(spark, f"{data_dir}/sf0.001"), out)
    assert report.count() == 56
    for scope in ("posts", "comments", "posts_comments"):
        files = glob.glob(f"{out}/mentions/{scope}/*.csv")
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            header = fh.readline().rstrip("\n").split(",")
        assert header[0] == "day" and len(header) == 57
    assert len(glob.glob(f"{out}/correlations/*.csv")) == 1
    assert len(glob.glob(f"{out}/totals/*.csv")) == 1
    folders = [d for d in os.listdir(f"{out}/panels") if d.startswith("entity=")]
    assert len(folders) == 56
    for folder in folders:
        for f in glob.glob(f"{out}/panels/{folder}/*.csv"):
            with open(f, encoding="utf-8") as fh:
                rows = fh.read().splitlines()[1:]
            dates = [r.split(",")[1] for r in rows]
            assert dates == sorted(dates)
    # A rerun replaces the outputs instead of adding to them.
    before = spark.read.parquet(f"{out}/daily_mentions").count()
    panel_rows = len(glob.glob(f"{out}/panels/*/*.csv"))
    run_analysis(Analysis(spark, f"{data_dir}/sf0.001"), out)
    assert len(glob.glob(f"{out}/correlations/*.csv")) == 1
    assert spark.read.parquet(f"{out}/daily_mentions").count() == before
    assert len(glob.glob(f"{out}/panels/*/*.csv")) == panel_rows


@pytest.mark.parametrize("reported", [True, False])
def test_outputs_share_one_panel_and_match_the_raw_tables(spark, tmp_path, reported):
    root, day = str(tmp_path / "tables"), "2020-02-03 10:00:00"
    terms = [(0, "Kansas"), (1, "Maine"), (1, "Utah"), (2, "Ohio")]
    posts = [post(f"p{i}", f"2020-02-{1 + i:02d} 10:00:00", "Kansas, Maine" if i % 3 else "Utah") for i in range(9)]
    posts += [posts[0], post(None, None, None), post("p1", day, "")]
    comments = [comment("c1", day, "kansas"), comment("c1", day, "kansas"), comment("c2", None, "Maine")]
    reports = [(d(f"2020-02-{1 + i:02d}"), state, None, i * i, i) for i in range(7) for state in ("Kansas", "Utah", "Elsewhere")]
    reports += [reports[3], (d("2020-02-09"), "Kansas", None, None, 1), (d("2020-02-08"), "Maine", None, 40, 2)]
    tables = frames(spark, posts, comments, reports if reported else [], terms)
    for name, table in zip(("posts", "comments", "case_reports", "entity_terms"), tables, strict=True):
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")

    def rows(df):
        return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    out = str(tmp_path / "analysis")
    report = run_analysis(Analysis(spark, root), out)
    assert {file.split("/")[-2] for file in report.inputFiles()} == {"daily_panel"}
    raw = Analysis(spark, root)
    assert rows(report) == rows(raw.correlations)
    written = {"totals": raw.summary_totals()}
    if reported:  # else there are no dates, and so no folders of entities
        written |= {"panels": raw.panel, "panels_normalized": raw.normalized}
    for folder, expected in written.items():
        found = csvio.read_csv(spark, f"{out}/{folder}", expected.schema, folders=["entity"])
        assert rows(found.select(expected.columns)) == rows(expected), folder


def test_reruns_leave_one_copy_and_both_kinds_share_a_table(spark, data_dir):
    root = f"{data_dir}/odd"
    jobs = [queries.clean_posts, queries.clean_comments, queries.weekly_landing, queries.landing_restart,
            queries.message_latest_version, queries.incremental_daily_mentions, queries.csv_sink_append]
    for job in jobs:
        assert job(spark, root).count() == job(spark, root).count(), job.__name__
    kept = queries.clean_posts(spark, root).count() + queries.clean_comments(spark, root).count()
    assert spark.read.parquet(job_dir(spark, "messages", root)).count() == kept
    assert queries.validate_messages(spark, root).count() > 0
    assert spark.read.parquet(job_dir(spark, "messages", root)).count() == kept


def test_latest_versions_follow_the_input(spark, tmp_path):
    root = str(tmp_path / "raw")

    def deliver(posts, comments, mode):
        posts, comments, _, _ = frames(spark, posts, comments, [], [])
        posts.write.mode(mode).parquet(f"{root}/posts.parquet")
        comments.write.mode(mode).parquet(f"{root}/comments.parquet")
        return {r["id"]: (r["text"], r["versions"]) for r in queries.message_latest_version(spark, root).collect()}

    day = "2020-01-01 00:00:00"
    old, new = post("p1", day, "old", retrieved=100), post("p1", day, "new", retrieved=200)
    assert deliver([old], [comment("c1", day, "x")], "append") == {"p1": ("old", 1), "c1": ("x", 1)}
    added = {"p1": ("new", 2), "p2": ("y", 1), "c1": ("x", 1), "c2": ("z", 1)}
    assert deliver([new, post("p2", day, "y")], [comment("c2", day, "z")], "append") == added
    assert deliver([new], [comment("c1", day, "w")], "overwrite") == {"p1": ("new", 1), "c1": ("w", 1)}
