"""Named jobs over a folder of raw tables: each takes (spark, root) and
returns a DataFrame.

``root`` holds posts, comments, case_reports and entity_terms as Parquet.
Jobs whose purpose includes writing (tables, CSV files, text reports,
landed partitions) have an output folder of their own for each input folder
(see :func:`mentionlens.session.job_dir`): a rerun replaces its output, and
stores and streams go on from where they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import entity_slug as slug_expr
from ..functions.time import epoch_to_day, epoch_to_timestamp, unix_seconds_literal, week_start
from ..operators import cleaning, correlation, landing, mentions, metrics, models, panel, profiling, series, threads, words
from ..operators.incremental import DailyMentionStore
from ..operators.message_store import MessageStore
from ..operators.matching import explode_mentions, mention_flags as flags_op
from ..operators.snapshots import SnapshotStore
from ..operators.versions import LatestVersionTable, message_versions
from ..session import ensure_utc, job_dir, run_dir, shared_dir
from ..sources import csv as csvio
from ..sources import arrivals, tables
from ..sources.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, PANEL_SCHEMA
from ..sources.tables import stream_path
from ..streaming import bursts
from ..streaming import landing as stream_landing
from ..streaming import mentions as stream_mentions
from .analysis import Analysis
from .full_run import run_analysis

CORRELATION_SCHEMA = T.StructType(
    [T.StructField("entity", T.StringType()), T.StructField("idx", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in correlation.CORRELATION_COLUMNS]
)


# -- mentions -------------------------------------------------------------
def daily_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentioning posts, comments and both per day and dictionary entity."""
    return Analysis(spark, root).daily


def write_wide_mentions(a: Analysis, out: str) -> None:
    """The three date-by-entity tables, one file each, sorted by day."""
    for scope in ("posts", "comments", "posts_comments"):
        wide = mentions.wide_table(a.scoped, a.dictionary, scope)
        csvio.write_single_csv(wide, f"{out}/{scope}", ["day"], mode="overwrite")


def mentions_wide(spark: SparkSession, root: str) -> DataFrame:
    """Long form of the posts, comments and combined mention tables, each
    over its own days; the wide tables are written as one file each."""
    a = Analysis(spark, root).share_grid()
    write_wide_mentions(a, job_dir(spark, "mentions_wide", root))
    return a.scoped.select("scope", "day", "entity", "mentions")


def community_mentions(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return mentions.community_mentions(a.messages(["community"]), a.dictionary)


def weekly_mentions(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return mentions.weekly_mentions(a.messages(), a.dictionary)


def co_mentions(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return mentions.co_mentions(a.messages(), a.dictionary)


def mention_share(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return mentions.mention_share(a.messages(), a.dictionary)


def distinct_mentioning_authors(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return mentions.distinct_mentioning_authors(a.messages(["author"]), a.dictionary)


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return mentions.distinct_mentioning_authors(a.messages(["author"]), a.dictionary, approximate=True)


def approx_mention_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return mentions.mention_quantiles(Analysis(spark, root).daily)


def top_threads_by_mentions(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    comments = cleaning.drop_incomplete(a.comments, cleaning.COMMENT_REQUIRED).select(
        "link_id", F.col("body").alias("text")
    )
    return mentions.top_threads(comments, a.dictionary)


def mention_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per raw message row, a 0/1 flag per dictionary entity in idx order."""
    a = Analysis(spark, root)
    raw = cleaning.raw_message_texts(a.posts, a.comments, ["id", "retrieved_on"]).select(
        "kind", "id", epoch_to_timestamp("retrieved_on").alias("retrieved_on"), "text"
    )
    return flags_op(raw, a.dictionary)


def dictionary_match(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw message row and entity its text mentions."""
    a = Analysis(spark, root)
    raw = cleaning.raw_message_texts(a.posts, a.comments, ["id", "retrieved_on"])
    return explode_mentions(raw, a.dictionary).select("kind", "id", "retrieved_on", "day", "idx", "entity")


def title_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Posts that mention an entity in the title, in the body or in either, per day."""
    a = Analysis(spark, root)
    posts = cleaning.drop_incomplete(a.posts, cleaning.POST_REQUIRED)
    posts = posts.select(epoch_to_day("created_utc").alias("day"), "title", F.col("selftext").alias("text"))
    return mentions.title_mentions(posts, a.dictionary)


def false_mention_report(spark: SparkSession, root: str) -> DataFrame:
    """How many of each entity's mentions are the name itself."""
    a = Analysis(spark, root)
    return mentions.false_mentions(a.messages(), a.dictionary)


def thread_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Comments that name an entity, or stand under a post that does, per day."""
    a = Analysis(spark, root)
    comments = cleaning.drop_incomplete(a.comments, cleaning.COMMENT_REQUIRED)
    comments = comments.select(epoch_to_day("created_utc").alias("day"), "link_id", F.col("body").alias("text"))
    return mentions.thread_mentions(a.posts, comments, a.dictionary)


def mention_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and distinct authors per entity by community and week, with subtotals."""
    a = Analysis(spark, root)
    return mentions.mention_rollup(a.messages(["community", "author"]), a.dictionary)


def author_reach_by_range(spark: SparkSession, root: str) -> DataFrame:
    """About how many authors mention each entity in every range of weeks, from
    sketches that are stored per week."""
    a = Analysis(spark, root)
    out = job_dir(spark, "author_sketches", root)
    mentions.author_sketches(a.messages(["author"]), a.dictionary).write.mode("overwrite").parquet(out)
    return mentions.author_reach(spark.read.parquet(out))


def reply_trees(spark: SparkSession, root: str) -> DataFrame:
    """Where each comment's chain of parents starts, how deep it lies and how
    many replies stand below it."""
    return threads.reply_trees(Analysis(spark, root).comments)


def distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    """The 20 words most typical of the messages that mention each entity."""
    a = Analysis(spark, root)
    shared_dir(spark)
    return words.distinctive_words(a.messages(), a.dictionary)


def mention_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The lasting levels of each entity's share of the discussion."""
    return series.level_shifts(mention_share(spark, root))


# -- metrics --------------------------------------------------------------
def clean_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily cumulative cases and deaths per reported state; the wide
    cases and deaths tables are written as one sorted file each."""
    a = Analysis(spark, root)
    out = job_dir(spark, "clean_metrics", root)
    metrics.clean_metrics(a.reports).write.mode("overwrite").parquet(f"{out}/long")
    dense = spark.read.parquet(f"{out}/long")
    for metric in ("cases", "deaths"):
        csvio.write_single_csv(metrics.wide_metric(dense, metric), f"{out}/{metric}", ["date"], mode="overwrite")
    return dense


def entity_series(spark: SparkSession, root: str) -> DataFrame:
    """The wide cases table unpivoted back to (date, state, value)."""
    a = Analysis(spark, root)
    return metrics.unpivot_wide(metrics.wide_metric(metrics.clean_metrics(a.reports), "cases"))


def daily_new_metrics(spark: SparkSession, root: str) -> DataFrame:
    return Analysis(spark, root).new_metrics


def latest_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.latest_totals(Analysis(spark, root).metrics)


def metrics_quality_report(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return metrics.quality_report(a.reports, a.dictionary)


# -- panels and statistics ------------------------------------------------
def entity_panel(spark: SparkSession, root: str) -> DataFrame:
    """The date-aligned panel; also written as one CSV folder per entity."""
    a = Analysis(spark, root).share_grid()
    csvio.write_partitioned_csv(a.panel, job_dir(spark, "entity_panel", root), "entity", ["date"])
    return a.panel


def last_report_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each day's mentions with the entity's latest report up to that day."""
    a = Analysis(spark, root)
    return panel.last_report_panel(a.daily, a.reports)


def entity_panel_by_position(spark: SparkSession, root: str) -> DataFrame:
    return Analysis(spark, root).panel_by_position


def normalized_panel(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root).share_grid()
    csvio.write_partitioned_csv(a.normalized, job_dir(spark, "normalized_panel", root), "entity", ["date"])
    return a.normalized


def series_min_max(spark: SparkSession, root: str) -> DataFrame:
    return panel.series_min_max(Analysis(spark, root).panel)


def correlation_report(spark: SparkSession, root: str) -> DataFrame:
    """Six Pearson coefficients per entity; written as one CSV in
    dictionary order."""
    a = Analysis(spark, root).share_grid()
    csvio.write_single_csv(
        a.correlations, job_dir(spark, "correlations", root), ["idx"], nan_for_null=correlation.CORRELATION_COLUMNS, mode="overwrite"
    )
    return a.correlations


def correlation_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How far each entity's correlation of mentions and cases can be trusted."""
    return series.correlation_intervals(Analysis(spark, root).panel)


def weekly_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The correlation report as of every past Sunday, from the messages fetched
    and the reports dated before it."""
    a = Analysis(spark, root)
    known = F.date_add(week_start(epoch_to_day("retrieved_on")), 7)
    counts = mentions.mention_grid(a.messages(["retrieved_on"]).withColumn("known", known), a.dictionary, ["known", "day"])
    return correlation.report_history(counts, a.metrics)


def positional_correlation_report(spark: SparkSession, root: str) -> DataFrame:
    """The correlation report with series aligned by position instead of by
    date; written as one CSV in dictionary order."""
    a = Analysis(spark, root).share_grid()
    out = job_dir(spark, "positional_correlations", root)
    csvio.write_single_csv(
        a.positional_correlations, out, ["idx"], nan_for_null=correlation.CORRELATION_COLUMNS, mode="overwrite"
    )
    return a.positional_correlations


def per_capita_report(spark: SparkSession, root: str) -> DataFrame:
    """Mentions, cases and deaths of each entity, also per 100,000 inhabitants."""
    a = Analysis(spark, root)
    mentioned = a.daily.groupBy("idx").agg(F.sum("posts_comments").alias("mentions"))
    latest = metrics.latest_totals(a.metrics).select("idx", "cases", "deaths")
    people = tables.read_table(spark, root, "region_population").withColumnRenamed("state", "entity")
    rows = a.dictionary.df.join(people, "entity", "left").join(mentioned, "idx", "left").join(latest, "idx", "left")
    counts = ["mentions", "cases", "deaths"]
    rows = rows.select("entity", "idx", "population", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    people = F.when(F.col("population") > 0, F.col("population"))
    return rows.select("*", *[(F.col(c) * 100_000 / people).alias(f"{c}_rate") for c in counts])


def correlation_lookup(spark: SparkSession, root: str, name: str = "Norvale") -> DataFrame:
    return correlation.lookup(Analysis(spark, root).correlations, name)


def flagship_correlation(spark: SparkSession, root: str) -> DataFrame:
    return Analysis(spark, root).flagship()


def summary_totals(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root).share_grid()
    totals = a.summary_totals()
    csvio.write_single_csv(totals, job_dir(spark, "summary_totals", root), ["measure"], mode="overwrite")
    return totals


def alignment_drift(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return correlation.alignment_drift(a.panel, a.panel_by_position)


def lagged_correlation_scan(spark: SparkSession, root: str) -> DataFrame:
    return Analysis(spark, root).lagged


def best_lag(spark: SparkSession, root: str) -> DataFrame:
    return correlation.best_lag(Analysis(spark, root).lagged)


def rolling_correlation(spark: SparkSession, root: str) -> DataFrame:
    return correlation.rolling_correlation(Analysis(spark, root).panel)


def mentions_vs_new_cases_regression(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return correlation.mention_regression(a.panel, a.new_metrics)


# -- cleaning, profiling and validation -----------------------------------
def _replace_messages(spark: SparkSession, root: str, kind: str, rows: DataFrame) -> DataFrame:
    """Replace one kind's part of the clean message table; returns what it now holds."""
    out = f"{job_dir(spark, 'messages', root)}/kind={kind}"
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned posts of every community; written as the post half of the
    message table, replacing an earlier run."""
    a = Analysis(spark, root)
    return _replace_messages(spark, root, "post", cleaning.clean_posts(a.posts))


def clean_comments(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return _replace_messages(spark, root, "comment", cleaning.clean_comments(a.comments))


def union_messages(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return cleaning.union_messages(a.posts, a.comments)


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    clean, failing = (job_dir(spark, name, root) for name in ("messages", "quarantine"))
    return cleaning.validate_and_route(a.posts, a.comments, clean, failing)


def profile_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw and cleaned message counts; also written as text lines."""
    a = Analysis(spark, root)
    prof = profiling.profile_messages(a.posts, a.comments)
    csvio.write_text_lines(profiling.profile_lines(prof), job_dir(spark, "profile_messages", root))
    return prof


def profile_metrics(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    prof = profiling.profile_metrics(a.reports)
    csvio.write_text_lines(profiling.profile_lines(prof), job_dir(spark, "profile_metrics", root))
    return prof


def text_report_sink(spark: SparkSession, root: str) -> DataFrame:
    """The message profile written as text lines and read back."""
    a = Analysis(spark, root)
    out = job_dir(spark, "text_report", root)
    csvio.write_text_lines(profiling.profile_lines(profiling.profile_messages(a.posts, a.comments)), out)
    return csvio.read_text_lines(spark, out)


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return profiling.duplicate_report(a.posts, a.comments)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return profiling.late_arrival_profile(a.posts, a.comments)


def unmatched_entities(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return profiling.unmatched_entities(a.daily, a.reports, a.dictionary)


# -- dictionary ------------------------------------------------------------
def entity_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return Analysis(spark, root).dictionary.df


def entity_slug(spark: SparkSession, root: str) -> DataFrame:
    return Analysis(spark, root).dictionary.df.select("idx", "entity", slug_expr("entity").alias("slug"))


# -- sinks -----------------------------------------------------------------
def csv_sink_append(spark: SparkSession, root: str, communities: list[str] | None = None) -> DataFrame:
    """Cleaned posts appended community by community to one CSV folder;
    returns the folder read back."""
    a = Analysis(spark, root)
    cleaned = cleaning.clean_posts(a.posts)
    if communities is None:
        # A handful of community names, not rows.
        communities = [r["community"] for r in cleaned.select("community").distinct().collect()]
    out = job_dir(spark, "posts_csv", root)
    # The cleaned table in folders by community: each append reads its own folder only.
    cleaned.select("*", landing.community_folder()).write.mode("overwrite").partitionBy("community_folder").parquet(f"{out}/cleaned")
    stored = spark.read.parquet(f"{out}/cleaned")
    for place, c in enumerate(sorted(communities)):
        rows = stored.where(F.col("community_folder") == f"c-{c}").select(*MESSAGE_COLUMNS)
        csvio.write_csv(rows, f"{out}/csv", mode="append" if place else "overwrite")
    return csvio.read_csv(spark, f"{out}/csv", MESSAGE_SCHEMA, multiline=True).select(*MESSAGE_COLUMNS)


def csv_sink_single(spark: SparkSession, root: str) -> DataFrame:
    """The correlation report as exactly one CSV file in dictionary order,
    read back with line numbers."""
    a = Analysis(spark, root).share_grid()
    out = run_dir(spark, "correlations")
    csvio.write_single_csv(a.correlations, out, ["idx"], nan_for_null=correlation.CORRELATION_COLUMNS)
    return csvio.read_numbered_csv(spark, out, CORRELATION_SCHEMA).drop("idx")


def csv_sink_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """The panel written as one folder per entity, read back whole."""
    a = Analysis(spark, root).share_grid()
    out = job_dir(spark, "panel_by_entity", root)
    csvio.write_partitioned_csv(a.panel, out, "entity", ["date"])
    return csvio.read_csv(spark, out, PANEL_SCHEMA, folders=["entity"]).select(*PANEL_SCHEMA.fieldNames())


def entity_partition_scan(spark: SparkSession, root: str, name: str = "St. Aldric") -> DataFrame:
    """One entity's panel read from the per-entity folders; the filter on
    the folder column prunes every other folder."""
    a = Analysis(spark, root).share_grid()
    out = job_dir(spark, "panel_by_entity", root)
    csvio.write_partitioned_csv(a.panel, out, "entity", ["date"])
    return csvio.read_csv(spark, out, PANEL_SCHEMA, folders=["entity"]).where(F.col("entity") == F.lit(name)).select(
        *PANEL_SCHEMA.fieldNames()
    )


def table_sink(spark: SparkSession, root: str) -> DataFrame:
    """Panel and correlations saved as catalog tables, replacing earlier ones."""
    a = Analysis(spark, root).share_grid()
    a.panel.write.mode("overwrite").saveAsTable("entity_panel")
    a.correlations.write.mode("overwrite").saveAsTable("entity_correlations")
    return spark.table("entity_correlations")


# -- landing and message log ----------------------------------------------
def weekly_landing(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    out = job_dir(spark, "landed", root)
    landing.weekly_landing(a.posts, a.comments, out)
    return landing.read_landed(spark, out)


def landing_restart(spark: SparkSession, root: str) -> DataFrame:
    """Land the periods that are new or changed since the last run, and
    return all that are landed."""
    a = Analysis(spark, root)
    out = job_dir(spark, "landed_by_run", root)
    landing.resume_landing(spark, landing.landing_rows(a.posts, "posts"), f"{out}/posts")
    landing.resume_landing(spark, landing.landing_rows(a.comments, "comments"), f"{out}/comments")
    return landing.read_committed(spark, f"{out}/posts").unionByName(landing.read_committed(spark, f"{out}/comments"))


def landing_late_rows(spark: SparkSession, root: str, cut: str = "2020-03-22 00:00:00") -> DataFrame:
    """Land the messages fetched before ``cut``, then all others, and show what
    each week received from either delivery."""
    a = Analysis(spark, root)
    out = _input_dir(spark, root, "landed_deliveries")
    early = F.col("retrieved_on") < unix_seconds_literal(cut)
    landed = []
    for kind, rows in (("posts", a.posts), ("comments", a.comments)):
        for delivery, part in (("first", early), ("second", ~F.coalesce(early, F.lit(False)))):
            landing.land_delivery(spark, landing.landing_rows(rows.where(part), kind), f"{out}/{cut[:10]}/{kind}", delivery)
        landed.append(landing.read_deliveries(spark, f"{out}/{cut[:10]}/{kind}"))
    return landing.late_rows_report(landed[0].unionByName(landed[1]), "first", "second")


def message_store_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Messages added to one store week by week, as they were fetched, and what a
    reader finds in each of its states."""
    a = Analysis(spark, root)
    out = _input_dir(spark, root, "message_snapshots")
    rows = a.posts.withColumn("kind", F.lit("post")).unionByName(a.comments.withColumn("kind", F.lit("comment")), allowMissingColumns=True)
    # In folders by week: each delivery reads its own rows only.
    rows = rows.withColumn("delivery", week_start(epoch_to_day("retrieved_on")))
    rows.hint("rebalance", "delivery").write.mode("overwrite").partitionBy("delivery").parquet(f"{out}/deliveries")
    delivered = spark.read.schema(rows.schema).parquet(f"{out}/deliveries")
    store = SnapshotStore(spark, f"{out}/store")
    for r in delivered.select("delivery").distinct().orderBy("delivery").collect():
        store.add(str(r["delivery"]), delivered.where(F.col("delivery") == r["delivery"]).drop("delivery"))
    found = store.history(["kind", "id"])
    return found.select(F.col("delivery").cast("date").alias("delivery"), "added", "total", F.col("keys").alias("messages"), "files")


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    a = Analysis(spark, root)
    return landing.landing_manifest(a.posts, a.comments)


def time_range_extract(
    spark: SparkSession,
    root: str,
    communities: tuple[str, ...] = ("Outbreak", "FluWatch"),
    lo: str = "2020-02-02 00:00:00",
    hi: str = "2020-02-09 00:00:00",
) -> DataFrame:
    a = Analysis(spark, root)
    return landing.time_range_extract(a.posts, a.comments, list(communities), lo, hi)


def page_after_cursor(
    spark: SparkSession,
    root: str,
    community: str = "Outbreak",
    cursor_time: str = "2020-03-01 00:00:00",
    cursor_id: str = "",
    n: int = 500,
) -> DataFrame:
    """The next ``n`` comments of a community after a time and id. The store in
    time order is built when messages have arrived, not for each page."""
    page = _message_store(spark, root).page_after("comments", community, epoch_to_timestamp(unix_seconds_literal(cursor_time)), cursor_id, n)
    return page.select("pos", "id", "created_utc")


def paged_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The pages of 500 in which all messages are fetched, in time order within
    each kind, community and period."""
    return _message_store(spark, root).pages()


def _message_store(spark: SparkSession, root: str) -> MessageStore:
    """All messages in time order, stored anew when files have arrived or changed."""
    a = Analysis(spark, root)
    store = MessageStore(spark, _input_dir(spark, root, "message_store"))
    if not store.exists():
        columns = ["id", "community", "created_utc"]
        rows = landing.landing_rows(a.posts.select(*columns), "posts").unionByName(landing.landing_rows(a.comments.select(*columns), "comments"))
        store.write(rows)
    return store


def message_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Posts and comments merged into the latest-version table as their files
    arrive: a run reads the files that are new, and rewrites the buckets their
    messages fall into. If earlier files were rewritten or removed, the table is
    built anew."""
    ensure_utc(spark)
    store = arrivals.current_store(spark, job_dir(spark, "latest", root), _message_files(root))
    table = LatestVersionTable(spark, store)
    merged = table.merged()
    arrived = {}
    for batch in arrivals.batches(spark, store):
        if batch.name not in merged:
            rows = tables.read_files(spark, batch.source, batch.paths)
            kind, text = ("post", "selftext") if batch.source == "posts" else ("comment", "body")
            arrived[batch.name] = message_versions(rows, kind, text)
    if arrived:
        table.merge(reduce(DataFrame.unionByName, arrived.values()), *arrived)
    return table.read()


def end_to_end_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Every analysis output written from one shared daily aggregate; returns
    the correlation report."""
    return run_analysis(Analysis(spark, root), job_dir(spark, "analysis", root))


# -- streams ---------------------------------------------------------------
def _message_files(root: str) -> dict[str, str]:
    return {name: tables.table_path(root, name) for name in ("posts", "comments")}


def _input_dir(spark: SparkSession, root: str, name: str) -> str:
    """A job's folder for the messages as they are now; another one once files
    have arrived or changed."""
    store = arrivals.current_store(spark, job_dir(spark, name, root), _message_files(root))
    return f"{store}/{len(arrivals.batches(spark, store))}"


def streaming_daily_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Daily mention counts maintained from posts and comments read as
    streams; returns the stored table after all available input. Files that
    arrive are added to it; another dictionary, or a file that was rewritten or
    removed, starts the count anew."""
    a = Analysis(spark, root)
    out = arrivals.current_store(spark, job_dir(spark, "stream_daily_mentions", root), _message_files(root), a.dictionary.digest())
    msgs = stream_mentions.message_stream(spark, stream_path(root, "posts"), stream_path(root, "comments"))
    stream_mentions.run_daily_mentions(msgs, a.dictionary, f"{out}/store", f"{out}/checkpoint")
    return stream_mentions.read_daily_mentions(spark, f"{out}/store").select(
        "day", "entity", "idx", "posts", "comments", "posts_comments"
    )


def streaming_landing(spark: SparkSession, root: str) -> DataFrame:
    """Comments landed from a stream by community, kind and period; anew if a
    file was rewritten or removed."""
    ensure_utc(spark)
    comments = {"comments": tables.table_path(root, "comments")}
    out = arrivals.current_store(spark, job_dir(spark, "stream_landing", root), comments)
    stream_landing.run_comment_landing(spark, stream_path(root, "comments"), f"{out}/landed", f"{out}/checkpoint")
    return stream_landing.read_landed_comments(spark, f"{out}/landed")


def streaming_windowed_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per entity in closed daily event-time windows of the comment
    stream, with a two-day watermark; anew for another dictionary, or if a file
    was rewritten or removed."""
    a = Analysis(spark, root)
    comments = {"comments": tables.table_path(root, "comments")}
    out = arrivals.current_store(spark, job_dir(spark, "stream_windows", root), comments, a.dictionary.digest())
    stream_mentions.run_windowed_mentions(
        spark, stream_path(root, "comments"), a.dictionary, f"{out}/windows", f"{out}/checkpoint"
    )
    return spark.read.parquet(f"{out}/windows")


def mention_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches in which an entity is mentioned at least three times without a
    pause of more than half an hour, from both message streams; anew for another
    dictionary, or if a file was rewritten or removed."""
    a = Analysis(spark, root)
    out = arrivals.current_store(spark, job_dir(spark, "stream_bursts", root), _message_files(root), a.dictionary.digest())
    msgs = stream_mentions.message_stream(spark, stream_path(root, "posts"), stream_path(root, "comments"), extra=["created_utc"])
    bursts.run_bursts(msgs, a.dictionary, f"{out}/spans", f"{out}/checkpoint")
    return bursts.read_bursts(spark, f"{out}/spans")


# -- incremental and models ------------------------------------------------
def incremental_daily_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts kept from run to run; only weeks whose messages have
    changed are counted, or all for another dictionary."""
    a = Analysis(spark, root)
    store = DailyMentionStore(spark, job_dir(spark, "daily_store", root))
    store.update(a.messages(), a.dictionary, all_weeks=True)
    return store.read()


def entity_series_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of entities whose normalized mention and case curves move
    alike (k-means, k = 4)."""
    a = Analysis(spark, root).share_grid()
    return models.cluster_entities(a.normalized, a.dictionary.df)


def mention_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-week new cases per entity from recent mentions and new cases,
    with a least-squares model fitted over all entities."""
    a = Analysis(spark, root).share_grid()
    return models.forecast_next_week(a.panel, a.new_metrics)
