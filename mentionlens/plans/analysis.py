"""The mention-versus-metric analysis over one folder of raw tables.

:class:`Analysis` wires the operators together lazily: each property is a
DataFrame built on first use and shared by everything that needs it, so a
job that asks for several outputs plans the text scan once. Only sinks and
the dictionary's size check run Spark jobs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, correlation, mentions, metrics, panel
from ..operators.matching import EntityDictionary
from ..session import ensure_utc, shared_dir
from ..sources import tables


class Analysis:
    """The raw tables and every derived table of the analysis.

    Tables are read from the folder ``root``, except those given as DataFrames
    (``posts``, ``comments``, ``reports``, ``terms``) in the same layout. A
    message counts if its ``post_required`` or ``comment_required`` columns
    are filled.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        post_required: list[str] = cleaning.POST_REQUIRED,
        comment_required: list[str] = cleaning.COMMENT_REQUIRED,
        **given: DataFrame,
    ):
        self.spark = ensure_utc(spark)
        self.root = root
        self.required = (post_required, comment_required)
        unknown = given.keys() - {"posts", "comments", "reports", "terms"}
        if unknown:
            raise TypeError(f"no such table: {', '.join(sorted(unknown))}")
        self.__dict__.update(given)

    # -- inputs ----------------------------------------------------------
    @cached_property
    def posts(self) -> DataFrame:
        return tables.read_posts(self.spark, self.root)

    @cached_property
    def comments(self) -> DataFrame:
        return tables.read_comments(self.spark, self.root)

    @cached_property
    def reports(self) -> DataFrame:
        return tables.read_case_reports(self.spark, self.root)

    @cached_property
    def terms(self) -> DataFrame:
        return tables.read_entity_terms(self.spark, self.root)

    @cached_property
    def dictionary(self) -> EntityDictionary:
        return EntityDictionary(self.terms)

    # -- messages and mentions ------------------------------------------
    def messages(self, extra: list[str] | None = None) -> DataFrame:
        """Cleaned messages narrowed to kind, day, text and ``extra``."""
        return cleaning.message_texts(self.posts, self.comments, extra, *self.required)

    @cached_property
    def grid(self) -> DataFrame:
        """Dense daily mention counts with per-kind message totals."""
        return mentions.mention_grid(self.messages(), self.dictionary, ["day"])

    def share_grid(self) -> Analysis:
        """Materialize the daily aggregate once, for jobs with several actions.

        The aggregate (days x entities rows, whatever the text volume) is
        checkpointed into the session's shared checkpoint folder, which also
        cuts its lineage: later writes and recomputations after a lost
        executor start from it instead of rescanning the messages. Call it
        before deriving panels or tables from the grid.
        """
        shared_dir(self.spark)
        self.__dict__["grid"] = self.grid.checkpoint(eager=True)
        for name in ("daily", "scoped", "panel", "panel_by_position", "normalized", "correlations", "lagged"):
            self.__dict__.pop(name, None)
        return self

    @cached_property
    def daily(self) -> DataFrame:
        return self.grid.select("day", "entity", "idx", "posts", "comments", "posts_comments")

    @cached_property
    def scoped(self) -> DataFrame:
        return mentions.mentions_wide_long(self.grid)

    # -- metrics and panels ---------------------------------------------
    @cached_property
    def metrics(self) -> DataFrame:
        return metrics.entity_metrics(self.reports, self.dictionary)

    @cached_property
    def panel(self) -> DataFrame:
        return panel.entity_panel(self.daily, self.metrics)

    @cached_property
    def panel_by_position(self) -> DataFrame:
        return panel.panel_by_position(self.scoped, self.metrics)

    @cached_property
    def positional_correlations(self) -> DataFrame:
        """The correlation report with series aligned by position."""
        found = correlation.correlation_report(self.panel_by_position).drop("entity")
        return self.dictionary.df.join(found, "idx", "left").select("entity", "idx", *correlation.CORRELATION_COLUMNS)

    @cached_property
    def normalized(self) -> DataFrame:
        return panel.normalized_panel(self.panel)

    @cached_property
    def correlations(self) -> DataFrame:
        return correlation.correlation_report(self.panel)

    @cached_property
    def new_metrics(self) -> DataFrame:
        return metrics.daily_new_metrics(self.metrics)

    @cached_property
    def lagged(self) -> DataFrame:
        return correlation.lagged_correlations(self.daily, self.metrics)

    def summary_totals(self) -> DataFrame:
        """Total mentions over all days, and total cases and deaths on the
        last date of D summed over dictionary entities."""
        m = self.daily.agg(F.sum("posts_comments").alias("total")).select(F.lit("Mentions").alias("measure"), "total")
        last = metrics.latest_totals(self.metrics).agg(
            F.sum("cases").alias("Cases"), F.sum("deaths").alias("Deaths")
        )
        cd = last.select(
            F.explode(
                F.array(
                    F.struct(F.lit("Cases").alias("measure"), F.col("Cases").alias("total")),
                    F.struct(F.lit("Deaths").alias("measure"), F.col("Deaths").alias("total")),
                )
            ).alias("_t")
        ).select("_t.measure", "_t.total")
        return m.unionByName(cd).select("measure", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"))

    def flagship(self) -> DataFrame:
        """Per entity: r of combined daily mentions and cumulative cases,
        aligned by date, rounded half away from zero to 6 places."""
        return self.correlations.select("entity", "idx", F.round("posts_comments_cases", 6).alias("r"))
