"""Cleaning and reshaping of the daily cumulative metric reports.

Reports are cleaned by ignoring fips, dropping rows that miss date, state,
cases or deaths, and summing per (date, state), so split rows and exact
repeats add up. Values are cumulative but gaps become 0 and falls stay:
nothing is carried forward or repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .matching import EntityDictionary

def summed_reports(reports: DataFrame) -> DataFrame:
    """(date, state, cases, deaths) summed per key over complete rows."""
    return (
        reports.select("date", "state", "cases", "deaths")
        .where(F.col("date").isNotNull() & F.col("state").isNotNull() & F.col("cases").isNotNull() & F.col("deaths").isNotNull())
        .groupBy("date", "state")
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    )


def report_dates(summed: DataFrame) -> DataFrame:
    """D: the distinct dates left after cleaning."""
    return summed.select("date").distinct()


def clean_metrics(reports: DataFrame) -> DataFrame:
    """Dense (date, state, cases, deaths) over all dates and reported states,
    zero where a pair has no report. Names are compared exactly."""
    summed = summed_reports(reports)
    # One value per day of the calendar, however many reports there are.
    dates = F.array(*[F.lit(r["date"]) for r in report_dates(summed).collect()]).cast("array<date>")
    entry = F.struct("date", F.struct("cases", "deaths"))
    by_state = summed.groupBy("state").agg(F.map_from_entries(F.collect_list(entry)).alias("by_date"))
    cells = by_state.select("state", "by_date", F.explode(dates).alias("date"))
    value = F.try_element_at("by_date", F.col("date"))
    return cells.select(
        "date", "state", *[F.coalesce(value[m], F.lit(0)).cast("bigint").alias(m) for m in ("cases", "deaths")]
    )


def wide_metric(dense: DataFrame, metric: str) -> DataFrame:
    """date, then one column per state in alphabetical order.

    Columns are addressed by position and named last, so names that differ by
    case only, or hold dots or backticks, are kept apart and as they are.
    """
    names = dense.agg(F.array_sort(F.collect_set("state"))).first()[0]
    row = F.transform(F.array_sort(F.collect_list(F.struct("state", metric))), lambda s: s[metric])
    rows = dense.groupBy("date").agg(row.alias("_v"))
    return rows.select("date", *[F.col("_v")[i].alias(f"_{i}") for i in range(len(names))]).toDF("date", *names)


def unpivot_wide(wide: DataFrame, value: str = "value", name: str = "state") -> DataFrame:
    """Long (date, state, value) rows from a wide table whose first column is the date."""
    names = wide.columns[1:]
    numbered = wide.toDF("date", *[f"_{i}" for i in range(len(names))])
    cells = [F.struct(F.lit(c).alias(name), F.col(f"_{i}").alias(value)) for i, c in enumerate(names)]
    return numbered.select("date", F.inline(F.array(*cells)))


def save_clean_metrics(reports: DataFrame, target: str) -> None:
    """Write the dense cleaned metrics to ``target``, replacing whatever an
    earlier run left there."""
    clean_metrics(reports).write.mode("overwrite").parquet(target)


def entity_metrics(reports: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Dense (entity, idx, date, cases, deaths) for every entity and date in D.

    An entity's value is the sum for the state string exactly equal to its
    name, else 0; reported names outside the dictionary are ignored.
    """
    summed = summed_reports(reports)
    grid = dictionary.densify(report_dates(summed))
    return (
        grid.join(summed.withColumnRenamed("state", "entity"), ["date", "entity"], "left")
        .select(
            "entity",
            "idx",
            "date",
            F.coalesce("cases", F.lit(0)).alias("cases"),
            F.coalesce("deaths", F.lit(0)).alias("deaths"),
        )
    )


def daily_new_metrics(metrics: DataFrame) -> DataFrame:
    """New cases and deaths per entity and date: the difference to the
    previous date of D, or the value itself on the first date."""
    w = Window.partitionBy("entity").orderBy("date")
    return metrics.select(
        "entity",
        "date",
        (F.col("cases") - F.coalesce(F.lag("cases").over(w), F.lit(0))).alias("new_cases"),
        (F.col("deaths") - F.coalesce(F.lag("deaths").over(w), F.lit(0))).alias("new_deaths"),
    )


def latest_totals(metrics: DataFrame) -> DataFrame:
    """Each entity's cumulative values on the last date of D (not the max)."""
    last = metrics.agg(F.max("date").alias("date"))
    return metrics.join(F.broadcast(last), "date").select("entity", "idx", "date", "cases", "deaths")


def quality_report(reports: DataFrame, dictionary: EntityDictionary) -> DataFrame:
    """Defect counts of the raw reports, one row per named check.

    Each check is a one-row aggregate; they are stacked by name.
    """

    def count_rows(df: DataFrame, check: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("issues")).select(F.lit(check).alias("check"), "issues")

    nulls = reports.agg(
        F.count_if(F.col("cases").isNull()).alias("null_cases"),
        F.count_if(F.col("deaths").isNull()).alias("null_deaths"),
        F.count_if(F.col("fips").isNull()).alias("null_fips"),
    )
    null_rows = nulls.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("issues")) for c in nulls.columns])
        ).alias("_r")
    ).select("_r.check", "_r.issues")
    repeats = (
        reports.groupBy(*reports.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("issues"))
        .select(F.lit("exact_repeats").alias("check"), "issues")
    )
    dup_keys = count_rows(
        reports.groupBy("date", "state").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "duplicate_keys"
    )
    names = dictionary.df.select(F.col("entity").alias("state"))
    states = reports.select("state").distinct()
    unknown = count_rows(states.join(names, "state", "left_anti"), "unknown_states")
    unreported = count_rows(
        dictionary.df.join(states.withColumnRenamed("state", "entity"), "entity", "left_anti"), "unreported_entities"
    )
    per_day = reports.where(F.col("cases").isNotNull()).groupBy("state", "date").agg(F.sum("cases").alias("c"))
    w = Window.partitionBy("state").orderBy("date")
    falls = count_rows(per_day.withColumn("_prev", F.lag("c").over(w)).where(F.col("c") < F.col("_prev")), "falls")
    out = null_rows
    for part in (repeats, dup_keys, unknown, unreported, falls):
        out = out.unionByName(part)
    return out.select("check", F.col("issues").cast("bigint").alias("issues"))
