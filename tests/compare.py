"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["posts", "comments", "case_reports", "entity_terms", "region_population"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(float(v), 6) + 0.0)
    if isinstance(v, bool | np.bool_):
        return ("bool", bool(v))
    if isinstance(v, int | np.integer):
        return ("num", round(float(v), 6) + 0.0)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return ("null",)
        return ("ts", v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, list | tuple | np.ndarray):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("dict", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("str", str(v))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def diff(spark_df, con, sql: str, max_show: int = 5) -> str | None:
    """None when equal as multisets of rows (columns matched by name)."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    if sorted(s_cols) != sorted(d_cols):
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    order = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(r[i] for i in order) for r in d_rows]
    from collections import Counter

    a, b = Counter(s_rows), Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:max_show]
    only_d = list((b - a).elements())[:max_show]
    return f"rows differ: spark={len(s_rows)} duckdb={len(d_rows)}\n only spark: {only_s}\n only duckdb: {only_d}"
