"""Every query with a expected-result statement equals DuckDB's answer, on the
smallest scale and on the odd data set (NULLs, repeated rows and keys)."""

import pytest

from compare import diff, duck_connection
from mentionlens.plans import queries, expected_sql

ODD_SUBSET = [
    "daily_mentions",
    "mentions_wide",
    "co_mentions",
    "distinct_mentioning_authors",
    "top_threads_by_mentions",
    "clean_metrics",
    "metrics_quality_report",
    "entity_panel",
    "entity_panel_by_position",
    "correlation_report",
    "summary_totals",
    "best_lag",
    "validate_messages",
    "duplicate_message_report",
    "weekly_landing",
    "landing_restart",
    "message_latest_version",
    "unmatched_entities",
    "page_after_cursor",
    "title_mentions",
    "thread_mentions",
    "per_capita_report",
]


@pytest.mark.parametrize("name", sorted(expected_sql.ORACLE))
def test_matches_expected_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    result = getattr(queries, name)(spark, root)
    assert diff(result, duck_connection(root), expected_sql.ORACLE[name]) is None


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_matches_expected_sql_on_odd_rows(spark, data_dir, name):
    root = f"{data_dir}/odd"
    result = getattr(queries, name)(spark, root)
    assert diff(result, duck_connection(root), expected_sql.ORACLE[name]) is None
