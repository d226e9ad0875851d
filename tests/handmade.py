"""Small raw tables built in the test, in the raw layouts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from mentionlens.sources.schemas import CASE_REPORTS_SCHEMA, COMMENTS_SCHEMA, ENTITY_TERMS_SCHEMA, POSTS_SCHEMA


def epoch(text: str | None) -> int | None:
    if text is None:
        return None
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())


def post(id, created, text, author="a", community="c1", flair="news", retrieved=None, score=1, title="t"):
    c = epoch(created)
    return (id, author, c, title, text, community, flair, 0, score, True, False, "u", "d.test", "{}",
            retrieved if retrieved is not None else (c or 0) + 60, c or 0)


def comment(id, created, text, author="b", community="c1", link="t3_x", retrieved=None, score=1):
    c = epoch(created)
    return (id, author, text, c, community, link, link, score, False, False, None, None, None, None, [],
            retrieved if retrieved is not None else (c or 0) + 60, c or 0)


def frames(spark, posts, comments, reports, terms):
    return (
        spark.createDataFrame(posts, POSTS_SCHEMA),
        spark.createDataFrame(comments, COMMENTS_SCHEMA),
        spark.createDataFrame(reports, CASE_REPORTS_SCHEMA),
        spark.createDataFrame(terms, ENTITY_TERMS_SCHEMA),
    )


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
