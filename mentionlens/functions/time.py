"""Column expressions for epoch seconds, days and weekly periods.

All day arithmetic is done on epoch seconds or on dates, never through the
session time zone, so results are UTC whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds to a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(_col(c))


def epoch_to_day(c: str | Column) -> Column:
    """UTC calendar day of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def to_day(c: str | Column) -> Column:
    """Date part of timestamp text such as '2020-03-01 23:59:59'.

    Bad, empty or NULL text gives NULL instead of an error, also under ANSI
    mode. The text is read as a zone-less local time, so the day is the
    written day.
    """
    return F.to_date(_col(c).try_cast("timestamp_ntz"))


def week_start(day: str | Column) -> Column:
    """The Sunday on or before a date (dayofweek is 1 on Sunday)."""
    d = _col(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def period_label(day: str | Column) -> Column:
    """'S_E' for the Sunday-anchored 7-day period holding a date.

    S is the Sunday on or before the day and E = S + 7 days, both
    yyyy-MM-dd. A NULL day gives a NULL label.
    """
    start = week_start(day)
    return F.concat(start.cast("string"), F.lit("_"), F.date_add(start, 7).cast("string"))


def unix_seconds_literal(ts_text: str) -> Column:
    """Epoch seconds of a UTC 'yyyy-MM-dd HH:mm:ss' literal, folded at plan time."""
    return F.unix_seconds(F.to_timestamp(F.lit(ts_text + "Z"), "yyyy-MM-dd HH:mm:ssX"))
