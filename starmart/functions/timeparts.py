"""Epoch-millisecond conversions and calendar parts, independent of time zone.

Event times are epoch milliseconds in UTC. Everything here stays in
``TIMESTAMP_NTZ`` (wall-clock UTC, no zone), so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def int_div(a: str | Column, b: int) -> Column:
    """Integral division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", _col(a), F.lit(b))


def epoch_ms_to_second(ms: str | Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp with milliseconds dropped.

    The epoch plus ``ms div 1000`` whole seconds: plays within one second
    share a start time.
    """
    return F.timestamp_add("SECOND", int_div(ms, 1000), _epoch())


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ms), _epoch())


def epoch_ms_to_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_second(ms))


def iso_week_monday(day: str | Column) -> Column:
    """The Monday that starts the ISO week containing ``day``."""
    d = _col(day)
    # dayofweek: Sunday 1 .. Saturday 7; Monday-based offset is (dow + 5) % 7
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def calendar_parts(ts: str | Column) -> list[Column]:
    """Hour, day, ISO week, month, calendar year and weekday (Sunday 0).

    Returns aliased columns in the order of the time dimension. The year is
    the calendar year, not the ISO week-year, so 2018-12-31 is week 1 of 2018.
    """
    t = _col(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        (F.dayofweek(t) - 1).alias("weekday"),
    ]
