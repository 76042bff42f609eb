"""Date bounds, period labels and elapsed time as Spark column expressions.

All bounds are built as timezone-aware UTC literals, so they mean the same
instant whatever the session zone, and Parquet min/max statistics can prune
row groups on them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

DateLike = dt.date | dt.datetime | str | None

# Period label formats per granularity: day, week (its Monday), month, year.
LABEL_FORMATS = {"day": "yyyy-MM-dd", "week": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}
GRANULARITIES = tuple(LABEL_FORMATS)


def as_date(value: DateLike) -> dt.date | None:
    """Parse ``yyyy-mm-dd`` text, or take the date part of a date/datetime."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def created_between(col: Column | str, date_from: DateLike = None, date_to: DateLike = None) -> Column:
    """Dashboard bounds: ``from 00:00:00 <= ts <= to 23:59:59.000000``; each bound optional.

    The upper bound is the last whole second of ``to``, so a row at
    23:59:59.5 falls outside, as the dashboard has always counted.
    """
    col = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    lo, hi = as_date(date_from), as_date(date_to)
    if lo is not None:
        cond = cond & (col >= F.lit(midnight(lo)))
    if hi is not None:
        cond = cond & (col <= F.lit(midnight(hi) + dt.timedelta(seconds=86399)))
    return cond


def within_days(col: Column | str, date_from: DateLike = None, date_to: DateLike = None) -> Column:
    """Whole calendar days: ``from 00:00 <= ts < to + 1 day``; each bound optional."""
    col = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    lo, hi = as_date(date_from), as_date(date_to)
    if lo is not None:
        cond = cond & (col >= F.lit(midnight(lo)))
    if hi is not None:
        cond = cond & (col < F.lit(midnight(hi + dt.timedelta(days=1))))
    return cond


def period_start(col: Column, granularity: str) -> Column:
    """Start date of the day, ISO week (Monday), month or year holding ``col``."""
    unit = {"day": "day", "week": "week", "month": "month", "year": "year"}[granularity]
    return F.to_date(F.date_trunc(unit, col))


def period_label(col: Column | str, granularity: str) -> Column:
    """``yyyy-MM-dd`` for days, the Monday's date for weeks, ``yyyy-MM``, ``yyyy``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.date_format(period_start(col, granularity), LABEL_FORMATS[granularity])


def iso_week_label(col: Column | str) -> Column:
    """ISO week-year, ``-``, two-digit ISO week (2024-12-30 is ``2025-01``)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), col).cast("string"),
        F.lit("-"),
        F.lpad(F.weekofyear(col).cast("string"), 2, "0"),
    )


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end`` (microsecond precision)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)


def auto_granularity(date_from: DateLike, date_to: DateLike) -> str:
    """Daily when the range spans at most 31 days or only ``from`` is given, else monthly."""
    lo, hi = as_date(date_from), as_date(date_to)
    if lo is not None and hi is None:
        return "day"
    if lo is not None and hi is not None and (hi - lo).days <= 31:
        return "day"
    return "month"


def relative_window(col: Column | str, kind: str, as_of: DateLike, days: int | None = None) -> Column:
    """Relative-date filters against an explicit ``as_of`` day.

    ``today``: the day of ``as_of``; ``since_days``: from ``days`` days before
    ``as_of`` (midnight) onwards; ``this_month``: the calendar month of ``as_of``.
    """
    col = F.col(col) if isinstance(col, str) else col
    day = as_date(as_of)
    if kind == "today":
        return within_days(col, day, day)
    if kind == "since_days":
        return col >= F.lit(midnight(day - dt.timedelta(days=int(days or 0))))
    if kind == "this_month":
        return F.trunc(F.to_date(col), "month") == F.lit(day.replace(day=1))
    raise ValueError(f"unknown relative window {kind!r}")
