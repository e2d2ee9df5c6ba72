"""Date expressions that keep filters pushable to the Parquet reader.

``year(d) = 2024`` cannot be pushed into a Parquet scan; the equivalent
half-open range ``d >= 2024-01-01 AND d < 2025-01-01`` can.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def in_year(column: str | Column, year: int) -> Column:
    """``column`` falls in calendar ``year``, as a pushable date range."""
    c = F.col(column) if isinstance(column, str) else column
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def between_dates(column: str | Column, first: dt.date | str, last: dt.date | str) -> Column:
    """``first <= column <= last``, both ends included."""
    c = F.col(column) if isinstance(column, str) else column
    return (c >= F.lit(as_date(first))) & (c <= F.lit(as_date(last)))


def month_start(column: str | Column) -> Column:
    """First day of the calendar month of a date column."""
    c = F.col(column) if isinstance(column, str) else column
    return F.trunc(c, "month")


def month_starts(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """First days of every month from ``first`` to ``last``, both included."""
    a, b = as_date(first).replace(day=1), as_date(last).replace(day=1)
    out = []
    while a <= b:
        out.append(a)
        a = dt.date(a.year + (a.month == 12), a.month % 12 + 1, 1)
    return out
