"""Exact money arithmetic on ``decimal(12,2)`` salaries.

Multiplying a decimal column by a Python float turns it into a double. These
helpers keep every step decimal and round half away from zero, which is what
Spark's ``round`` does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.sources.schemas import MONEY


def money(value: Decimal | int | str) -> Column:
    """A ``decimal(12,2)`` literal."""
    return F.lit(Decimal(str(value))).cast(MONEY)


def raised_by_percent(salary: Column, percent: Decimal | int | str) -> Column:
    """``salary * (1 + percent/100)``, exact, rounded half up to cents."""
    factor = Decimal(1) + Decimal(str(percent)) / Decimal(100)
    return F.round(salary * F.lit(factor), 2).cast(MONEY)


def times(salary: Column, factor: Decimal | int | str) -> Column:
    """``salary * factor`` kept in ``decimal(12,2)``; overflow raises under ANSI mode."""
    return F.round(salary * F.lit(Decimal(str(factor))), 2).cast(MONEY)


def plus(salary: Column, amount: Decimal | int | str) -> Column:
    """``salary + amount`` kept in ``decimal(12,2)``."""
    return (salary + F.lit(Decimal(str(amount)))).cast(MONEY)
