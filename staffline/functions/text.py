"""Text expressions for the change feeds and free-text certification lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The change operations the employee feed may carry.
CHANGE_OPS = ("add", "edit", "delete")

# White-space characters stripped from both ends: space, tab, line feed, vertical tab,
# form feed and carriage return (the characters of the regular-expression class \s).
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalized_op(column: str = "op") -> Column:
    """The change operation with case and surrounding white space ignored."""
    return F.lower(strip_space(F.col(column)))


def certification_items(column: str = "certifications") -> Column:
    """The ``;``-separated items of a certification list, trimmed, empty ones dropped.

    A NULL list gives an empty array.
    """
    items = F.transform(F.split(F.coalesce(F.col(column), F.lit("")), ";"), strip_space)
    return F.filter(items, lambda x: x != F.lit(""))


def has_item(items: Column, wanted: str) -> Column:
    """Whether an item equals ``wanted``, ignoring case."""
    target = wanted.lower()
    return F.exists(items, lambda x: F.lower(x) == F.lit(target))
