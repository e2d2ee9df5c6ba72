"""NOT IN as a join that can shuffle, and comparison of values that may be NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def has_null(df: DataFrame, column: str) -> bool:
    """Whether any row of ``df`` has ``column`` NULL (stops at the first one)."""
    return df.where(F.col(column).isNull()).limit(1).count() > 0


def not_in(outer: DataFrame, outer_col: str, inner: DataFrame, inner_col: str) -> DataFrame:
    """Rows of ``outer`` for which ``outer_col NOT IN (SELECT inner_col FROM inner)`` is true.

    SQL semantics: one NULL in the inner column makes the test unknown for every
    row, so nothing qualifies; an empty inner side qualifies every row, NULL
    outer values included; otherwise a NULL outer value is unknown. Spark plans
    a literal NOT IN as a null-aware anti join that must broadcast the inner
    side. Here the NULL case is decided first and the rest is an ordinary anti
    join, which can shuffle when the inner side is large.
    """
    keys = inner.select(F.col(inner_col).alias("__k"))
    if has_null(keys, "__k"):
        return outer.where(F.lit(False))
    inner_empty = keys.limit(1).count() == 0
    if inner_empty:
        return outer
    return outer.where(F.col(outer_col).isNotNull()).join(
        keys.distinct(), F.col(outer_col) == F.col("__k"), "left_anti"
    )


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when ``a`` and ``b`` differ, a NULL on one side only counting as different."""
    return ~a.eqNullSafe(b)
