"""The previous row in a per-key order, without holding a whole key in one task.

A plain ``lag`` over ``PARTITION BY key ORDER BY coarse, fine`` buffers every
row of a key in one task. Here the order is split in two levels: rows are first
ordered within (key, coarse) groups, and each group's last value is carried to
the next group by a window over one row per (key, coarse). For contracts the
coarse column is the start date, so no window holds more than one employee's
contracts of one day, or one row per day of one employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, coarse: str, fine: str, value: str,
                  prev_col: str, has_prev_col: str | None = None) -> DataFrame:
    """Add ``prev_col``: ``value`` of the row just before in (``coarse``, ``fine``) order per ``key``.

    ``has_prev_col``, if given, is true for every row but the first of its key,
    which tells a missing previous row from a previous NULL value. ``fine`` must
    be unique within (``key``, ``coarse``).
    """
    in_group = Window.partitionBy(key, coarse).orderBy(fine)
    rows = (
        df.withColumn("__prev_in", F.lag(value).over(in_group))
        .withColumn("__first_in", F.row_number().over(in_group) == 1)
    )
    groups = df.groupBy(key, coarse).agg(F.max_by(value, fine).alias("__last"))
    by_group = Window.partitionBy(key).orderBy(coarse)
    groups = groups.select(
        key, coarse,
        F.lag("__last").over(by_group).alias("__prev_group"),
        (F.row_number().over(by_group) > 1).alias("__group_has_prev"),
    )
    joined = rows.join(groups, [key, coarse], "left")
    out = joined.withColumn(
        prev_col, F.when(F.col("__first_in"), F.col("__prev_group")).otherwise(F.col("__prev_in")))
    if has_prev_col:
        out = out.withColumn(has_prev_col, ~F.col("__first_in") | F.col("__group_has_prev"))
    return out.drop("__prev_in", "__first_in", "__prev_group", "__group_has_prev")
