"""Latest and earliest row per key.

``row_number() == 1`` over the key, ordered by the ordering columns, is planned
with a partial group limit before the shuffle: each map task forwards at most
one row per key, so a key holding a large share of the rows is reduced before
it reaches one task, and whole rows travel without packing them into structs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 payload: Sequence[str], latest: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the greatest (or least) ``order`` columns.

    Returns ``keys`` plus ``order`` and ``payload`` columns of the chosen row.
    NULL ordering values sort below all others.
    """
    sort = [F.col(c).desc_nulls_last() if latest else F.col(c).asc_nulls_last() for c in order]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort))
    return df.select(*keys, *order, *payload, rank.alias("__rank")).where(
        F.col("__rank") == 1).drop("__rank")
