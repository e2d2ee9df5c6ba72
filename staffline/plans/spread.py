"""Partitions that hold a bounded number of rows, however large the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PARTITION = 250_000


def spread_by(table: DataFrame, df: DataFrame, *keys: str) -> DataFrame:
    """``df``, derived from the stored ``table``, dealt by ``keys`` to as many partitions as the table's rows need.

    Groupings and windows by ``keys`` or more columns then run without another
    shuffle, and what one of their tasks holds does not grow with the table.
    Counting a stored table reads only its files' metadata.
    """
    return df.repartition(max(1, -(-table.count() // ROWS_PER_PARTITION)), *keys)
