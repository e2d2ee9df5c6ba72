"""Shift assignments stored month by month, so that old ones can be dropped without rewriting the others."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import as_date, month_start
from staffline.session import list_folder
from staffline.sources.releases import latest_release, publish
from staffline.sources.schemas import SCHEMAS

TABLE = "shift_assignment"
#: Part that holds the rows without a date, named as Spark names its folder.
UNDATED = "__HIVE_DEFAULT_PARTITION__"


def store_by_month(spark: SparkSession, assignments: DataFrame, store: str) -> None:
    """Write all assignments, each calendar month of their work dates in a folder of its own, and put them in force."""
    base, folder = latest_release(spark, store), f"{store}/{TABLE}/{uuid.uuid4().hex}"
    # Rebalancing brings a month's rows together in files of a good size, over several tasks where it has many.
    assignments.withColumn("month", month_start("work_date")).hint("rebalance", "month").write.partitionBy(
        "month").parquet(folder)
    months = [name for name in list_folder(spark, folder) if name.startswith("month=")]
    publish(spark, store, base, {TABLE: {name.removeprefix("month="): f"{folder}/{name}" for name in months}})


def stored_assignments(spark: SparkSession, store: str) -> DataFrame:
    """The assignments in force of all months."""
    return latest_release(spark, store).read(spark, TABLE, SCHEMAS[TABLE])


def _rows_by_month(spark: SparkSession, parts: dict[str, str]) -> dict[str, int]:
    """Row counts from the file footers alone: no column is read."""
    if not parts:
        return {}
    files = spark.read.schema(SCHEMAS[TABLE]).parquet(*parts.values()).groupBy("_metadata.file_path").count()
    folder = F.substring_index(F.substring_index("file_path", "/", -2), "/", 1)
    counts = dict(files.groupBy(folder).agg(F.sum("count")).collect())
    return {month: counts.get(f"month={month}", 0) for month in parts}


def purge_by_month(spark: SparkSession, store: str, before: dt.date | str = "2024-02-01") -> DataFrame:
    """Delete the assignments dated before a cutoff; return deleted and kept rows per month.

    Months wholly before it are taken off the list of parts. Only the month that the
    cutoff splits is read, and written anew if it loses rows. The others stay as they
    are. The folders that are no longer listed remain, for readers still at work and as a way back.
    """
    cutoff = as_date(before)
    base = latest_release(spark, store)
    parts = base.tables.get(TABLE, {})
    rows = _rows_by_month(spark, parts)
    kept = {month: path for month, path in parts.items() if month == UNDATED or month >= str(cutoff.replace(day=1))}
    left = {month: count if month in kept else 0 for month, count in rows.items()}
    split = str(cutoff.replace(day=1))
    if split in kept and cutoff.day > 1:
        remaining = spark.read.schema(SCHEMAS[TABLE]).parquet(kept[split]).where(F.col("work_date") >= F.lit(cutoff))
        left[split] = remaining.count()
        if left[split] < rows[split]:
            path = f"{store}/{TABLE}/{uuid.uuid4().hex}/month={split}"
            remaining.write.parquet(path)
            kept[split] = path
        if not left[split]:
            del kept[split]
    if kept != parts:
        publish(spark, store, base, {TABLE: kept})
    report = [(None if month == UNDATED else as_date(month), rows[month] - left[month], left[month])
              for month in sorted(rows) if rows[month]]
    return spark.createDataFrame(report, "month date, deleted_rows bigint, kept_rows bigint")


PURGE_BY_MONTH_BEFORE_2024_03_10_SQL = """
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month,
       count(*) FILTER (WHERE work_date < DATE '2024-03-10') AS deleted_rows,
       count(*) FILTER (WHERE work_date >= DATE '2024-03-10') AS kept_rows
FROM shift_assignment GROUP BY date_trunc('month', work_date)
"""
