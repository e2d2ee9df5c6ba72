"""Previewing, discarding and publishing a change to a table.

A change is a function from a DataFrame to a DataFrame. It can be previewed as
a key-by-key diff, discarded when implausible (the stored data is never
touched), or published: checked, written to a new folder, and read back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.money import plus, times
from staffline.session import path_exists
from staffline.sources.tables import read_path

Change = Callable[[DataFrame], DataFrame]
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ColumnChange:
    """A change that gives columns new values row by row; it adds and removes no row."""

    values: dict[str, Column]

    def __call__(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.values)


def salary_times(factor: Decimal | int | str) -> ColumnChange:
    """The change that multiplies every salary by ``factor``, kept in ``decimal(12,2)``."""
    return ColumnChange({"salary": times(F.col("salary"), factor)})


def salary_plus(amount: Decimal | int | str) -> ColumnChange:
    """The change that adds ``amount`` to every salary."""
    return ColumnChange({"salary": plus(F.col("salary"), amount)})


def _any_differs(compare: Sequence[str]) -> Column:
    differs = F.lit(False)
    for c in compare:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return differs


def _old_and_new(compare: Sequence[str]) -> list[str]:
    return [x for c in compare for x in (f"old_{c}", f"new_{c}")]


def preview_change(original: DataFrame, change: Change, key: str = "contract_id",
                   compare: Sequence[str] = ("salary",)) -> DataFrame:
    """Rows a change would update, insert or delete, with old and new values.

    Rows are matched on ``key``; a row is updated when any ``compare`` column
    differs, NULL-safe. Nothing is written. A ``ColumnChange`` is previewed in one
    pass over the table, without a join.
    """
    if isinstance(change, ColumnChange):
        both = original.select(key, *[F.col(c).alias(f"old_{c}") for c in compare],
                               *[change.values.get(c, F.col(c)).alias(f"new_{c}") for c in compare])
        return both.where(_any_differs(compare)).select(
            key, F.lit("updated").alias("change_type"), *_old_and_new(compare))
    before = original.select(key, *[F.col(c).alias(f"old_{c}") for c in compare]).withColumn(
        "__old", F.lit(True))
    after = change(original).select(key, *[F.col(c).alias(f"new_{c}") for c in compare]).withColumn(
        "__new", F.lit(True))
    both = before.join(after, key, "full_outer")
    kind = (
        F.when(F.col("__old").isNull(), "inserted")
        .when(F.col("__new").isNull(), "deleted")
        .when(_any_differs(compare), "updated")
    )
    return both.withColumn("change_type", kind).where(F.col("change_type").isNotNull()).select(
        key, "change_type", *_old_and_new(compare))


PREVIEW_SALARY_TIMES_TEN_SQL = """
SELECT contract_id, 'updated' AS change_type, salary AS old_salary,
       CAST(salary * 10 AS DECIMAL(12,2)) AS new_salary
FROM employee_contract WHERE salary IS DISTINCT FROM CAST(salary * 10 AS DECIMAL(12,2))
"""


def discard_change(original: DataFrame, change: Change, reject_if: Column) -> DataFrame:
    """The changed table, or the original if any changed row meets ``reject_if``.

    Only the verdict reaches the driver; nothing is written either way.
    """
    changed = change(original)
    if changed.where(reject_if).limit(1).count():
        return original
    return changed


DISCARD_SALARY_TIMES_TEN_SQL = """
SELECT * FROM employee_contract
WHERE EXISTS (SELECT 1 FROM employee_contract WHERE CAST(salary * 10 AS DECIMAL(12,2)) > 100000.00)
UNION ALL
SELECT contract_id, employee_id, CAST(salary * 10 AS DECIMAL(12,2)), start_date, certifications
FROM employee_contract
WHERE NOT EXISTS (SELECT 1 FROM employee_contract WHERE CAST(salary * 10 AS DECIMAL(12,2)) > 100000.00)
"""


class PublishRefused(ValueError):
    """The target folder exists, or the changed table breaks a key or required column."""


def check_publishable(df: DataFrame, key: str, required: Sequence[str]) -> None:
    """Raise ``PublishRefused`` if ``key`` is NULL or repeated or a required column is NULL."""
    missing = F.lit(False)
    for c in (key, *required):
        missing = missing | F.col(c).isNull()
    if df.where(missing).limit(1).count():
        raise PublishRefused(f"a key or required column ({key}, {', '.join(required)}) is NULL")
    if df.groupBy(key).count().where(F.col("count") > 1).limit(1).count():
        raise PublishRefused(f"{key} is not unique")


def publish_change(spark: SparkSession, original: DataFrame, change: Change, path: str,
                   name: str = "employee_contract", key: str = "contract_id",
                   required: Sequence[str] = ("employee_id", "salary", "start_date")) -> DataFrame:
    """Apply a change, check it, save it to a new folder and return the saved table read back."""
    if path_exists(spark, path):
        raise PublishRefused(f"target folder exists: {path}")
    changed = change(original)
    check_publishable(changed, key, required)
    changed.write.mode("errorifexists").parquet(path)
    return read_path(spark, path, name)


PUBLISH_SALARY_PLUS_100_SQL = """
SELECT contract_id, employee_id, CAST(salary + 100.00 AS DECIMAL(12,2)) AS salary, start_date, certifications
FROM employee_contract
"""


def verify_published(spark: SparkSession, expected: DataFrame, path: str,
                     name: str = "employee_contract") -> DataFrame:
    """Compare a saved folder, read afresh, with the expected rows as multisets.

    Both sides are tagged and grouped on all columns in one shuffle, which
    counts the copies of each distinct row on each side.
    """
    saved = read_path(spark, path, name)
    cols = saved.columns
    tagged = saved.select(*cols, F.lit(1).alias("__s"), F.lit(0).alias("__e")).unionByName(
        expected.select(*cols, F.lit(0).alias("__s"), F.lit(1).alias("__e")))
    per_row = tagged.groupBy(*cols).agg(F.sum("__s").alias("s"), F.sum("__e").alias("e"))
    return per_row.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.greatest(F.col("e") - F.col("s"), F.lit(0))), F.lit(0)).cast("long")
        .alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("s") - F.col("e"), F.lit(0))), F.lit(0)).cast("long")
        .alias("unexpected_rows"),
    )


VERIFY_PUBLISHED_MATCH_SQL = """
SELECT count(*) AS row_count, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS unexpected_rows
FROM employee_contract
"""


class TransactionCheckFailed(RuntimeError):
    """A step of the salary change scenario did not behave as required."""


def salary_change_transaction(spark: SparkSession, contracts: DataFrame, path: str) -> DataFrame:
    """Preview salaries times ten, discard it if implausible, publish plus 100, confirm.

    The preview runs in full: it counts the rows that would change and looks for a
    new salary above 100,000. Nothing of it is written. The raise of 100 applies to
    the stored salaries either way. Returns the published table read back; fails if
    that differs from the expected rows.
    """
    preview = preview_change(contracts, salary_times(10)).agg(
        F.count("*").alias("rows"), F.max("new_salary").alias("highest")).first()
    if preview.highest is not None and preview.highest <= Decimal("100000.00"):
        log.info("ten times the salary looks plausible for all %d rows, but was only a preview", preview.rows)
    saved = publish_change(spark, contracts, salary_plus(100), path)
    check = verify_published(spark, salary_plus(100)(contracts), path).first()
    if check.missing_rows or check.unexpected_rows:
        raise TransactionCheckFailed(f"published table differs: {check}")
    return saved
