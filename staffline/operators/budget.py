"""The salary budget per department and year, kept up to date by adding new values and retracting old ones.

Beside the budget a store keeps what each employee brings into each year: the number
and the salary total of their contracts. A change appends its differences to these
entries, reads only the entries of the employees it names, and adds what follows to the budget. So an
employee with several contracts in a year counts once until the last of them is gone,
and one who moves takes all contracts along, without totalling the contracts again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.reports import salary_budget_by_year
from staffline.sources.releases import WHOLE, Release, latest_release, publish

#: Parts in which changed entries are appended before they are folded into one.
MOST_PARTS = 50
TOTAL = "decimal(22,2)"
ENTRY = ["employee_id", "start_year"]
LINE = ["department_id", "start_year"]
BUDGET_SCHEMA = "department_id bigint, start_year int, total_salary decimal(22,2), employee_count bigint"
ENTRY_SCHEMA = "employee_id bigint, start_year int, contracts bigint, salary decimal(22,2)"


def _entries(contracts: DataFrame, sign: int = 1) -> DataFrame:
    """What contracts bring into each year per employee; with ``sign`` -1, what they took along."""
    return contracts.groupBy("employee_id", F.year("start_date").alias("start_year")).agg(
        (sign * F.count("*")).alias("contracts"), (sign * F.sum("salary")).cast(TOTAL).alias("salary"))


def _summed(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*ENTRY).agg(F.sum("contracts").alias("contracts"), F.sum("salary").cast(TOTAL).alias("salary"))


def start_budget(spark: SparkSession, contracts: DataFrame, employee: DataFrame, store: str) -> None:
    """Save the budget of the tables as they are, with the entries that later changes need."""
    _save(spark, store, latest_release(spark, store), _entries(contracts), salary_budget_by_year(contracts, employee), {})


def saved_budget(spark: SparkSession, store: str) -> DataFrame:
    """The budget in force."""
    return latest_release(spark, store).read(spark, "budget", BUDGET_SCHEMA)


def change_contracts(spark: SparkSession, store: str, employee: DataFrame, removed: DataFrame | None = None,
                     added: DataFrame | None = None) -> None:
    """Bring the budget up to date after contracts were removed or added; a changed one is both."""
    parts = [_entries(rows, sign) for rows, sign in ((removed, -1), (added, 1)) if rows is not None]
    change = _summed(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))
    base = latest_release(spark, store)
    held = _summed(_stored_entries(spark, base).join(change, ENTRY, "left_semi")).select(
        *ENTRY, F.col("contracts").alias("held"))
    held_before = F.coalesce("held", F.lit(0))
    people = ((held_before + F.col("contracts")) > 0).cast("long") - (held_before > 0).cast("long")
    lines = change.join(held, ENTRY, "left").join(employee.select("employee_id", "department_id"), "employee_id").select(
        *LINE, F.col("salary").alias("total_salary"), people.alias("employee_count"))
    entries = base.tables["budget_entries"]
    if len(entries) >= MOST_PARTS:
        change, entries = _summed(_stored_entries(spark, base).unionByName(change)), {}
    _save(spark, store, base, change, _changed_budget(spark, base, lines), entries)


def move_employees(spark: SparkSession, store: str, moves: DataFrame) -> None:
    """Bring the budget up to date after employees changed department (see ``feed.department_changes``)."""
    base = latest_release(spark, store)
    held = _summed(_stored_entries(spark, base).join(moves, "employee_id", "left_semi")).where("contracts > 0")
    lines = held.join(moves, "employee_id").select(
        *LINE, (F.col("salary") * F.col("change")).cast(TOTAL).alias("total_salary"),
        F.col("change").cast("long").alias("employee_count"))
    _save(spark, store, base, None, _changed_budget(spark, base, lines), base.tables["budget_entries"])


def _stored_entries(spark: SparkSession, base: Release) -> DataFrame:
    return base.read(spark, "budget_entries", ENTRY_SCHEMA)


def _changed_budget(spark: SparkSession, base: Release, lines: DataFrame) -> DataFrame:
    """The budget with the changes of its lines added; a line without employees is gone."""
    return base.read(spark, "budget", BUDGET_SCHEMA).unionByName(lines).groupBy(*LINE).agg(
        F.sum("total_salary").cast(TOTAL).alias("total_salary"), F.sum("employee_count").alias("employee_count")).where(
        "employee_count > 0")


def _save(spark: SparkSession, store: str, base: Release, change: DataFrame | None, budget: DataFrame,
          entries: dict[str, str]) -> None:
    """Append the changed entries and put the new budget in force, together."""
    name = uuid.uuid4().hex
    budget.write.parquet(f"{store}/budget/{name}")
    if change is not None:
        change.write.parquet(f"{store}/budget_entries/{name}")
        entries = {**entries, name: f"{store}/budget_entries/{name}"}
    publish(spark, store, base, {"budget": {WHOLE: f"{store}/budget/{name}"}, "budget_entries": entries})
