"""Row and schema changes that return the whole resulting table.

Parquet tables have no in-place UPDATE or DELETE, so each change is a function
from the current table to the new one; the input is never modified. Deletes
keep rows whose condition is NULL, as SQL ``DELETE ... WHERE`` does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

from staffline.functions.dates import as_date
from staffline.functions.money import raised_by_percent
from staffline.plans.joins import not_in
from staffline.sources.schemas import dependents

ASSIGNMENT_TRIPLE = ("employee_id", "shift_id", "work_date")


def update_where(df: DataFrame, condition: Column, **new_values: Column) -> DataFrame:
    """Set columns to new values on rows where ``condition`` is true; other rows unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    return df.select(*[
        F.when(hit, new_values[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in new_values else F.col(c)
        for c in df.columns
    ])


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def raise_veteran_salaries(contracts: DataFrame, employee: DataFrame, percent: Decimal | int = 10,
                           departments: Sequence[int] = (1, 2, 3),
                           before: dt.date | str = "2024-01-01") -> DataFrame:
    """Raise salaries by ``percent`` on contracts started before ``before`` in chosen departments."""
    eligible = (
        employee.where(F.col("department_id").isin(list(departments)))
        .select("employee_id").distinct().withColumn("__hit", F.lit(True))
    )
    joined = contracts.join(eligible, "employee_id", "left")
    hit = F.col("__hit") & (F.col("start_date") < F.lit(as_date(before)))
    return update_where(joined, hit, salary=raised_by_percent(F.col("salary"), percent)).select(
        *contracts.columns)


RAISE_VETERAN_SALARIES_SQL = """
SELECT c.contract_id, c.employee_id,
       CASE WHEN c.start_date < DATE '2024-01-01'
             AND c.employee_id IN (SELECT employee_id FROM employee WHERE department_id IN (1, 2, 3))
            THEN CAST(round(c.salary * 1.10, 2) AS DECIMAL(12,2)) ELSE c.salary END AS salary,
       c.start_date, c.certifications
FROM employee_contract c
"""


class RoleLookupError(ValueError):
    """A role name matched more than one role, or the target role matched none."""


def _role_ids(job_role: DataFrame, name: str) -> list[int]:
    rows = job_role.where(F.col("role_name") == F.lit(name)).select("role_id").limit(2).collect()
    return [r.role_id for r in rows]


def promote_role(employee: DataFrame, job_role: DataFrame, department: int = 5,
                 from_role: str = "Junior Assistant", to_role: str = "Senior Keeper") -> DataFrame:
    """Move a department's employees from one role to another, both named exactly."""
    src, dst = _role_ids(job_role, from_role), _role_ids(job_role, to_role)
    if len(src) > 1 or len(dst) > 1:
        raise RoleLookupError("a role name matches more than one role")
    if not dst:
        raise RoleLookupError(f"no role named {to_role!r}")
    if not src:
        return employee
    hit = (F.col("department_id") == F.lit(department)) & (F.col("role_id") == F.lit(src[0]))
    return update_where(employee, hit, role_id=F.lit(dst[0]))


PROMOTE_ROLE_SQL = """
SELECT employee_id, full_name, phone, department_id,
       CASE WHEN department_id = 5
             AND role_id = (SELECT role_id FROM job_role WHERE role_name = 'Junior Assistant')
            THEN (SELECT role_id FROM job_role WHERE role_name = 'Senior Keeper') ELSE role_id END AS role_id,
       birth_date
FROM employee
"""


def relocate_offices(office: DataFrame, department: int = 1,
                     location: str = "North Wing - Level 2") -> DataFrame:
    """Give every office of ``department`` the new location."""
    return update_where(office, F.col("department_id") == F.lit(department),
                        office_location=F.lit(location))


RELOCATE_OFFICES_SQL = """
SELECT office_id, department_id,
       CASE WHEN department_id = 1 THEN 'North Wing - Level 2' ELSE office_location END AS office_location
FROM office
"""


def purge_old_assignments(assignments: DataFrame, before: dt.date | str = "2024-02-01") -> DataFrame:
    """Delete assignments dated strictly before the cutoff."""
    return delete_where(assignments, F.col("work_date") < F.lit(as_date(before)))


PURGE_OLD_ASSIGNMENTS_SQL = """
SELECT * FROM shift_assignment WHERE NOT coalesce(work_date < DATE '2024-02-01', false)
"""


def purge_unused_roles(job_role: DataFrame, employee: DataFrame) -> DataFrame:
    """Delete roles whose id is NOT IN the employees' role ids (SQL NULL semantics)."""
    unused = not_in(job_role, "role_id", employee, "role_id").select("role_id")
    if job_role.where(F.col("role_id").isNull()).limit(1).count():
        # A NULL role id is deleted only when NOT IN is true for it: no employees at all.
        if employee.limit(1).count() == 0:
            return job_role.where(F.lit(False))
    return job_role.join(unused, "role_id", "left_anti")


PURGE_UNUSED_ROLES_SQL = """
SELECT * FROM job_role WHERE NOT coalesce(role_id NOT IN (SELECT role_id FROM employee), false)
"""


def is_future_contract(after: dt.date | str = "2026-03-17") -> Column:
    """Whether a contract starts strictly after ``after``."""
    return F.col("start_date") > F.lit(as_date(after))


def purge_future_contracts(contracts: DataFrame, after: dt.date | str = "2026-03-17") -> DataFrame:
    """Delete contracts starting strictly after ``after``."""
    return delete_where(contracts, is_future_contract(after))


PURGE_FUTURE_CONTRACTS_SQL = """
SELECT * FROM employee_contract WHERE NOT coalesce(start_date > DATE '2026-03-17', false)
"""


def dedupe_assignments(assignments: DataFrame) -> DataFrame:
    """Keep the lowest assignment id per (employee, shift, day); NULL employees all kept.

    A hash aggregate picks the survivor, combining repeats before the shuffle; no
    row is sorted.
    """
    kept = assignments.where(F.col("employee_id").isNotNull()).groupBy(*ASSIGNMENT_TRIPLE).agg(
        F.min_by("assigned_department_id", "assignment_id").alias("assigned_department_id"),
        F.min("assignment_id").alias("assignment_id"))
    unkeyed = assignments.where(F.col("employee_id").isNull())
    return kept.select(*assignments.columns).unionByName(unkeyed)


DEDUPE_ASSIGNMENTS_SQL = """
SELECT assignment_id, employee_id, shift_id, work_date, assigned_department_id FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id, shift_id, work_date ORDER BY assignment_id) AS rn
  FROM shift_assignment WHERE employee_id IS NOT NULL) WHERE rn = 1
UNION ALL SELECT * FROM shift_assignment WHERE employee_id IS NULL
"""


def truncate_cascade(tables: dict[str, DataFrame], names: Sequence[str]) -> dict[str, DataFrame]:
    """Empty the named tables and all that depend on them; schemas are kept."""
    emptied = set(dependents(list(names)))
    return {n: (df.where(F.lit(False)) if n in emptied else df) for n, df in tables.items()}


TRUNCATE_JOB_ROLE_COUNTS_SQL = """
SELECT 'department' AS table_name, count(*) AS row_count FROM department
UNION ALL SELECT 'job_role', CAST(0 AS BIGINT)
UNION ALL SELECT 'office', count(*) FROM office
UNION ALL SELECT 'shift', count(*) FROM shift
UNION ALL SELECT 'employee', CAST(0 AS BIGINT)
UNION ALL SELECT 'employee_contract', CAST(0 AS BIGINT)
UNION ALL SELECT 'shift_assignment', CAST(0 AS BIGINT)
"""


def add_column(df: DataFrame, name: str, dtype: DataType) -> DataFrame:
    """Add a NULL column at the end unless the table already has it."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def add_birth_date(employee: DataFrame) -> DataFrame:
    """Add the nullable ``birth_date`` column to the employee table."""
    return add_column(employee, "birth_date", DateType())


def add_office_location(office: DataFrame) -> DataFrame:
    """Add the nullable ``office_location`` column to the office table."""
    return add_column(office, "office_location", StringType())


def default_start_date(rows: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """Fill a missing contract start date with ``today`` (the current date if not given).

    Only NULL start dates are filled; no other column changes.
    """
    fill = F.current_date() if today is None else F.lit(as_date(today))
    if "start_date" not in rows.columns:
        return rows.withColumn("start_date", fill)
    return rows.withColumn("start_date", F.coalesce(F.col("start_date"), fill))


DEFAULT_START_DATE_2026_03_17_SQL = """
SELECT submission_id, contract_id, employee_id, salary,
       coalesce(start_date, DATE '2026-03-17') AS start_date, certifications
FROM contract_submission
"""
