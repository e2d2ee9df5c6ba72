"""Every version of each employee's record, with the period in which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.feed import (
    _CLEAN_SQL,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_VALUES,
    clean_changes,
    ids_in_use,
    named_employee_ids,
)

# Sorts before the day of any change.
BEFORE_ALL_DAYS = -(1 << 31)


def effective_changes(employee: DataFrame, changes: DataFrame, named_ids: DataFrame) -> DataFrame:
    """The changes that alter a record: copies, unknown operations, refused deletes and those of unknown ids left out.

    An id that the employee table lacks is known from its first add on. Deletes
    are refused while ``named_ids`` holds the id.
    """
    valid = clean_changes(changes)
    moment = F.struct("changed_at", "change_id")
    per_id = valid.groupBy("employee_id").agg(
        F.min(F.when(F.col("op") == "add", moment)).alias("__first_add"),
        F.max(F.col("op") == "delete").alias("__deleted"))
    stored = employee.select("employee_id").distinct().withColumn("__stored", F.lit(True))
    used = ids_in_use(per_id.where("__deleted").select("employee_id"), named_ids)
    status = per_id.join(stored, "employee_id", "left").join(used, "employee_id", "left")
    known = F.col("__stored").isNotNull() | (moment >= F.col("__first_add"))
    refused = (F.col("op") == "delete") & F.col("__in_use").isNotNull()
    return valid.join(status, "employee_id").where(known & ~refused).select(*valid.columns)


def employee_history(employee: DataFrame, changes: DataFrame, contracts: DataFrame,
                     assignments: DataFrame) -> DataFrame:
    """All versions of each employee's record, numbered from 1, with ``valid_from`` and ``valid_to``.

    The stored row is the first version, valid since ever (``valid_from`` NULL).
    Each add or edit opens a version and each change closes the one before it; a
    delete opens none. The order in which changes arrive does not matter.

    Versions are numbered within each day of an employee and then across the
    days, so an employee with very many changes is not handled by one task.
    """
    effective = effective_changes(employee, changes, named_employee_ids(contracts, assignments))
    stored = employee.select(*EMPLOYEE_COLUMNS, F.lit(None).cast("timestamp").alias("changed_at"),
                             F.lit(None).cast("long").alias("change_id"), F.lit(True).alias("opens"))
    opening = effective.select(*EMPLOYEE_COLUMNS, "changed_at", "change_id", (F.col("op") != "delete").alias("opens"))
    day = F.coalesce(F.unix_date(F.to_date("changed_at")), F.lit(BEFORE_ALL_DAYS))
    events = stored.unionByName(opening).withColumn("day", day)
    in_day = Window.partitionBy("employee_id", "day").orderBy("changed_at", "change_id")
    numbered = events.withColumns({
        "nth": F.count_if("opens").over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
        "next_in_day": F.lead("changed_at").over(in_day)})
    days = events.groupBy("employee_id", "day").agg(
        F.min("changed_at").alias("first_change"), F.count_if("opens").alias("opened"))
    by_day = Window.partitionBy("employee_id").orderBy("day")
    days = days.select(
        "employee_id", "day", F.lead("first_change").over(by_day).alias("next_day"),
        F.coalesce(F.sum("opened").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return numbered.join(days, ["employee_id", "day"]).where("opens").select(
        "employee_id", (F.col("before") + F.col("nth")).cast("int").alias("version"), *EMPLOYEE_VALUES,
        F.col("changed_at").alias("valid_from"), F.coalesce("next_in_day", "next_day").alias("valid_to"))


def records_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The employee table as it stood at a moment (with a time zone), looked up in its history."""
    moment = F.lit(at)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select(*EMPLOYEE_COLUMNS)


EMPLOYEE_HISTORY_SQL = """
WITH """ + _CLEAN_SQL.replace("{where}", "") + """,
f AS (SELECT employee_id, min((changed_at, change_id)) AS first_add FROM k WHERE op = 'add' GROUP BY employee_id),
x AS (SELECT k.* FROM k LEFT JOIN f USING (employee_id)
      WHERE (employee_id IN (SELECT employee_id FROM employee) OR (changed_at, change_id) >= first_add)
        AND NOT (op = 'delete' AND (employee_id IN (SELECT employee_id FROM employee_contract)
          OR employee_id IN (SELECT employee_id FROM shift_assignment WHERE employee_id IS NOT NULL)))),
e AS (SELECT employee_id, full_name, phone, department_id, role_id, birth_date, changed_at, change_id, op FROM x
      UNION ALL SELECT employee_id, full_name, phone, department_id, role_id, birth_date, NULL, NULL, 'stored'
      FROM employee),
n AS (SELECT *, lead(changed_at) OVER w AS valid_to, count(*) FILTER (WHERE op <> 'delete') OVER w AS version FROM e
      WINDOW w AS (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST))
SELECT employee_id, CAST(version AS INTEGER) AS version, full_name, phone, department_id, role_id, birth_date,
       changed_at AS valid_from, valid_to
FROM n WHERE op <> 'delete'
"""
