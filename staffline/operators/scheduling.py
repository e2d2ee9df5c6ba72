"""Scheduling over shift assignments: weekly load, rest between shifts, empty cells and who could fill them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.text import certification_items, has_item
from staffline.plans.index import dense_index
from staffline.plans.spread import spread_by


def _worked_shifts(assignments: DataFrame) -> DataFrame:
    """Distinct (employee, shift, day) worked, partitioned by employee; repeats and NULL employees dropped."""
    worked = assignments.where(F.col("employee_id").isNotNull()).select("employee_id", "shift_id", "work_date")
    return spread_by(assignments, worked, "employee_id").distinct()


def weekly_overtime(assignments: DataFrame, limit: int = 5) -> DataFrame:
    """Employees booked on more than ``limit`` distinct shifts in a week starting Monday."""
    week = F.date_trunc("week", F.col("work_date")).cast("date")
    return (
        _worked_shifts(assignments)
        .groupBy("employee_id", week.alias("week_start"))
        .agg(F.count(F.lit(1)).alias("shifts"))
        .where(F.col("shifts") > limit)
    )


WEEKLY_OVERTIME_SQL = """
WITH w AS (SELECT DISTINCT employee_id, shift_id, work_date FROM shift_assignment
           WHERE employee_id IS NOT NULL)
SELECT employee_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start, count(*) AS shifts
FROM w GROUP BY employee_id, date_trunc('week', work_date) HAVING count(*) > 5
"""


def short_rest_after_night(assignments: DataFrame, shift: DataFrame) -> DataFrame:
    """Employees who work a night shift and then a morning shift the next day.

    Nights are filed under the day after, where the morning would be, so one
    grouping by employee and day finds both.
    """
    is_night = F.col("shift_type") == "night"
    return (
        assignments.where(F.col("employee_id").isNotNull()).join(shift, "shift_id")
        .where(F.col("shift_type").isin("night", "morning"))
        .groupBy("employee_id", F.when(is_night, F.date_add("work_date", 1)).otherwise(F.col("work_date"))
                 .alias("morning_date"))
        .agg(F.max(is_night).alias("__night"), F.max(~is_night).alias("__morning"))
        .where(F.col("__night") & F.col("__morning"))
        .select("employee_id", F.date_sub("morning_date", 1).alias("night_date"), "morning_date")
    )


SHORT_REST_AFTER_NIGHT_SQL = """
WITH t AS (SELECT DISTINCT a.employee_id, a.work_date, s.shift_type
           FROM shift_assignment a JOIN shift s USING (shift_id) WHERE a.employee_id IS NOT NULL)
SELECT n.employee_id, n.work_date AS night_date, m.work_date AS morning_date
FROM t n JOIN t m ON m.employee_id = n.employee_id AND m.work_date = n.work_date + 1
WHERE n.shift_type = 'night' AND m.shift_type = 'morning'
"""


def roster_gaps(department: DataFrame, shift: DataFrame, assignments: DataFrame,
                calendar: list[dt.date]) -> DataFrame:
    """Cells of department, day and shift on which no employee is booked.

    ``calendar`` lists the days to look at; a day listed twice counts once. Rows
    without an employee book no cell.
    """
    days = F.array(*(F.lit(day) for day in sorted(set(calendar)))).cast("array<date>")
    shifts = shift.agg(F.collect_list("shift_id")).scalar()  # a few values, not a join
    cells = (department.select("department_id", shifts.alias("shifts"))
             .select("department_id", F.explode("shifts").alias("shift_id"))
             .select("department_id", "shift_id", F.explode(days).alias("work_date")))
    booked = assignments.where(F.col("employee_id").isNotNull()).select(
        F.col("assigned_department_id").alias("department_id"), "work_date", "shift_id").distinct()
    return cells.join(booked, ["department_id", "work_date", "shift_id"], "left_anti").select(
        "department_id", "work_date", "shift_id")


ROSTER_GAPS_2024_TO_FEBRUARY_2025_SQL = """
SELECT d.department_id, CAST(c.day AS DATE) AS work_date, s.shift_id
FROM department d, shift s, generate_series(DATE '2024-01-01', DATE '2025-02-28', INTERVAL 1 DAY) c(day)
WHERE NOT EXISTS (SELECT 1 FROM shift_assignment a WHERE a.employee_id IS NOT NULL
  AND a.assigned_department_id = d.department_id AND a.work_date = c.day AND a.shift_id = s.shift_id)
"""


def free_employees(employee: DataFrame, assignments: DataFrame, days: list[dt.date]) -> DataFrame:
    """Employees of each department and day whom no assignment of that day names.

    ``booked_days`` counts the days of the list on which the employee is booked.
    """
    booked = assignments.where(F.col("employee_id").isNotNull() & F.col("work_date").isin(days)).groupBy(
        "employee_id").agg(F.collect_set("work_date").alias("booked"))
    taken = F.coalesce("booked", F.array().cast("array<date>"))
    free = F.array_except(F.array(*map(F.lit, days)), taken)
    return employee.select("employee_id", "department_id").join(booked, "employee_id", "left").select(
        "department_id", "employee_id", F.size(taken).alias("booked_days"), F.explode(free).alias("work_date"))


def plan_weekly_roster(department: DataFrame, shift: DataFrame, employee: DataFrame, assignments: DataFrame,
                       week_start: dt.date) -> DataFrame:
    """Propose a free employee of the department for each empty cell of a week; NULL where nobody is left.

    In each department and day the gaps and the free employees are numbered and
    paired by number, so nobody is asked twice a day and as many gaps are filled as
    possible. Those with the fewest booked days come first; among equals a checksum of
    employee and day decides, which spreads the work and is the same in every run.

    A department has no more gaps a day than there are shifts, so only that many of
    its employees are kept, before they are shuffled.
    """
    days = [week_start + dt.timedelta(days=i) for i in range(7)]
    cell = ["department_id", "work_date"]
    gaps = roster_gaps(department, shift, assignments, days).withColumn(
        "turn", F.row_number().over(Window.partitionBy(*cell).orderBy("shift_id")))
    fairest = Window.partitionBy(*cell).orderBy("booked_days", F.xxhash64("employee_id", "work_date"), "employee_id")
    candidates = free_employees(employee, assignments, days).withColumn("turn", F.row_number().over(fairest)).where(
        F.col("turn") <= shift.count()).select(*cell, "turn", "employee_id")
    return gaps.join(candidates, [*cell, "turn"], "left").select(*cell, "shift_id", "employee_id")


def planned_assignments(plan: DataFrame, assignments: DataFrame) -> DataFrame:
    """The filled cells of a roster plan as new assignments, with ids above all existing ones."""
    highest = assignments.agg(F.coalesce(F.max("assignment_id"), F.lit(0))).scalar()
    filled = plan.where(F.col("employee_id").isNotNull()).withColumn(
        "cell", F.struct("department_id", "work_date", "shift_id"))
    numbers = dense_index(filled, "cell", index_col="number")
    return filled.join(numbers, "cell").select(
        (highest + 1 + F.col("number")).alias("assignment_id"), "employee_id", "shift_id", "work_date",
        F.col("department_id").alias("assigned_department_id"))


def shifts_without_first_aid(assignments: DataFrame, employee: DataFrame, contracts: DataFrame) -> DataFrame:
    """Staffed shifts on which nobody booked is a first-aider, with the department's free first-aiders of that day.

    An employee is a first-aider from the start of the first contract that lists
    first aid. The free ones are those that the department has by that day, a running
    total over its dates, less those that any assignment of the day names.

    Assignments are dealt once, by employee. Both the shifts and the days on which
    first-aiders are busy are worked out there, and only counts travel further.
    """
    certified = contracts.where(has_item(certification_items("certifications"), "first aid")).groupBy("employee_id").agg(
        F.min("start_date").alias("certified_from"))
    homes = certified.join(employee, "employee_id").groupBy("employee_id", "certified_from", "department_id").agg(
        F.count("*").alias("people"))
    # Repeats are dropped in the order that the joins below need, so a task sorts its rows once and hashes none.
    entry = ["employee_id", "assigned_department_id", "work_date", "shift_id"]
    entered = assignments.where(F.col("employee_id").isNotNull()).select(*entry)
    copy = F.row_number().over(Window.partitionBy(*entry).orderBy("employee_id"))
    booked = spread_by(assignments, entered, "employee_id").withColumn("copy", copy).where("copy = 1").drop("copy")
    helps = F.max(F.coalesce(F.col("certified_from") <= F.col("work_date"), F.lit(False))).alias("helps")
    uncovered = booked.join(certified, "employee_id", "left").groupBy(
        F.col("assigned_department_id").alias("department_id"), "work_date", "shift_id").agg(
        F.count("*").alias("employees"), helps).where(~F.col("helps")).drop("helps")

    day = ["department_id", "work_date"]
    joined = homes.groupBy("department_id", F.col("certified_from").alias("work_date")).agg(F.sum("people").alias("joined"))
    # Dates are compared in the aggregate: a filter on them would deal the assignments a second time.
    busy = booked.join(homes, "employee_id").groupBy("employee_id", *day, "people").agg(helps).where("helps").groupBy(
        *day).agg(F.sum("people").alias("busy"))
    dates = Window.partitionBy("department_id").orderBy("work_date")
    there = F.sum("joined").over(dates.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    away = F.sum("busy").over(dates.rangeBetween(Window.currentRow, Window.currentRow))
    free = F.when(F.col("department_id").isNotNull() & F.col("work_date").isNotNull(),
                  F.coalesce(there, F.lit(0)) - F.coalesce(away, F.lit(0))).otherwise(0)
    return uncovered.unionByName(joined, allowMissingColumns=True).unionByName(busy, allowMissingColumns=True).select(
        *day, "shift_id", "employees", free.alias("free_first_aiders")).where(F.col("employees").isNotNull())


SHIFTS_WITHOUT_FIRST_AID_SQL = r"""
WITH f AS (SELECT c.employee_id, min(c.start_date) AS since
           FROM employee_contract c, unnest(string_split(c.certifications, ';')) AS u(item)
           WHERE lower(regexp_replace(u.item, '^\s+|\s+$', '', 'g')) = 'first aid' GROUP BY c.employee_id),
s AS (SELECT a.assigned_department_id AS department_id, a.work_date, a.shift_id, count(DISTINCT a.employee_id) AS employees
      FROM shift_assignment a LEFT JOIN f USING (employee_id) WHERE a.employee_id IS NOT NULL
      GROUP BY ALL HAVING NOT bool_or(coalesce(f.since <= a.work_date, false))),
d AS (SELECT DISTINCT department_id, work_date FROM s),
n AS (SELECT d.department_id, d.work_date, count(*) AS free FROM d JOIN employee e USING (department_id)
      JOIN f ON f.employee_id = e.employee_id AND f.since <= d.work_date
      WHERE NOT EXISTS (SELECT 1 FROM shift_assignment a WHERE a.employee_id = e.employee_id AND a.work_date = d.work_date)
      GROUP BY ALL)
SELECT s.department_id, s.work_date, s.shift_id, s.employees, coalesce(n.free, 0) AS free_first_aiders
FROM s LEFT JOIN n USING (department_id, work_date)
"""
