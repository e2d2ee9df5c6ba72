"""Time-ordered views of contracts and assignments: as-of picks, tenure, trends, streaks.

As-of questions ("the contract in force on a date") keep one row per employee
with a limited ``row_number`` window, which trims each key before the shuffle.
Where a row needs its neighbour (salary changes), one window per employee finds
it: an employee has a few dozen contracts at most, however large the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.dates import as_date, month_starts
from staffline.operators.reports import latest_contracts
from staffline.plans.latest import pick_per_key
from staffline.plans.spread import spread_by

def contract_history(contracts: DataFrame) -> DataFrame:
    """Each contract with the previous contract's salary and the exact change."""
    in_order = Window.partitionBy("employee_id").orderBy("start_date", "contract_id")
    return contracts.withColumn("previous_salary", F.lag("salary").over(in_order)).select(
        "employee_id", "contract_id", "start_date", "salary", "previous_salary",
        (F.col("salary") - F.col("previous_salary")).alias("salary_change"))


CONTRACT_HISTORY_SQL = """
SELECT employee_id, contract_id, start_date, salary,
       lag(salary) OVER w AS previous_salary,
       CAST(salary - lag(salary) OVER w AS DECIMAL(13,2)) AS salary_change
FROM employee_contract WINDOW w AS (PARTITION BY employee_id ORDER BY start_date, contract_id)
"""


def current_contract_asof(contracts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each employee's contract in force on ``as_of``; later-starting contracts ignored."""
    return latest_contracts(contracts, as_of).select("employee_id", "contract_id", "salary", "start_date")


CURRENT_CONTRACT_ON_2024_06_30_SQL = """
SELECT employee_id, contract_id, salary, start_date FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, contract_id DESC) rn
  FROM employee_contract WHERE start_date <= DATE '2024-06-30') WHERE rn = 1
"""


def employee_tenure(contracts: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Days since the first contract start and contracts started so far, on ``as_of``."""
    day = F.lit(as_date(as_of))
    return (
        contracts.where(F.col("start_date") <= day)
        .groupBy("employee_id")
        .agg(F.min("start_date").alias("first_start_date"), F.count(F.lit(1)).alias("contract_count"))
        .select("employee_id", "first_start_date",
                F.datediff(day, F.col("first_start_date")).alias("tenure_days"), "contract_count")
    )


EMPLOYEE_TENURE_ON_2024_06_30_SQL = """
SELECT employee_id, min(start_date) AS first_start_date,
       CAST(DATE '2024-06-30' - min(start_date) AS INTEGER) AS tenure_days, count(*) AS contract_count
FROM employee_contract WHERE start_date <= DATE '2024-06-30' GROUP BY employee_id
"""


def salary_growth_per_employee(contracts: DataFrame) -> DataFrame:
    """First and last salary, total growth and number of raises per employee.

    Neighbours come from one window per employee; the totals reuse its partitioning.
    """
    in_order = Window.partitionBy("employee_id").orderBy("start_date", "contract_id")
    placed = (contracts.withColumn("__prev", F.lag("salary").over(in_order))
              .withColumn("__first", F.row_number().over(in_order) == 1)
              .withColumn("__last", F.lead("contract_id").over(in_order).isNull()))
    return placed.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("contract_count"),
        F.max(F.when(F.col("__first"), F.col("salary"))).alias("first_salary"),
        F.max(F.when(F.col("__last"), F.col("salary"))).alias("last_salary"),
        F.count(F.when(F.col("salary") > F.col("__prev"), 1)).alias("raise_count"),
    ).select("employee_id", "contract_count", "first_salary", "last_salary",
             (F.col("last_salary") - F.col("first_salary")).alias("growth"), "raise_count")


SALARY_GROWTH_PER_EMPLOYEE_SQL = """
WITH o AS (
  SELECT employee_id, salary,
         row_number() OVER (PARTITION BY employee_id ORDER BY start_date, contract_id) AS rn_first,
         row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, contract_id DESC) AS rn_last,
         CASE WHEN salary > lag(salary) OVER (PARTITION BY employee_id ORDER BY start_date, contract_id)
              THEN 1 ELSE 0 END AS r
  FROM employee_contract)
SELECT employee_id, count(*) AS contract_count,
       max(salary) FILTER (WHERE rn_first = 1) AS first_salary,
       max(salary) FILTER (WHERE rn_last = 1) AS last_salary,
       CAST(max(salary) FILTER (WHERE rn_last = 1) - max(salary) FILTER (WHERE rn_first = 1)
            AS DECIMAL(13,2)) AS growth,
       CAST(sum(r) AS BIGINT) AS raise_count
FROM o GROUP BY employee_id
"""


def _first_month_on_or_after(d: F.Column) -> F.Column:
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))


def _last_month_before(d: F.Column) -> F.Column:
    return F.when(F.dayofmonth(d) == 1, F.add_months(d, -1)).otherwise(F.trunc(d, "month"))


def monthly_payroll_by_department(contracts: DataFrame, employee: DataFrame,
                                  year: int = 2024) -> DataFrame:
    """Payroll and headcount per department on the first day of each month of ``year``.

    Each contract is in force from its start until the next contract of the same
    employee starts, so it expands only to the month-firsts in that span rather
    than being compared with every month. The window that finds the next start
    runs over one row per employee and start day.
    """
    jan, dec = dt.date(year, 1, 1), dt.date(year, 12, 1)
    started = contracts.where(F.col("start_date") <= F.lit(dec))
    # Of several contracts starting the same day only the last can ever be in force.
    last_of_day = pick_per_key(started, ["employee_id", "start_date"], ["contract_id"], ["salary"])
    nxt = F.lead("start_date").over(Window.partitionBy("employee_id").orderBy("start_date"))
    spans = (
        last_of_day.select("employee_id", "start_date", "salary", nxt.alias("__next"))
        .select("employee_id", "salary",
                F.greatest(F.lit(jan), _first_month_on_or_after(F.col("start_date"))).alias("__lo"),
                F.least(F.lit(dec), F.coalesce(_last_month_before(F.col("__next")), F.lit(dec))).alias("__hi"))
        .where(F.col("__lo") <= F.col("__hi"))
    )
    months = spans.select(
        "employee_id", "salary",
        F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (
        months.join(employee.select("employee_id", "department_id"), "employee_id")
        .groupBy("department_id", "month")
        .agg(F.sum("salary").cast("decimal(22,2)").alias("payroll"),
             F.count(F.lit(1)).alias("headcount"))
    )


MONTHLY_PAYROLL_2024_SQL = """
WITH m AS (SELECT CAST(d AS DATE) AS month FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
f AS (
  SELECT m.month, c.employee_id, c.salary,
         row_number() OVER (PARTITION BY m.month, c.employee_id
                            ORDER BY c.start_date DESC, c.contract_id DESC) AS rn
  FROM m JOIN employee_contract c ON c.start_date <= m.month)
SELECT e.department_id, f.month, CAST(sum(f.salary) AS DECIMAL(22,2)) AS payroll, count(*) AS headcount
FROM f JOIN employee e USING (employee_id) WHERE f.rn = 1 GROUP BY e.department_id, f.month
"""


def headcount_trend_monthly(contracts: DataFrame, first_month: dt.date | str = "2020-01-01",
                            last_month: dt.date | str = "2026-08-01") -> DataFrame:
    """Employees hired by each month's first day and new hires in each month.

    A hire date is an employee's earliest contract start. Hires are counted per
    month, then summed over the calendar, which has one row per month only.
    """
    spark: SparkSession = contracts.sparkSession
    first, last = as_date(first_month).replace(day=1), as_date(last_month).replace(day=1)
    hires = contracts.where(F.col("start_date").isNotNull()).groupBy("employee_id").agg(
        F.min("start_date").alias("hired"))
    counted_from = hires.select(
        F.greatest(F.lit(first), _first_month_on_or_after(F.col("hired"))).alias("month")
    ).where(F.col("month") <= F.lit(last)).groupBy("month").agg(F.count(F.lit(1)).alias("__joined"))
    new = hires.select(F.trunc("hired", "month").alias("month")).where(
        (F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last))
    ).groupBy("month").agg(F.count(F.lit(1)).alias("new_hires"))
    calendar = spark.createDataFrame([(m,) for m in month_starts(first, last)], "month date")
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(F.broadcast(counted_from), "month", "left")
        .join(F.broadcast(new), "month", "left")
        .select("month",
                F.sum(F.coalesce("__joined", F.lit(0))).over(running).cast("long").alias("headcount"),
                F.coalesce("new_hires", F.lit(0)).alias("new_hires"))
    )


HEADCOUNT_TREND_MONTHLY_SQL = """
WITH h AS (SELECT employee_id, min(start_date) AS hired FROM employee_contract GROUP BY employee_id),
m AS (SELECT CAST(d AS DATE) AS month FROM range(DATE '2020-01-01', DATE '2026-09-01', INTERVAL 1 MONTH) t(d))
SELECT m.month,
       (SELECT count(*) FROM h WHERE h.hired <= m.month) AS headcount,
       (SELECT count(*) FROM h WHERE date_trunc('month', h.hired) = m.month) AS new_hires
FROM m
"""


def longest_work_streak(assignments: DataFrame) -> DataFrame:
    """Longest run of consecutive worked days per employee; the earliest on ties.

    Days are made distinct first, so each employee's window holds at most one
    row per calendar day. Consecutive days share ``work_date - row_number``.
    """
    worked = assignments.where(F.col("employee_id").isNotNull()).select("employee_id", "work_date")
    days = spread_by(assignments, worked, "employee_id").distinct()
    rank = F.row_number().over(Window.partitionBy("employee_id").orderBy("work_date"))
    runs = (
        days.withColumn("__island", F.date_sub(F.col("work_date"), rank))
        .groupBy("employee_id", "__island")
        .agg(F.count(F.lit(1)).alias("__len"), F.min("work_date").alias("__s"),
             F.max("work_date").alias("__e"))
    )
    longest_first = Window.partitionBy("employee_id").orderBy(F.desc("__len"), F.asc("__s"))
    best = runs.withColumn("__rank", F.row_number().over(longest_first)).where(F.col("__rank") == 1)
    return best.select("employee_id", F.col("__len").cast("int").alias("streak_days"),
                       F.col("__s").alias("streak_start"), F.col("__e").alias("streak_end"))


LONGEST_WORK_STREAK_SQL = """
WITH d AS (SELECT DISTINCT employee_id, work_date FROM shift_assignment WHERE employee_id IS NOT NULL),
g AS (SELECT employee_id, work_date,
             work_date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY work_date) AS INTEGER) AS isl
      FROM d),
r AS (SELECT employee_id, count(*) AS len, min(work_date) AS s, max(work_date) AS e
      FROM g GROUP BY employee_id, isl),
b AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY len DESC, s) AS rn FROM r)
SELECT employee_id, CAST(len AS INTEGER) AS streak_days, s AS streak_start, e AS streak_end
FROM b WHERE rn = 1
"""


def assignments_before_first_contract(assignments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Shifts worked before the employee's first contract, or by employees without one."""
    first = contracts.groupBy("employee_id").agg(F.min("start_date").alias("first_start_date"))
    return (
        assignments.where(F.col("employee_id").isNotNull())
        .select("assignment_id", "employee_id", "work_date")
        .join(first, "employee_id", "left")
        .where(F.col("first_start_date").isNull() | (F.col("work_date") < F.col("first_start_date")))
        .select("assignment_id", "employee_id", "work_date", "first_start_date")
    )


ASSIGNMENTS_BEFORE_FIRST_CONTRACT_SQL = """
WITH f AS (SELECT employee_id, min(start_date) AS first_start_date FROM employee_contract GROUP BY employee_id)
SELECT a.assignment_id, a.employee_id, a.work_date, f.first_start_date
FROM shift_assignment a LEFT JOIN f USING (employee_id)
WHERE a.employee_id IS NOT NULL AND (f.first_start_date IS NULL OR a.work_date < f.first_start_date)
"""


def contract_gaps(contracts: DataFrame, ends: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contracts that had run out on days their employee worked, with those days.

    A contract is in force until the employee's next one starts, and an earlier one
    never resumes. It has run out after its end date, if it has one.
    """
    in_order = Window.partitionBy("employee_id").orderBy("start_date", "contract_id")
    following = F.lead("start_date").over(in_order)
    run_out = (
        contracts.select("contract_id", "employee_id", "start_date", following.alias("next_start_date"))
        # Of contracts with the same start, only the last is ever in force.
        .where(F.col("next_start_date").isNull() | (F.col("next_start_date") > F.col("start_date")))
        .join(ends.where(F.col("end_date").isNotNull()), "contract_id")
    )
    days = assignments.where(F.col("employee_id").isNotNull()).select("employee_id", "work_date").distinct()
    uncovered = (
        (F.col("work_date") >= F.col("start_date")) & (F.col("work_date") > F.col("end_date"))
        & (F.col("next_start_date").isNull() | (F.col("work_date") < F.col("next_start_date")))
    )
    return run_out.join(days, "employee_id").where(uncovered).groupBy(
        "contract_id", "employee_id", "end_date", "next_start_date").agg(
        F.count(F.lit(1)).alias("uncovered_days"), F.min("work_date").alias("first_uncovered_date"),
        F.max("work_date").alias("last_uncovered_date"))


CONTRACT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT employee_id, work_date FROM shift_assignment WHERE employee_id IS NOT NULL),
f AS (SELECT d.work_date, c.*, row_number() OVER (PARTITION BY d.employee_id, d.work_date
             ORDER BY c.start_date DESC, c.contract_id DESC) AS rn
      FROM d JOIN employee_contract c ON c.employee_id = d.employee_id AND c.start_date <= d.work_date)
SELECT f.contract_id, f.employee_id, e.end_date,
       (SELECT min(n.start_date) FROM employee_contract n
        WHERE n.employee_id = f.employee_id AND n.start_date > f.start_date) AS next_start_date,
       count(*) AS uncovered_days, min(f.work_date) AS first_uncovered_date, max(f.work_date) AS last_uncovered_date
FROM f JOIN contract_end e USING (contract_id)
WHERE f.rn = 1 AND e.end_date < f.work_date
GROUP BY f.contract_id, f.employee_id, f.start_date, e.end_date
"""
