"""Reports over the staff tables: joins, subqueries, aggregates, windows and top-k.

Every function takes DataFrames and returns a lazy DataFrame. Filters are
written so that they reach the Parquet scan, joins leave it to Spark whether a
side is small enough to broadcast, per-key picks keep one row per key before the
shuffle (a limited ``row_number`` window), and windows over a department run over
per-salary counts, so a hot key never sits whole in one task.

The ``*_SQL`` constants state what each report returns, in plain SQL over the
stored tables with the parameters the packaged jobs use; tests run them on
DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import as_date, between_dates, in_year, month_start
from staffline.functions.text import certification_items, has_item
from staffline.plans.joins import not_in
from staffline.plans.latest import pick_per_key
from staffline.plans.spread import spread_by
from staffline.sources.schemas import MONEY, STAFF_TABLES

SHIFT_TYPES = ("morning", "evening", "night")


def _dept_of_contracts(contracts: DataFrame, employee: DataFrame, *emp_cols: str) -> DataFrame:
    """Contracts with their employee's department; contracts of unknown employees dropped."""
    return contracts.join(employee.select("employee_id", "department_id", *emp_cols), "employee_id")


# ---------------------------------------------------------------- projections


def birthdays_in_month(employee: DataFrame, month: int = 12) -> DataFrame:
    """Employees born in ``month`` of any year, with day and year of birth."""
    if not 1 <= month <= 12:
        raise ValueError("month must be 1 to 12")
    d = F.col("birth_date")
    return employee.where(F.month(d) == month).select(
        "employee_id", "full_name",
        F.dayofmonth(d).alias("birth_day"), F.year(d).alias("birth_year"),
    )


BIRTHDAYS_IN_DECEMBER_SQL = """
SELECT employee_id, full_name, CAST(day(birth_date) AS INTEGER) AS birth_day,
       CAST(year(birth_date) AS INTEGER) AS birth_year
FROM employee WHERE month(birth_date) = 12
"""


# ---------------------------------------------------------------- joins


def employee_directory(employee: DataFrame, department: DataFrame, job_role: DataFrame) -> DataFrame:
    """Every employee with department and role names; a missing name is NULL."""
    return (
        employee.select("employee_id", "full_name", "department_id", "role_id")
        .join(department, "department_id", "left")
        .join(job_role, "role_id", "left")
        .select("employee_id", "full_name", "department_name", "role_name")
    )


EMPLOYEE_DIRECTORY_SQL = """
SELECT e.employee_id, e.full_name, d.department_name, r.role_name
FROM employee e LEFT JOIN department d USING (department_id)
LEFT JOIN job_role r USING (role_id)
"""


def latest_contracts(contracts: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each employee's latest contract (greatest start_date, then contract_id).

    With ``as_of``, only contracts starting on or before it are considered: the
    contract in force on that date.
    """
    if as_of is not None:
        contracts = contracts.where(F.col("start_date") <= F.lit(as_date(as_of)))
    return pick_per_key(
        contracts.where(F.col("start_date").isNotNull()),
        ["employee_id"], ["start_date", "contract_id"], ["salary", "certifications"],
    )


def employee_profile(employee: DataFrame, department: DataFrame, job_role: DataFrame,
                     contracts: DataFrame, employee_ids: Iterable[int] | None = None) -> DataFrame:
    """Employee details with pay and terms of the latest contract, future ones included."""
    if employee_ids is not None:
        employee = employee.where(F.col("employee_id").isin(list(employee_ids)))
    latest = latest_contracts(contracts)
    return (
        employee.join(department, "department_id", "left")
        .join(job_role, "role_id", "left")
        .join(latest, "employee_id", "left")
        .select("employee_id", "full_name", "department_name", "role_name", "phone",
                "birth_date", "salary", "start_date", "certifications")
    )


EMPLOYEE_PROFILE_SQL = """
WITH latest AS (
  SELECT employee_id, salary, start_date, certifications FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id
                                 ORDER BY start_date DESC, contract_id DESC) AS rn
    FROM employee_contract) WHERE rn = 1)
SELECT e.employee_id, e.full_name, d.department_name, r.role_name, e.phone, e.birth_date,
       l.salary, l.start_date, l.certifications
FROM employee e LEFT JOIN department d USING (department_id)
LEFT JOIN job_role r USING (role_id) LEFT JOIN latest l USING (employee_id)
"""


def salary_above_dept_avg_subquery(contracts: DataFrame, employee: DataFrame) -> DataFrame:
    """Contracts paid above their department's mean salary: correlated subquery form.

    The mean is taken on a widened decimal so it is not rounded to six places;
    Spark decorrelates the subquery into one aggregate per department and a join.
    """
    spark = contracts.sparkSession
    return spark.sql(
        """
        WITH cd AS (
          SELECT c.employee_id, e.full_name, e.department_id, c.contract_id, c.salary
          FROM {contracts} c JOIN {employee} e ON c.employee_id = e.employee_id)
        SELECT o.employee_id, o.full_name, o.department_id, o.contract_id, o.salary
        FROM cd o
        WHERE o.salary > (SELECT avg(CAST(i.salary AS DECIMAL(26,16)))
                          FROM cd i WHERE i.department_id = o.department_id)
        """,
        contracts=contracts, employee=employee,
    )


def _above_group_mean(cd: DataFrame, group: list[str]) -> DataFrame:
    """Rows of ``cd`` whose salary is above the exact mean salary of their ``group``.

    The window sums run over salary counts per (group, salary) rather than over
    every row, so a group holding a large share of the rows never sits whole in
    one task. The test ``salary * count > sum`` is exact. It gives one threshold
    per group, the lowest salary above the mean, which is joined back to the rows.
    """
    counted = cd.where(F.col("salary").isNotNull()).groupBy(*group, "salary").agg(
        F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*group)
    thresholds = (
        counted.withColumn("__sum", F.sum(F.col("salary") * F.col("__c")).over(w))
        .withColumn("__n", F.sum("__c").over(w))
        .where(F.col("salary") * F.col("__n") > F.col("__sum"))
        .groupBy(*group).agg(F.min("salary").alias("__least"))
    )
    return cd.join(thresholds, group).where(F.col("salary") >= F.col("__least")).drop("__least")


def salary_above_dept_avg_window(contracts: DataFrame, employee: DataFrame) -> DataFrame:
    """Contracts paid above their department's mean salary, with a window over the department.

    See ``_above_group_mean``: the window runs over per-(department, salary)
    counts, so no department sits whole in one task.
    """
    cd = _dept_of_contracts(contracts, employee, "full_name")
    return _above_group_mean(cd, ["department_id"]).select(
        "employee_id", "full_name", "department_id", "contract_id", "salary")


def salary_above_role_avg(contracts: DataFrame, employee: DataFrame) -> DataFrame:
    """Contracts paid above the mean salary of their employee's department and role.

    Contracts are placed by the employee's current department and role; contracts
    of unknown employees are ignored. A pay-equity view one level finer than the
    department mean.
    """
    cd = _dept_of_contracts(contracts, employee, "full_name", "role_id")
    return _above_group_mean(cd, ["department_id", "role_id"]).select(
        "employee_id", "full_name", "department_id", "role_id", "contract_id", "salary")


SALARY_ABOVE_ROLE_AVG_SQL = """
WITH cd AS (
  SELECT c.employee_id, e.full_name, e.department_id, e.role_id, c.contract_id, c.salary
  FROM employee_contract c JOIN employee e USING (employee_id)),
agg AS (SELECT department_id, role_id, sum(salary) AS s, count(salary) AS n
        FROM cd GROUP BY department_id, role_id)
SELECT cd.employee_id, cd.full_name, cd.department_id, cd.role_id, cd.contract_id, cd.salary
FROM cd JOIN agg USING (department_id, role_id) WHERE cd.salary * agg.n > agg.s
"""


SALARY_ABOVE_DEPT_AVG_SQL = """
WITH cd AS (
  SELECT c.employee_id, e.full_name, e.department_id, c.contract_id, c.salary
  FROM employee_contract c JOIN employee e USING (employee_id)),
agg AS (SELECT department_id, sum(salary) AS s, count(salary) AS n FROM cd GROUP BY department_id)
SELECT cd.employee_id, cd.full_name, cd.department_id, cd.contract_id, cd.salary
FROM cd JOIN agg USING (department_id) WHERE cd.salary * agg.n > agg.s
"""


def _assigned_on(assignments: DataFrame, on_date: dt.date | str) -> DataFrame:
    return assignments.where(F.col("work_date") == F.lit(as_date(on_date)))


def available_employees_not_in(employee: DataFrame, assignments: DataFrame,
                               on_date: dt.date | str) -> DataFrame:
    """Employees with no assignment on a date, NOT IN semantics: one NULL empties the result."""
    busy = _assigned_on(assignments, on_date).select("employee_id")
    return not_in(employee, "employee_id", busy, "employee_id").select("employee_id", "full_name")


def available_employees_not_exists(employee: DataFrame, assignments: DataFrame,
                                   on_date: dt.date | str) -> DataFrame:
    """Employees with no assignment on a date, NOT EXISTS semantics: NULLs match nobody."""
    busy = _assigned_on(assignments, on_date).select("employee_id")
    return employee.join(busy, "employee_id", "left_anti").select("employee_id", "full_name")


AVAILABLE_NOT_IN_ON_2024_01_15_SQL = """
SELECT employee_id, full_name FROM employee
WHERE employee_id NOT IN (SELECT employee_id FROM shift_assignment WHERE work_date = DATE '2024-01-15')
"""

AVAILABLE_NOT_EXISTS_ON_2024_01_15_SQL = """
SELECT employee_id, full_name FROM employee e
WHERE NOT EXISTS (SELECT 1 FROM shift_assignment a
                  WHERE a.employee_id = e.employee_id AND a.work_date = DATE '2024-01-15')
"""


def _early_starters(contracts: DataFrame, before: dt.date | str) -> DataFrame:
    return contracts.where(F.col("start_date") < F.lit(as_date(before))).select("employee_id")


def veteran_employees_join(employee: DataFrame, contracts: DataFrame,
                           departments: Sequence[int] = (1, 2, 3),
                           before: dt.date | str = "2024-01-01") -> DataFrame:
    """Employees of chosen departments with a contract before a cutoff: join form.

    A semi join keeps each employee once however many early contracts they have.
    """
    chosen = employee.where(F.col("department_id").isin(list(departments)))
    return chosen.join(_early_starters(contracts, before), "employee_id", "left_semi").select(
        "employee_id", "full_name", "department_id")


def veteran_employees_intersect(employee: DataFrame, contracts: DataFrame,
                                departments: Sequence[int] = (1, 2, 3),
                                before: dt.date | str = "2024-01-01") -> DataFrame:
    """The same employees as the intersection of two employee sets."""
    cols = ["employee_id", "full_name", "department_id"]
    in_departments = employee.where(F.col("department_id").isin(list(departments))).select(*cols)
    started_early = employee.join(_early_starters(contracts, before), "employee_id", "left_semi")
    return in_departments.intersect(started_early.select(*cols))


VETERAN_EMPLOYEES_SQL = """
SELECT employee_id, full_name, department_id FROM employee
WHERE department_id IN (1, 2, 3)
INTERSECT
SELECT e.employee_id, e.full_name, e.department_id FROM employee e
JOIN employee_contract c USING (employee_id) WHERE c.start_date < DATE '2024-01-01'
"""


def departments_without_office(department: DataFrame, office: DataFrame) -> DataFrame:
    """Departments that no office row names."""
    return department.join(office.select("department_id"), "department_id", "left_anti").select(
        "department_id", "department_name")


DEPARTMENTS_WITHOUT_OFFICE_SQL = """
SELECT d.department_id, d.department_name FROM department d
LEFT JOIN office o USING (department_id) WHERE o.office_id IS NULL AND o.department_id IS NULL
"""


def employees_without_contract(employee: DataFrame, contracts: DataFrame) -> DataFrame:
    """Employees named by no contract, future ones included."""
    return employee.join(contracts.select("employee_id"), "employee_id", "left_anti").select(
        "employee_id", "full_name", "department_id")


EMPLOYEES_WITHOUT_CONTRACT_SQL = """
SELECT employee_id, full_name, department_id FROM employee e
WHERE NOT EXISTS (SELECT 1 FROM employee_contract c WHERE c.employee_id = e.employee_id)
"""


def inactive_employees(employee: DataFrame, assignments: DataFrame,
                       from_date: dt.date | str = "2024-01-01",
                       to_date: dt.date | str = "2024-12-31") -> DataFrame:
    """Employees with no assignment in a date range, both ends included."""
    worked = assignments.where(between_dates("work_date", from_date, to_date)).select("employee_id")
    return employee.join(worked, "employee_id", "left_anti").select(
        "employee_id", "full_name", "department_id")


INACTIVE_EMPLOYEES_2024_SQL = """
SELECT employee_id, full_name, department_id FROM employee e
WHERE NOT EXISTS (SELECT 1 FROM shift_assignment a WHERE a.employee_id = e.employee_id
                  AND a.work_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
"""


# ---------------------------------------------------------------- aggregates


def _role_counts(employee: DataFrame) -> DataFrame:
    return employee.groupBy("department_id").agg(F.count_distinct("role_id").alias("role_count"))


def role_diversity_having(employee: DataFrame, department: DataFrame, more_than: int = 1) -> DataFrame:
    """Departments whose employees hold more than ``more_than`` distinct roles (HAVING form)."""
    counted = _role_counts(employee).where(F.col("role_count") > more_than)
    return counted.join(department, "department_id", "left").select(
        "department_id", "department_name", "role_count")


def role_diversity_derived(employee: DataFrame, department: DataFrame, more_than: int = 1) -> DataFrame:
    """The same departments, counting in a derived table and filtering outside it."""
    return employee.sparkSession.sql(
        """
        SELECT t.department_id, d.department_name, t.role_count
        FROM (SELECT department_id, count(DISTINCT role_id) AS role_count
              FROM {employee} GROUP BY department_id) t
        LEFT JOIN {department} d ON d.department_id = t.department_id
        WHERE t.role_count > :more_than
        """,
        args={"more_than": more_than}, employee=employee, department=department,
    )


ROLE_DIVERSITY_SQL = """
SELECT e.department_id, d.department_name, count(DISTINCT e.role_id) AS role_count
FROM employee e LEFT JOIN department d USING (department_id)
GROUP BY e.department_id, d.department_name HAVING count(DISTINCT e.role_id) > 1
"""


def department_salary_budget(contracts: DataFrame, employee: DataFrame, department: DataFrame,
                             year: int = 2024) -> DataFrame:
    """Salary total and distinct headcount per department for contracts starting in ``year``.

    Largest total first, ties by department id. The year is a date range, so it
    reaches the Parquet reader as pushed filters.
    """
    in_year_contracts = contracts.where(in_year("start_date", year)).select("employee_id", "salary")
    totals = (
        _dept_of_contracts(in_year_contracts, employee)
        .groupBy("department_id")
        .agg(F.sum("salary").cast("decimal(22,2)").alias("total_salary"),
             F.count_distinct("employee_id").alias("employee_count"))
    )
    return (
        totals.join(department, "department_id", "left")
        .select("department_id", "department_name", "total_salary", "employee_count")
        .orderBy(F.desc("total_salary"), F.asc("department_id"))
    )


DEPARTMENT_SALARY_BUDGET_2024_SQL = """
SELECT e.department_id, d.department_name, CAST(sum(c.salary) AS DECIMAL(22,2)) AS total_salary,
       count(DISTINCT c.employee_id) AS employee_count
FROM employee_contract c JOIN employee e USING (employee_id)
LEFT JOIN department d ON d.department_id = e.department_id
WHERE c.start_date >= DATE '2024-01-01' AND c.start_date < DATE '2025-01-01'
GROUP BY e.department_id, d.department_name
ORDER BY total_salary DESC, e.department_id
"""


def salary_budget_by_year(contracts: DataFrame, employee: DataFrame) -> DataFrame:
    """Salary total and distinct headcount per department and start year, all years at once."""
    return (
        _dept_of_contracts(contracts.select("employee_id", "salary", "start_date"), employee)
        .groupBy("department_id", F.year("start_date").alias("start_year"))
        .agg(F.sum("salary").cast("decimal(22,2)").alias("total_salary"),
             F.count_distinct("employee_id").alias("employee_count"))
    )


SALARY_BUDGET_BY_YEAR_SQL = """
SELECT e.department_id, CAST(year(c.start_date) AS INTEGER) AS start_year,
       CAST(sum(c.salary) AS DECIMAL(22,2)) AS total_salary,
       count(DISTINCT c.employee_id) AS employee_count
FROM employee_contract c JOIN employee e USING (employee_id)
GROUP BY e.department_id, year(c.start_date)
"""


def weekly_roster(assignments: DataFrame, shift: DataFrame, week_start: dt.date | str) -> DataFrame:
    """Who works each shift type on each day of a week, per assigned department.

    Repeats are removed before the lists are built, so each list holds distinct
    ascending employee ids and is empty when nobody works that shift. A day whose
    assignments name only unknown shifts still has its row.
    """
    first = as_date(week_start)
    week = (
        assignments.where(between_dates("work_date", first, first + dt.timedelta(days=6))
                          & F.col("employee_id").isNotNull())
        .join(shift, "shift_id", "left")
        .select(F.col("assigned_department_id").alias("department_id"), "work_date",
                "shift_type", "employee_id")
        .distinct()
    )
    lists = [
        F.sort_array(F.collect_list(F.when(F.col("shift_type") == t, F.col("employee_id")))).alias(t)
        for t in SHIFT_TYPES
    ]
    return week.groupBy("department_id", "work_date").agg(*lists)


WEEKLY_ROSTER_2024_01_14_SQL = """
WITH w AS (
  SELECT DISTINCT a.assigned_department_id AS department_id, a.work_date, s.shift_type, a.employee_id
  FROM shift_assignment a LEFT JOIN shift s USING (shift_id)
  WHERE a.employee_id IS NOT NULL
    AND a.work_date BETWEEN DATE '2024-01-14' AND DATE '2024-01-20')
SELECT department_id, work_date,
  coalesce(list_sort(list(employee_id) FILTER (WHERE shift_type = 'morning')), []::BIGINT[]) AS morning,
  coalesce(list_sort(list(employee_id) FILTER (WHERE shift_type = 'evening')), []::BIGINT[]) AS evening,
  coalesce(list_sort(list(employee_id) FILTER (WHERE shift_type = 'night')), []::BIGINT[]) AS night
FROM w GROUP BY department_id, work_date
"""


def table_row_counts(tables: dict[str, DataFrame],
                     names: Sequence[str] = STAFF_TABLES) -> DataFrame:
    """Row count of every staff table, as stored."""
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in STAFF_TABLES
)


def top_active_employees(assignments: DataFrame, employee: DataFrame, year: int = 2024,
                         min_shifts: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` employees with most shift rows in ``year``, at least ``min_shifts`` each.

    Ranked by count descending, then employee id; the sort and limit run as one
    top-k step that keeps only ``k`` rows per task.
    """
    counts = (
        assignments.where(in_year("work_date", year) & F.col("employee_id").isNotNull())
        .groupBy("employee_id").agg(F.count(F.lit(1)).alias("shift_count"))
        .where(F.col("shift_count") >= min_shifts)
    )
    return (
        counts.join(employee.select("employee_id", "full_name"), "employee_id")
        .select("employee_id", "full_name", "shift_count")
        .orderBy(F.desc("shift_count"), F.asc("employee_id"))
        .limit(k)
    )


TOP_ACTIVE_EMPLOYEES_2024_SQL = """
SELECT a.employee_id, e.full_name, count(*) AS shift_count
FROM shift_assignment a JOIN employee e USING (employee_id)
WHERE a.work_date >= DATE '2024-01-01' AND a.work_date < DATE '2025-01-01'
GROUP BY a.employee_id, e.full_name HAVING count(*) >= 5
ORDER BY shift_count DESC, a.employee_id LIMIT 10
"""


def department_headcount_by_role(employee: DataFrame, job_role: DataFrame) -> DataFrame:
    """Employee rows per department and role, with the role's name."""
    counts = employee.groupBy("department_id", "role_id").agg(F.count(F.lit(1)).alias("employees"))
    return counts.join(job_role, "role_id", "left").select(
        "department_id", "role_id", "role_name", "employees")


DEPARTMENT_HEADCOUNT_BY_ROLE_SQL = """
SELECT e.department_id, e.role_id, r.role_name, count(*) AS employees
FROM employee e LEFT JOIN job_role r USING (role_id)
GROUP BY e.department_id, e.role_id, r.role_name
"""


def shift_coverage_daily(assignments: DataFrame) -> DataFrame:
    """Distinct employees and assignment rows per assigned department, day and shift."""
    return assignments.groupBy(
        F.col("assigned_department_id").alias("department_id"), "work_date", "shift_id"
    ).agg(F.count_distinct("employee_id").alias("headcount"),
          F.count(F.lit(1)).alias("assignment_rows"))


SHIFT_COVERAGE_DAILY_SQL = """
SELECT assigned_department_id AS department_id, work_date, shift_id,
       count(DISTINCT employee_id) AS headcount, count(*) AS assignment_rows
FROM shift_assignment GROUP BY assigned_department_id, work_date, shift_id
"""


def workload_by_role_month(assignments: DataFrame, employee: DataFrame, job_role: DataFrame) -> DataFrame:
    """Shift rows and distinct employees per current role and calendar month."""
    worked = assignments.select("employee_id", "work_date").join(
        employee.select("employee_id", "role_id"), "employee_id")
    counts = worked.groupBy("role_id", month_start("work_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shifts"), F.count_distinct("employee_id").alias("employees"))
    return counts.join(job_role, "role_id", "left").select(
        "role_id", "role_name", "month", "shifts", "employees")


WORKLOAD_BY_ROLE_MONTH_SQL = """
SELECT e.role_id, r.role_name, CAST(date_trunc('month', a.work_date) AS DATE) AS month,
       count(*) AS shifts, count(DISTINCT a.employee_id) AS employees
FROM shift_assignment a JOIN employee e USING (employee_id)
LEFT JOIN job_role r ON r.role_id = e.role_id
GROUP BY e.role_id, r.role_name, date_trunc('month', a.work_date)
"""


def night_shift_share(assignments: DataFrame, shift: DataFrame) -> DataFrame:
    """Share of each employee's distinct worked shifts that are night shifts."""
    worked = assignments.where(F.col("employee_id").isNotNull()).select("employee_id", "shift_id", "work_date")
    distinct_shifts = (
        spread_by(assignments, worked, "employee_id").distinct()
        .join(shift, "shift_id", "left")
    )
    is_night = (F.col("shift_type") == "night").cast("long")
    return (
        distinct_shifts.groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("total_shifts"),
             F.coalesce(F.sum(is_night), F.lit(0)).cast("long").alias("night_shifts"))
        .withColumn("night_share", F.col("night_shifts").cast("double") / F.col("total_shifts"))
    )


NIGHT_SHIFT_SHARE_SQL = """
WITH d AS (SELECT DISTINCT employee_id, shift_id, work_date FROM shift_assignment
           WHERE employee_id IS NOT NULL)
SELECT d.employee_id, count(*) AS total_shifts,
       CAST(count(*) FILTER (WHERE s.shift_type = 'night') AS BIGINT) AS night_shifts,
       CAST(count(*) FILTER (WHERE s.shift_type = 'night') AS DOUBLE) / count(*) AS night_share
FROM d LEFT JOIN shift s USING (shift_id) GROUP BY d.employee_id
"""


def double_booked_employees(assignments: DataFrame) -> DataFrame:
    """Employee days with two or more different shifts."""
    booked = assignments.where(F.col("employee_id").isNotNull()).select("employee_id", "work_date", "shift_id")
    return (
        spread_by(assignments, booked, "employee_id")
        .groupBy("employee_id", "work_date")
        .agg(F.count_distinct("shift_id").alias("shift_count"),
             F.count(F.lit(1)).alias("assignment_count"))
        .where(F.col("shift_count") >= 2)
    )


DOUBLE_BOOKED_EMPLOYEES_SQL = """
SELECT employee_id, work_date, count(DISTINCT shift_id) AS shift_count, count(*) AS assignment_count
FROM shift_assignment WHERE employee_id IS NOT NULL
GROUP BY employee_id, work_date HAVING count(DISTINCT shift_id) >= 2
"""


def certification_coverage(employee: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per department: employees, those holding any certification, those holding first aid."""
    items = certification_items("certifications")
    per_employee = (
        contracts.select("employee_id", items.alias("items"))
        .groupBy("employee_id")
        .agg(F.max(F.size("items") > 0).alias("certified"),
             F.max(has_item(F.col("items"), "first aid")).alias("first_aid"))
    )
    flagged = employee.select("employee_id", "department_id").join(per_employee, "employee_id", "left")
    return flagged.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count(F.when(F.col("certified"), 1)).alias("certified_employees"),
        F.count(F.when(F.col("first_aid"), 1)).alias("first_aid_employees"),
    )


CERTIFICATION_COVERAGE_SQL = r"""
WITH items AS (
  SELECT c.employee_id, regexp_replace(u.item, '^\s+|\s+$', '', 'g') AS item
  FROM employee_contract c, unnest(string_split(c.certifications, ';')) AS u(item)
  WHERE c.certifications IS NOT NULL),
flags AS (
  SELECT employee_id, bool_or(item <> '') AS certified,
         bool_or(lower(item) = 'first aid') AS first_aid
  FROM items GROUP BY employee_id)
SELECT e.department_id, count(*) AS employees,
       count(*) FILTER (WHERE f.certified) AS certified_employees,
       count(*) FILTER (WHERE f.first_aid) AS first_aid_employees
FROM employee e LEFT JOIN flags f USING (employee_id) GROUP BY e.department_id
"""


def salary_percentiles_by_department(contracts: DataFrame, employee: DataFrame,
                                     quantiles: Sequence[tuple[str, int]] = (
                                         ("p25", 25), ("p50", 50), ("p75", 75))) -> DataFrame:
    """Exact salary quantiles per department: the smallest salary with at least p*n at or below it.

    Salaries are first counted per (department, salary), so the ordered window
    runs over distinct salaries only, never over every contract of a large
    department. The rank test ``100 * cumulative >= pct * n`` is integer-exact.
    """
    counted = (
        _dept_of_contracts(contracts.select("employee_id", "salary"), employee)
        .where(F.col("salary").isNotNull())
        .groupBy("department_id", "salary").agg(F.count(F.lit(1)).alias("__c"))
    )
    by_salary = Window.partitionBy("department_id").orderBy("salary").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("__cum", F.sum("__c").over(by_salary)).withColumn(
        "__n", F.sum("__c").over(Window.partitionBy("department_id")))
    picks = [
        F.min(F.when(F.col("__cum") * 100 >= F.col("__n") * pct, F.col("salary"))).alias(name)
        for name, pct in quantiles
    ]
    return cum.groupBy("department_id").agg(F.max("__n").alias("contract_count"), *picks)


SALARY_QUARTILES_BY_DEPARTMENT_SQL = """
WITH c AS (SELECT e.department_id, c.salary FROM employee_contract c JOIN employee e USING (employee_id)
           WHERE c.salary IS NOT NULL),
s AS (SELECT department_id, salary, count(*) AS k FROM c GROUP BY department_id, salary),
cum AS (SELECT department_id, salary,
          sum(k) OVER (PARTITION BY department_id ORDER BY salary) AS cum,
          sum(k) OVER (PARTITION BY department_id) AS n FROM s)
SELECT department_id, CAST(max(n) AS BIGINT) AS contract_count,
       min(salary) FILTER (WHERE cum * 100 >= n * 25) AS p25,
       min(salary) FILTER (WHERE cum * 100 >= n * 50) AS p50,
       min(salary) FILTER (WHERE cum * 100 >= n * 75) AS p75
FROM cum GROUP BY department_id
"""


def approx_salary_quantiles(contracts: DataFrame, employee: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of salaries per department, one pass.

    ``percentile_approx`` keeps a mergeable sketch per department, so it
    combines partially before the shuffle; its rank error is ``1/accuracy``.
    """
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (
        _dept_of_contracts(contracts.select("employee_id", "salary"), employee)
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("contract_count"), q.alias("__q"))
        .select("department_id", "contract_count",
                F.col("__q")[0].cast(MONEY).alias("p50"), F.col("__q")[1].cast(MONEY).alias("p90"))
    )


def approx_distinct_workers_per_day(assignments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employees per work day, with a HyperLogLog++ sketch."""
    return assignments.groupBy("work_date").agg(
        F.approx_count_distinct("employee_id", rsd).alias("workers"))


def employee_year_summary(employee: DataFrame, department: DataFrame, job_role: DataFrame,
                          contracts: DataFrame, assignments: DataFrame, year: int = 2024) -> DataFrame:
    """One wide row per employee: names, pay at year end, shifts and last day worked in ``year``."""
    year_end = latest_contracts(contracts, dt.date(year, 12, 31)).select(
        "employee_id", F.col("salary").alias("year_end_salary"))
    worked = (
        assignments.where(in_year("work_date", year) & F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("shifts"), F.max("work_date").alias("last_work_date"))
    )
    return (
        employee.join(department, "department_id", "left")
        .join(job_role, "role_id", "left")
        .join(year_end, "employee_id", "left")
        .join(worked, "employee_id", "left")
        .select("employee_id", "full_name", "department_name", "role_name", "year_end_salary",
                F.coalesce("shifts", F.lit(0)).alias("shifts"), "last_work_date")
    )


EMPLOYEE_YEAR_SUMMARY_2024_SQL = """
WITH ye AS (
  SELECT employee_id, salary FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, contract_id DESC) rn
    FROM employee_contract WHERE start_date <= DATE '2024-12-31') WHERE rn = 1),
w AS (SELECT employee_id, count(*) AS shifts, max(work_date) AS last_work_date
      FROM shift_assignment WHERE work_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      GROUP BY employee_id)
SELECT e.employee_id, e.full_name, d.department_name, r.role_name, ye.salary AS year_end_salary,
       coalesce(w.shifts, 0) AS shifts, w.last_work_date
FROM employee e LEFT JOIN department d USING (department_id) LEFT JOIN job_role r USING (role_id)
LEFT JOIN ye USING (employee_id) LEFT JOIN w USING (employee_id)
"""

