"""Maintenance of the staff tables as a whole: the yearly series of changes, and merging of repeated roles.

Both write their tables to new folders and put them in force together (see
``sources.releases``), so readers never see some tables changed and others not.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.text import strip_space
from staffline.operators import changes
from staffline.operators.publish import salary_plus
from staffline.operators.quality import check_min_salary
from staffline.sources.backup import backup_tables, per_table
from staffline.sources.releases import WHOLE, Release, latest_release, publish
from staffline.sources.schemas import SCHEMAS, STAFF_TABLES

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Step:
    """A change to one table, made on the tables as earlier steps left them.

    ``touched`` selects the rows that an update applies to; a deletion has none.
    """

    operation: str
    table: str
    apply: Callable[[Tables], DataFrame]
    touched: Callable[[Tables], DataFrame] | None = None


def veteran_contracts(t: Tables) -> DataFrame:
    """The contracts that ``raise_veteran_salaries`` raises."""
    veterans = t["employee"].where(F.col("department_id").isin(1, 2, 3))
    return t["employee_contract"].where("start_date < DATE '2024-01-01'").join(veterans, "employee_id", "left_semi")


def _promoted_employees(t: Tables) -> DataFrame:
    junior = t["job_role"].where("role_name = 'Junior Assistant'")
    return t["employee"].where("department_id = 5").join(junior, "role_id", "left_semi")


#: The yearly series: a raise, a promotion, a move, then the removal of what is out of date, and a bonus for all.
YEARLY_STEPS = (
    Step("raise_veteran_salaries", "employee_contract",
         lambda t: changes.raise_veteran_salaries(t["employee_contract"], t["employee"]), veteran_contracts),
    Step("promote_role", "employee", lambda t: changes.promote_role(t["employee"], t["job_role"]), _promoted_employees),
    Step("relocate_offices", "office", lambda t: changes.relocate_offices(t["office"]),
         lambda t: t["office"].where("department_id = 1")),
    Step("purge_old_assignments", "shift_assignment", lambda t: changes.purge_old_assignments(t["shift_assignment"])),
    Step("purge_unused_roles", "job_role", lambda t: changes.purge_unused_roles(t["job_role"], t["employee"])),
    Step("purge_future_contracts", "employee_contract",
         lambda t: changes.purge_future_contracts(t["employee_contract"])),
    Step("dedupe_assignments", "shift_assignment", lambda t: changes.dedupe_assignments(t["shift_assignment"])),
    Step("add_bonus", "employee_contract", lambda t: salary_plus(100)(t["employee_contract"]),
         lambda t: t["employee_contract"]),
)


def _publish_tables(spark: SparkSession, tables: Tables, store: str, before_release: Callable[[Tables], None]) -> Release:
    """Write the tables, run ``before_release`` on the written ones, then put them in force together."""
    base, folder = latest_release(spark, store), f"{store}/tables/{uuid.uuid4().hex}"
    parts = {name: {WHOLE: f"{folder}/{name}"} for name in tables}
    per_table(lambda name: tables[name].write.parquet(parts[name][WHOLE]), tables)
    before_release({name: spark.read.schema(SCHEMAS[name]).parquet(parts[name][WHOLE]) for name in tables})
    return publish(spark, store, base, parts)


def run_staff_changes(spark: SparkSession, tables: Tables, store: str, output: str,
                      steps: tuple[Step, ...] = YEARLY_STEPS) -> DataFrame:
    """Make a series of changes in order, publish all seven tables together and report what each step did.

    The new tables are put in force in ``store``. Under ``output``, a new folder, go
    their backup (``backup``) and the contracts still paid below the minimum
    salary (``below_minimum_salary``). Publishing comes last: if anything fails, the
    tables in force before stay so. The given tables are never altered.

    Returns per step the rows that it applied to, even where a new value equals the
    old one, and the rows of its table afterwards.
    """
    now, rows, report = dict(tables), {}, []
    for number, step in enumerate(steps, 1):
        before = rows.get(step.table)
        if before is None:
            before = now[step.table].count()
        affected = step.touched(now).count() if step.touched else None
        now[step.table] = step.apply(now)
        rows[step.table] = before if step.touched else now[step.table].count()
        report.append((number, step.operation, step.table,
                       before - rows[step.table] if affected is None else affected, rows[step.table]))

    def secure(published: Tables) -> None:
        check_min_salary(published["employee_contract"]).write.parquet(f"{output}/below_minimum_salary")
        backup_tables(spark, published, f"{output}/backup")

    _publish_tables(spark, {name: now[name] for name in STAFF_TABLES}, store, secure)
    return spark.createDataFrame(
        report, "step int, operation string, table_name string, affected_rows bigint, row_count bigint")


STAFF_CHANGES_SQL = """
WITH e AS (SELECT * REPLACE (CASE WHEN department_id = 5
                                   AND role_id = (SELECT role_id FROM job_role WHERE role_name = 'Junior Assistant')
                             THEN (SELECT role_id FROM job_role WHERE role_name = 'Senior Keeper')
                             ELSE role_id END AS role_id) FROM employee),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE work_date >= DATE '2024-02-01') AS kept FROM shift_assignment),
d AS (SELECT count(*) FILTER (WHERE employee_id IS NULL) + count(DISTINCT CASE WHEN employee_id IS NOT NULL
             THEN (employee_id, shift_id, work_date) END) AS kept
      FROM shift_assignment WHERE work_date >= DATE '2024-02-01'),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE start_date <= DATE '2026-03-17') AS kept,
             count(*) FILTER (WHERE start_date < DATE '2024-01-01' AND employee_id IN
               (SELECT employee_id FROM employee WHERE department_id IN (1, 2, 3))) AS raised FROM employee_contract),
r AS (SELECT count(*) AS n, count(*) FILTER (WHERE role_id IN (SELECT role_id FROM e)) AS kept FROM job_role)
SELECT CAST(1 AS INTEGER) AS step, 'raise_veteran_salaries' AS operation, 'employee_contract' AS table_name,
       raised AS affected_rows, n AS row_count FROM c
UNION ALL SELECT 2, 'promote_role', 'employee', count(*) FILTER (WHERE department_id = 5 AND role_id =
  (SELECT role_id FROM job_role WHERE role_name = 'Junior Assistant')), count(*) FROM employee
UNION ALL SELECT 3, 'relocate_offices', 'office', count(*) FILTER (WHERE department_id = 1), count(*) FROM office
UNION ALL SELECT 4, 'purge_old_assignments', 'shift_assignment', n - kept, kept FROM a
UNION ALL SELECT 5, 'purge_unused_roles', 'job_role', n - kept, kept FROM r
UNION ALL SELECT 6, 'purge_future_contracts', 'employee_contract', n - kept, kept FROM c
UNION ALL SELECT 7, 'dedupe_assignments', 'shift_assignment', a.kept - d.kept, d.kept FROM a, d
UNION ALL SELECT 8, 'add_bonus', 'employee_contract', kept, kept FROM c
"""


def repeated_roles(job_role: DataFrame, employee: DataFrame) -> DataFrame:
    """Each role with the one to keep in its place: the lowest id of those with the same name.

    Case and white space around a name don't matter. ``employees`` counts those who
    hold the role now. Roles without a name are kept.
    """
    name = F.lower(strip_space(F.col("role_name")))
    kept = F.when(name.isNull(), F.col("role_id")).otherwise(F.min("role_id").over(Window.partitionBy(name)))
    holders = employee.groupBy("role_id").agg(F.count("*").alias("employees"))
    return job_role.withColumn("kept_role_id", kept).join(holders, "role_id", "left").select(
        "role_id", "role_name", "kept_role_id", F.coalesce("employees", F.lit(0)).cast("long").alias("employees"))


def merge_duplicate_roles(spark: SparkSession, job_role: DataFrame, employee: DataFrame, store: str) -> DataFrame:
    """Publish the roles without repeated names and the employees moved to the roles kept; return what was merged."""
    roles = repeated_roles(job_role, employee)
    merged = roles.where("role_id <> kept_role_id").select("role_id", "kept_role_id")
    moved = employee.join(merged, "role_id", "left").withColumn("role_id", F.coalesce("kept_role_id", "role_id"))
    _publish_tables(spark, {"employee": moved.select(employee.columns),
                            "job_role": job_role.join(merged, "role_id", "left_anti").select(job_role.columns)},
                    store, lambda published: None)
    return roles


REPEATED_ROLES_SQL = r"""
SELECT r.role_id, r.role_name,
       (SELECT min(k.role_id) FROM job_role k WHERE lower(regexp_replace(k.role_name, '^\s+|\s+$', '', 'g'))
                                                  = lower(regexp_replace(r.role_name, '^\s+|\s+$', '', 'g'))) AS kept_role_id,
       (SELECT count(*) FROM employee e WHERE e.role_id = r.role_id) AS employees
FROM job_role r
"""
