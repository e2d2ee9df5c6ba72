"""Merging the employee change feed into the employee table.

The feed holds add, edit and delete changes in arrival order, with copies and
late arrivals. For each employee the latest change wins (greatest changed_at,
then change_id), so the merge is an order-free fold: per employee it keeps
``max(struct(...))`` of all changes and of all adds and edits. These summaries
combine partially before the shuffle, are idempotent (a copy acts once) and
merge across batches, which is what the streaming form relies on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.text import CHANGE_OPS, normalized_op
from staffline.plans.sequence import with_previous

EMPLOYEE_VALUES = ("full_name", "phone", "department_id", "role_id", "birth_date")
EMPLOYEE_COLUMNS = ("employee_id", *EMPLOYEE_VALUES)


def clean_changes(changes: DataFrame) -> DataFrame:
    """Changes with ``op`` normalized, other operations dropped, exact copies removed."""
    return (
        changes.withColumn("op", normalized_op("op"))
        .where(F.col("op").isin(*CHANGE_OPS))
        .dropDuplicates()
    )


def _upsert_struct() -> Column:
    return F.struct("changed_at", "change_id", *EMPLOYEE_VALUES)


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Per employee: the winning change, the latest add or edit, and whether an add exists.

    ``changes`` must already be cleaned. The result merges with another summary
    of the same shape by taking the column-wise maximum.
    """
    is_upsert = F.col("op").isin("add", "edit")
    return changes.groupBy("employee_id").agg(
        F.max(F.struct("changed_at", "change_id", "op")).alias("winner"),
        F.max(F.when(is_upsert, _upsert_struct())).alias("upsert"),
        F.max(F.col("op") == "add").alias("has_add"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Fold several summary rows per employee into one."""
    return summaries.groupBy("employee_id").agg(
        F.max("winner").alias("winner"), F.max("upsert").alias("upsert"),
        F.max("has_add").alias("has_add"))


@dataclass
class MergeResult:
    """The new employee table and the changes that did not take effect."""

    employees: DataFrame
    refused_deletes: DataFrame


def named_employee_ids(contracts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Employee ids that contracts or assignments name (with repeats)."""
    return contracts.select("employee_id").unionByName(
        assignments.select("employee_id").where(F.col("employee_id").isNotNull()))


def ids_in_use(delete_ids: DataFrame, named_ids: DataFrame) -> DataFrame:
    """Deleted ids that contracts or assignments still name.

    The named ids are probed against the small set of deleted ids, so the large
    side is scanned once and never shuffled in full when that set is small.
    """
    return named_ids.join(delete_ids, "employee_id", "left_semi").distinct().withColumn(
        "__in_use", F.lit(True))


def decide(employee: DataFrame, summary: DataFrame, named_ids: DataFrame) -> DataFrame:
    """One decision per summarized employee id.

    ``action`` is ``upsert`` (the row becomes the latest add or edit), ``drop``
    (deleted), ``keep`` (a refused delete with no earlier add or edit: the row
    stays as it is) or ``ignore`` (the id is known nowhere). ``refused`` marks a
    delete refused because ``named_ids`` (see ``named_employee_ids``) holds the id.
    """
    emp_ids = employee.select("employee_id").distinct().withColumn("__in_emp", F.lit(True))
    flagged = summary.join(emp_ids, "employee_id", "left")
    known = F.coalesce("__in_emp", F.lit(False)) | F.coalesce("has_add", F.lit(False))
    is_delete = F.col("winner.op") == "delete"
    deletes = flagged.where(known & is_delete).select("employee_id")
    decided = flagged.join(ids_in_use(deletes, named_ids), "employee_id", "left")
    in_use = F.coalesce("__in_use", F.lit(False))
    action = (
        F.when(~known, "ignore")
        .when(~is_delete, "upsert")
        .when(~in_use, "drop")
        .when(F.col("upsert").isNotNull(), "upsert")
        .otherwise("keep")
    )
    return decided.select(
        "employee_id", action.alias("action"),
        *[F.col(f"upsert.{c}").alias(c) for c in EMPLOYEE_VALUES],
        F.col("winner.change_id").alias("change_id"), F.col("winner.changed_at").alias("changed_at"),
        (known & is_delete & in_use).alias("refused"),
    )


def apply_decisions(employee: DataFrame, decisions: DataFrame) -> DataFrame:
    """The employee table with decisions applied: upserts replace or add rows, drops remove them."""
    replaced = decisions.where(F.col("action").isin("upsert", "drop")).select("employee_id")
    upserts = decisions.where(F.col("action") == "upsert").select(*EMPLOYEE_COLUMNS)
    kept = employee.join(replaced, "employee_id", "left_anti").select(*EMPLOYEE_COLUMNS)
    return kept.unionByName(upserts)


def resolve(employee: DataFrame, summary: DataFrame, contracts: DataFrame,
            assignments: DataFrame) -> MergeResult:
    """Apply per-employee change summaries to the employee table."""
    decisions = decide(employee, summary, named_employee_ids(contracts, assignments))
    refused = decisions.where(F.col("refused")).select(
        "employee_id", "change_id", "changed_at", F.lit("refused_delete").alias("reason"))
    return MergeResult(apply_decisions(employee, decisions), refused)


def department_changes(employee: DataFrame, decisions: DataFrame) -> DataFrame:
    """Departments that employees leave (``change`` -1) and join (1) by the decisions; one left in place gives no row."""
    left = employee.select("employee_id", F.struct("department_id").alias("left"))
    joined = F.when(F.col("action") == "upsert", F.struct("department_id")).alias("joined")
    moved = decisions.where(F.col("action").isin("upsert", "drop")).select("employee_id", joined).join(
        left, "employee_id", "left").where(~F.col("left").eqNullSafe(F.col("joined")))
    sides = F.explode(F.array(F.struct(F.col("left").alias("side"), F.lit(-1).alias("change")),
                              F.struct(F.col("joined").alias("side"), F.lit(1).alias("change"))))
    return moved.select("employee_id", sides.alias("move")).where("move.side IS NOT NULL").select(
        "employee_id", "move.side.department_id", "move.change")


def ignored_changes(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that cannot apply: an unknown operation, or an id known nowhere."""
    op = normalized_op("op")
    bad_op = changes.where(~op.isin(*CHANGE_OPS) | op.isNull()).select(
        "change_id", "employee_id", "changed_at", F.lit("unknown_op").alias("reason"))
    valid = clean_changes(changes)
    added = valid.where(F.col("op") == "add").select("employee_id")
    known = employee.select("employee_id").unionByName(added).distinct()
    unknown = valid.join(known, "employee_id", "left_anti").select(
        "change_id", "employee_id", "changed_at", F.lit("unknown_employee").alias("reason"))
    return bad_op.dropDuplicates().unionByName(unknown)


def apply_employee_changes(employee: DataFrame, changes: DataFrame, contracts: DataFrame,
                           assignments: DataFrame) -> MergeResult:
    """Merge a batch of add, edit and delete changes into the employee table.

    A delete of an employee that contracts or assignments still name is refused;
    the row then stays as after the latest add or edit, or as it was.
    """
    return resolve(employee, summarize_changes(clean_changes(changes)), contracts, assignments)


def employee_snapshot_asof(employee: DataFrame, changes: DataFrame, contracts: DataFrame,
                           assignments: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The employee table as it stood at ``at``: only changes made up to then applied."""
    moment = at if isinstance(at, dt.datetime) else dt.datetime.fromisoformat(at)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    upto = changes.where(F.col("changed_at") <= F.lit(moment))
    return apply_employee_changes(employee, upto, contracts, assignments).employees


def employee_department_moves(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Department transfers recorded by edits, with the department before and after."""
    valid = clean_changes(changes)
    added = valid.where(F.col("op") == "add").select("employee_id")
    emp = employee.select("employee_id", F.col("department_id").alias("__emp_dept"))
    known = emp.select("employee_id").unionByName(added).distinct()
    upserts = (
        valid.where(F.col("op").isin("add", "edit"))
        .join(known, "employee_id", "left_semi")
        .join(emp, "employee_id", "left")
    )
    ordered = with_previous(upserts, "employee_id", "changed_at", "change_id", "department_id",
                            "__prev", "__has_prev")
    before = F.when(F.col("__has_prev"), F.col("__prev")).otherwise(F.col("__emp_dept"))
    return (
        ordered.withColumn("__before", before)
        .where((F.col("op") == "edit") & F.col("__before").isNotNull()
               & F.col("department_id").isNotNull() & (F.col("department_id") != F.col("__before")))
        .select("change_id", "employee_id", "changed_at",
                F.col("__before").alias("from_department_id"),
                F.col("department_id").alias("to_department_id"))
    )


_CLEAN_SQL = r"""
c AS (SELECT DISTINCT change_id, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS op, employee_id,
             full_name, phone, department_id, role_id, birth_date, changed_at
      FROM employee_change {where}),
v AS (SELECT * FROM c WHERE op IN ('add', 'edit', 'delete')),
known AS (SELECT employee_id FROM employee UNION SELECT employee_id FROM v WHERE op = 'add'),
k AS (SELECT * FROM v WHERE employee_id IN (SELECT employee_id FROM known))"""

_MERGE_SQL = """
WITH """ + _CLEAN_SQL + """,
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
                                                  ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM k) WHERE rn = 1),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
                                                  ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM k WHERE op IN ('add', 'edit')) WHERE rn = 1),
d AS (SELECT w.employee_id,
             CASE WHEN w.op <> 'delete' THEN 'upsert'
                  WHEN NOT EXISTS (SELECT 1 FROM employee_contract x WHERE x.employee_id = w.employee_id)
                   AND NOT EXISTS (SELECT 1 FROM shift_assignment x WHERE x.employee_id = w.employee_id)
                  THEN 'drop'
                  WHEN u.employee_id IS NOT NULL THEN 'upsert' ELSE 'keep' END AS action
      FROM w LEFT JOIN u USING (employee_id))
SELECT e.employee_id, e.full_name, e.phone, e.department_id, e.role_id, e.birth_date FROM employee e
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.employee_id = e.employee_id AND d.action IN ('upsert', 'drop'))
UNION ALL
SELECT u.employee_id, u.full_name, u.phone, u.department_id, u.role_id, u.birth_date
FROM u JOIN d USING (employee_id) WHERE d.action = 'upsert'
"""

APPLY_EMPLOYEE_CHANGES_SQL = _MERGE_SQL.replace("{where}", "")

EMPLOYEE_SNAPSHOT_AT_2025_02_01_SQL = _MERGE_SQL.replace(
    "{where}", "WHERE changed_at <= TIMESTAMPTZ '2025-02-01 00:00:00+00'")

EMPLOYEE_DEPARTMENT_MOVES_SQL = """
WITH """ + _CLEAN_SQL.replace("{where}", "") + """,
s AS (SELECT k.*, e.department_id AS emp_dept,
             row_number() OVER (PARTITION BY k.employee_id ORDER BY k.changed_at, k.change_id) AS rn,
             lag(k.department_id) OVER (PARTITION BY k.employee_id ORDER BY k.changed_at, k.change_id) AS prev
      FROM k LEFT JOIN employee e USING (employee_id) WHERE k.op IN ('add', 'edit')),
b AS (SELECT *, CASE WHEN rn = 1 THEN emp_dept ELSE prev END AS before FROM s)
SELECT change_id, employee_id, changed_at, before AS from_department_id, department_id AS to_department_id
FROM b WHERE op = 'edit' AND before IS NOT NULL AND department_id IS NOT NULL AND department_id <> before
"""
