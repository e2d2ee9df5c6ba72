"""Checking and appending new contracts sent in for insertion.

Two forms: ``reject_invalid_insert`` takes a batch all or nothing, and
``submission_statuses`` gives each submission its own verdict so the accepted
ones can be appended and the rest quarantined.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.session import path_exists, write_once
from staffline.sources.schemas import SCHEMAS

MIN_SALARY = Decimal("5000.00")
CONTRACT_COLUMNS = tuple(SCHEMAS["employee_contract"].fieldNames())
STATUS_COLUMNS = ("submission_id", *CONTRACT_COLUMNS, "status")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _existing_ids(contracts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate contract ids already in the contracts table.

    The contracts table is probed against the candidates' distinct ids, so the
    large side is scanned once and the small side is the one built or broadcast.
    """
    ids = candidates.select("contract_id").where(F.col("contract_id").isNotNull()).distinct()
    return contracts.select("contract_id").join(ids, "contract_id", "left_semi").distinct().withColumn(
        "__exists", F.lit(True))


def _known_employees(employee: DataFrame, candidates: DataFrame) -> DataFrame:
    ids = candidates.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    return employee.select("employee_id").join(ids, "employee_id", "left_semi").distinct().withColumn(
        "__known", F.lit(True))


class InsertRejected(ValueError):
    """A batch broke the contracts table's rules; ``violations`` lists each broken rule."""

    def __init__(self, violations: DataFrame):
        super().__init__("insert rejected: the batch breaks the table's rules")
        self.violations = violations


def insert_violations(contracts: DataFrame, employee: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per batch row and broken rule: submission_id, contract_id, rule.

    Rules: ``not_null`` (a required column is NULL), ``min_salary``,
    ``duplicate_key`` (id already stored or on another batch row) and
    ``unknown_employee``. Repeated batch rows give repeated violations.
    """
    per_id = batch.where(F.col("contract_id").isNotNull()).groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("__copies"))
    flagged = (
        batch.join(per_id, "contract_id", "left")
        .join(_existing_ids(contracts, batch), "contract_id", "left")
        .join(_known_employees(employee, batch), "employee_id", "left")
    )
    missing = (F.col("contract_id").isNull() | F.col("employee_id").isNull()
               | F.col("salary").isNull() | F.col("start_date").isNull())
    rules = F.array(
        F.when(missing, F.lit("not_null")),
        F.when(F.col("salary") < F.lit(MIN_SALARY), F.lit("min_salary")),
        F.when(F.coalesce("__exists", F.lit(False)) | (F.coalesce("__copies", F.lit(0)) > 1),
               F.lit("duplicate_key")),
        F.when(F.col("employee_id").isNotNull() & F.col("__known").isNull(), F.lit("unknown_employee")),
    )
    return flagged.select(
        "submission_id", "contract_id",
        F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def reject_invalid_insert(contracts: DataFrame, employee: DataFrame, batch: DataFrame) -> DataFrame:
    """The contracts table with the batch appended, or ``InsertRejected`` if any rule breaks.

    Only the verdict reaches the driver; the violations stay a DataFrame on the
    raised error.
    """
    violations = insert_violations(contracts, employee, batch)
    if violations.limit(1).count():
        raise InsertRejected(violations)
    return contracts.unionByName(batch.select(*CONTRACT_COLUMNS))


REJECT_INVALID_INSERT_SQL = """
WITH b AS (SELECT * FROM contract_submission),
n AS (SELECT contract_id, count(*) AS k FROM b WHERE contract_id IS NOT NULL GROUP BY contract_id)
SELECT submission_id, contract_id, 'not_null' AS rule FROM b
WHERE contract_id IS NULL OR employee_id IS NULL OR salary IS NULL OR start_date IS NULL
UNION ALL SELECT submission_id, contract_id, 'min_salary' FROM b WHERE salary < 5000.00
UNION ALL SELECT b.submission_id, b.contract_id, 'duplicate_key' FROM b LEFT JOIN n USING (contract_id)
WHERE coalesce(n.k, 0) > 1 OR EXISTS (SELECT 1 FROM employee_contract c WHERE c.contract_id = b.contract_id)
UNION ALL SELECT submission_id, contract_id, 'unknown_employee' FROM b
WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = b.employee_id)
"""


def status_expr(known: Column, salary: Column, taken: Column) -> Column:
    """The first rule a submission breaks, or ``accepted``."""
    return (
        F.when(~known, "unknown_employee")
        .when(salary.isNull(), "missing_salary")
        .when(salary < F.lit(MIN_SALARY), "below_minimum")
        .when(taken, "duplicate_contract_id")
        .otherwise("accepted")
    )


def submission_statuses(submissions: DataFrame, contracts: DataFrame, employee: DataFrame) -> DataFrame:
    """One verdict per submission, after dropping exact copies and filling start dates.

    A missing start date becomes the UTC date of submission. A contract id is
    taken if it is stored already or carried by a submission with a lower id.
    """
    subs = submissions.dropDuplicates().withColumn(
        "start_date", F.coalesce(F.col("start_date"), utc_date(F.col("submitted_at"))))
    first_claim = subs.groupBy("contract_id").agg(F.min("submission_id").alias("__first"))
    flagged = (
        subs.join(first_claim, "contract_id", "left")
        .join(_existing_ids(contracts, subs), "contract_id", "left")
        .join(_known_employees(employee, subs), "employee_id", "left")
    )
    taken = F.coalesce("__exists", F.lit(False)) | (F.col("submission_id") > F.col("__first"))
    status = status_expr(F.coalesce("__known", F.lit(False)), F.col("salary"), taken)
    return flagged.select(*[c for c in STATUS_COLUMNS if c != "status"], status.alias("status"))


INGEST_CONTRACT_SUBMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM contract_submission),
f AS (SELECT contract_id, min(submission_id) AS first_sub FROM s GROUP BY contract_id)
SELECT s.submission_id, s.contract_id, s.employee_id, s.salary,
       coalesce(s.start_date, CAST(timezone('UTC', s.submitted_at) AS DATE)) AS start_date, s.certifications,
       CASE WHEN NOT EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = s.employee_id) THEN 'unknown_employee'
            WHEN s.salary IS NULL THEN 'missing_salary'
            WHEN s.salary < 5000.00 THEN 'below_minimum'
            WHEN EXISTS (SELECT 1 FROM employee_contract c WHERE c.contract_id = s.contract_id)
              OR s.submission_id > f.first_sub THEN 'duplicate_contract_id'
            ELSE 'accepted' END AS status
FROM s JOIN f USING (contract_id)
"""


def ingest_contract_submissions(spark, submissions: DataFrame, employee: DataFrame,
                                contract_paths: str | list[str], run_dir: str,
                                append_to: str | None = None) -> DataFrame:
    """Give each submission a status, append the accepted ones and quarantine the rest.

    The contracts table is read from ``contract_paths`` (one folder, or a base
    and its appended parts); accepted rows are appended to ``append_to``, by
    default the first of them. Statuses are written to ``run_dir/statuses``
    before anything is appended, so they are judged against the contracts as
    they were; rejected rows go to ``run_dir/quarantine``. Running again with the
    same run folder returns the saved statuses and appends only what is missing.
    """
    from staffline.sources.tables import append_rows, read_path, read_paths

    paths = [contract_paths] if isinstance(contract_paths, str) else list(contract_paths)
    contracts = read_paths(spark, paths, "employee_contract")
    statuses = spark.read.parquet(write_once(submission_statuses(submissions, contracts, employee),
                                             f"{run_dir}/statuses"))
    write_once(statuses.where(F.col("status") != "accepted"), f"{run_dir}/quarantine")
    accepted, target = statuses.where(F.col("status") == "accepted").select(*CONTRACT_COLUMNS), append_to or paths[0]
    if path_exists(spark, target):
        stored = read_path(spark, target, "employee_contract").select("contract_id")
        accepted = accepted.join(stored, "contract_id", "left_anti").select(*CONTRACT_COLUMNS)
    if not path_exists(spark, target) or not accepted.isEmpty():
        append_rows(spark, target, accepted, "employee_contract")
    return statuses


INSERT_ALL_SUBMISSIONS_SQL = """
SELECT contract_id, employee_id, salary, start_date, certifications FROM employee_contract
UNION ALL
SELECT contract_id, employee_id, salary, start_date, certifications FROM contract_submission
"""
