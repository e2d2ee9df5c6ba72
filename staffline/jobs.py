"""Ready-to-run jobs: each reads the tables of a data folder and runs one operator.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per staff table (``employee.parquet`` and so on), and returns a lazy
DataFrame. Parameters are the operators' defaults, or the fixed dates noted on
each job. Jobs that write put their output in a new folder under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import (
    budget,
    changes,
    feed,
    generate,
    history,
    maintenance,
    payroll,
    publish,
    quality,
    record_history,
    reports,
    scheduling,
    submissions,
    timesheets,
)
from staffline.session import new_work_dir
from staffline.sources import backup, monthly
from staffline.sources.tables import (
    append_rows,
    read_path,
    read_paths,
    read_staff_tables,
    read_table,
    read_tables,
    table_path,
)
from staffline.sources.tables import scan_table as _scan
from staffline.streaming import assignments as stream_assignments
from staffline.streaming import change_feed
from staffline.streaming import submissions as stream_submissions

# Fixed parameters the packaged jobs use where an operator needs one.
ON_DATE = "2024-01-15"
AS_OF = "2024-06-30"
WEEK_START = "2024-01-14"
TODAY = "2026-03-17"
PURGE_BEFORE = "2024-03-10"
SETTLED_MONTHS = ("2025-12-01", "2026-01-01", "2026-02-01", "2026-03-01")
PAY_MONTH = "2024-06-01"
SNAPSHOT_AT = "2025-02-01T00:00:00+00:00"
GENERATOR_SEED = 20240101


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids and phones as stored."""
    return _scan(spark, data_dir, "employee", ["employee_id", "phone"])


def birthdays_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    (employee,) = _t(spark, data_dir, "employee")
    return reports.birthdays_in_month(employee)


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_directory(*_t(spark, data_dir, "employee", "department", "job_role"))


def employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_profile(
        *_t(spark, data_dir, "employee", "department", "job_role", "employee_contract"))


def salary_above_dept_avg_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_above_dept_avg_subquery(*_t(spark, data_dir, "employee_contract", "employee"))


def salary_above_dept_avg_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_above_dept_avg_window(*_t(spark, data_dir, "employee_contract", "employee"))


def salary_above_role_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_above_role_avg(*_t(spark, data_dir, "employee_contract", "employee"))


def available_employees_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    employee, assignments = _t(spark, data_dir, "employee", "shift_assignment")
    return reports.available_employees_not_in(employee, assignments, ON_DATE)


def available_employees_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    employee, assignments = _t(spark, data_dir, "employee", "shift_assignment")
    return reports.available_employees_not_exists(employee, assignments, ON_DATE)


def veteran_employees_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.veteran_employees_join(*_t(spark, data_dir, "employee", "employee_contract"))


def veteran_employees_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.veteran_employees_intersect(*_t(spark, data_dir, "employee", "employee_contract"))


def departments_without_office(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.departments_without_office(*_t(spark, data_dir, "department", "office"))


def employees_without_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employees_without_contract(*_t(spark, data_dir, "employee", "employee_contract"))


def inactive_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inactive_employees(*_t(spark, data_dir, "employee", "shift_assignment"))


def role_diversity_having(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.role_diversity_having(*_t(spark, data_dir, "employee", "department"))


def role_diversity_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.role_diversity_derived(*_t(spark, data_dir, "employee", "department"))


def department_salary_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_salary_budget(
        *_t(spark, data_dir, "employee_contract", "employee", "department"))


def salary_budget_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_budget_by_year(*_t(spark, data_dir, "employee_contract", "employee"))


def weekly_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    assignments, shift = _t(spark, data_dir, "shift_assignment", "shift")
    return reports.weekly_roster(assignments, shift, WEEK_START)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_row_counts(read_staff_tables(spark, data_dir))


def top_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_active_employees(*_t(spark, data_dir, "shift_assignment", "employee"))


def department_headcount_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_headcount_by_role(*_t(spark, data_dir, "employee", "job_role"))


def shift_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shift_coverage_daily(*_t(spark, data_dir, "shift_assignment"))


def workload_by_role_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.workload_by_role_month(
        *_t(spark, data_dir, "shift_assignment", "employee", "job_role"))


def night_shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.night_shift_share(*_t(spark, data_dir, "shift_assignment", "shift"))


def double_booked_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.double_booked_employees(*_t(spark, data_dir, "shift_assignment"))


def certification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.certification_coverage(*_t(spark, data_dir, "employee", "employee_contract"))


def salary_percentiles_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_percentiles_by_department(*_t(spark, data_dir, "employee_contract", "employee"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_salary_quantiles(*_t(spark, data_dir, "employee_contract", "employee"))


def approx_distinct_workers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_workers_per_day(*_t(spark, data_dir, "shift_assignment"))


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with more than five distinct shifts in a week."""
    return scheduling.weekly_overtime(*_t(spark, data_dir, "shift_assignment"))


def roster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells without anybody booked, from January 2024 to February 2025."""
    calendar = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(425)]
    return scheduling.roster_gaps(*_t(spark, data_dir, "department", "shift", "shift_assignment"), calendar)


def plan_weekly_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the empty cells of a week; the new assignments are written as a part to append to the stored ones."""
    department, shift, employee, assignments = _t(spark, data_dir, "department", "shift", "employee",
                                                  "shift_assignment")
    run = new_work_dir(spark, "roster")
    scheduling.plan_weekly_roster(department, shift, employee, assignments,
                                  dt.date.fromisoformat(WEEK_START)).write.parquet(f"{run}/plan")
    plan = spark.read.parquet(f"{run}/plan")
    append_rows(spark, f"{run}/shift_assignment_appended", scheduling.planned_assignments(plan, assignments),
                "shift_assignment")
    return plan


def monthly_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheets.monthly_timesheets(*_t(spark, data_dir, "shift_assignment", "shift_hours"))


def run_monthly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the payslips of June 2024 in a new payroll folder and return them."""
    return payroll.run_monthly_payroll(spark, *_t(spark, data_dir, "employee", "employee_contract", "contract_end"),
                                       PAY_MONTH, new_work_dir(spark, "payroll"))


def settle_back_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay four months, take in the submitted contracts and the raise, and settle what they change in those months."""
    employee, contracts, ends, subs = _t(spark, data_dir, "employee", "employee_contract", "contract_end",
                                         "contract_submission")
    run = new_work_dir(spark, "back-pay")
    for month in SETTLED_MONTHS:
        payroll.run_monthly_payroll(spark, employee, contracts, ends, month, f"{run}/payroll")
    stored, appended = table_path(data_dir, "employee_contract"), f"{run}/employee_contract_appended"
    submissions.ingest_contract_submissions(spark, subs, employee, stored, f"{run}/ingest", append_to=appended)
    contracts = changes.raise_veteran_salaries(read_paths(spark, [stored, appended], "employee_contract"), employee)
    return payroll.settle_back_pay(spark, employee, contracts, ends, SETTLED_MONTHS, f"{run}/payroll")


def shifts_without_first_aid(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduling.shifts_without_first_aid(*_t(spark, data_dir, "shift_assignment", "employee", "employee_contract"))


def contract_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.contract_gaps(*_t(spark, data_dir, "employee_contract", "contract_end", "shift_assignment"))


def short_rest_after_night(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduling.short_rest_after_night(*_t(spark, data_dir, "shift_assignment", "shift"))


def employee_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.employee_year_summary(*_t(
        spark, data_dir, "employee", "department", "job_role", "employee_contract", "shift_assignment"))


def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.contract_history(*_t(spark, data_dir, "employee_contract"))


def current_contract_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    (contracts,) = _t(spark, data_dir, "employee_contract")
    return history.current_contract_asof(contracts, AS_OF)


def employee_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    (contracts,) = _t(spark, data_dir, "employee_contract")
    return history.employee_tenure(contracts, AS_OF)


def salary_growth_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.salary_growth_per_employee(*_t(spark, data_dir, "employee_contract"))


def monthly_payroll_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_payroll_by_department(*_t(spark, data_dir, "employee_contract", "employee"))


def headcount_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.headcount_trend_monthly(*_t(spark, data_dir, "employee_contract"))


def longest_work_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.longest_work_streak(*_t(spark, data_dir, "shift_assignment"))


def assignments_before_first_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.assignments_before_first_contract(
        *_t(spark, data_dir, "shift_assignment", "employee_contract"))


# ---------------------------------------------------------------- changes

def raise_veteran_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.raise_veteran_salaries(*_t(spark, data_dir, "employee_contract", "employee"))


def promote_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.promote_role(*_t(spark, data_dir, "employee", "job_role"))


def relocate_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.relocate_offices(*_t(spark, data_dir, "office"))


def purge_old_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.purge_old_assignments(*_t(spark, data_dir, "shift_assignment"))


def purge_unused_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.purge_unused_roles(*_t(spark, data_dir, "job_role", "employee"))


def purge_future_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.purge_future_contracts(*_t(spark, data_dir, "employee_contract"))


def dedupe_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.dedupe_assignments(*_t(spark, data_dir, "shift_assignment"))


def truncate_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty job_role and its dependents; report the seven row counts."""
    return reports.table_row_counts(changes.truncate_cascade(read_staff_tables(spark, data_dir),
                                                             ["job_role"]))


def run_staff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the yearly series of changes, publish the tables together and back them up, all in a new folder."""
    run = new_work_dir(spark, "staff-changes")
    return maintenance.run_staff_changes(spark, read_staff_tables(spark, data_dir), f"{run}/store", f"{run}/output")


def merge_duplicate_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.merge_duplicate_roles(spark, *_t(spark, data_dir, "job_role", "employee"),
                                             new_work_dir(spark, "merged-roles"))


def purge_assignments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the assignments by month and delete those before 10 March 2024."""
    store = new_work_dir(spark, "monthly-assignments")
    monthly.store_by_month(spark, read_table(spark, data_dir, "shift_assignment"), store)
    return monthly.purge_by_month(spark, store, PURGE_BEFORE)


def default_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    (subs,) = _t(spark, data_dir, "contract_submission")
    return changes.default_start_date(subs, TODAY).select(
        "submission_id", "contract_id", "employee_id", "salary", "start_date", "certifications")


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every submission to the contracts table; return the table with them.

    The stored contracts stay read-only: the new rows go to a new folder, and the
    table is read as the stored folder plus that appended part.
    """
    (subs,) = _t(spark, data_dir, "contract_submission")
    appended = new_work_dir(spark, "contracts-appended")
    append_rows(spark, appended, subs, "employee_contract")
    return read_paths(spark, [table_path(data_dir, "employee_contract"), appended], "employee_contract")


def reject_invalid_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer every submission as one batch; return the violations (empty if it was accepted)."""
    contracts, employee, subs = _t(spark, data_dir, "employee_contract", "employee", "contract_submission")
    try:
        submissions.reject_invalid_insert(contracts, employee, subs)
    except submissions.InsertRejected as rejected:
        return rejected.violations
    append_rows(spark, new_work_dir(spark, "contracts-appended"), subs, "employee_contract")
    return submissions.insert_violations(contracts, employee, subs.where(F.lit(False)))


def ingest_contract_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every submission; accepted rows go to a new appended part of the contracts table."""
    employee, subs = _t(spark, data_dir, "employee", "contract_submission")
    run = new_work_dir(spark, "ingest")
    return submissions.ingest_contract_submissions(
        spark, subs, employee, table_path(data_dir, "employee_contract"), run,
        append_to=f"{run}/employee_contract_appended")


# ---------------------------------------------------------------- quality


def check_min_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_min_salary(*_t(spark, data_dir, "employee_contract"))


def find_duplicate_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_duplicate_assignments(*_t(spark, data_dir, "shift_assignment"))


def check_unique_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_phone(*_t(spark, data_dir, "employee"))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_keys(read_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(read_staff_tables(spark, data_dir))


def check_assignment_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_assignment_department(*_t(spark, data_dir, "shift_assignment", "employee"))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(read_staff_tables(spark, data_dir))


def enforce_unique_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair duplicates, write the clean table to a new folder, recheck and return it."""
    (assignments,) = _t(spark, data_dir, "shift_assignment")
    return quality.enforce_unique_assignments(spark, assignments,
                                              new_work_dir(spark, "assignments"), repair=True)


# ---------------------------------------------------------------- change feed


def maintain_salary_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the employee feed, new contracts, a raise and a purge in the saved salary budget; return it.

    Each change is handed to the budget as the rows it removes and adds.
    """
    employee, change, contracts, assignments, subs = _t(
        spark, data_dir, "employee", "employee_change", "employee_contract", "shift_assignment", "contract_submission")
    run = new_work_dir(spark, "salary-budget")
    store = f"{run}/store"
    budget.start_budget(spark, contracts, employee, store)

    summary = feed.summarize_changes(feed.clean_changes(change))
    feed.decide(employee, summary, feed.named_employee_ids(contracts, assignments)).write.parquet(f"{run}/decisions")
    decisions = spark.read.parquet(f"{run}/decisions")
    budget.move_employees(spark, store, feed.department_changes(employee, decisions))
    feed.apply_decisions(employee, decisions).write.parquet(f"{run}/employee")
    employee = read_path(spark, f"{run}/employee", "employee")

    stored, appended = table_path(data_dir, "employee_contract"), f"{run}/employee_contract_appended"
    submissions.ingest_contract_submissions(spark, subs, employee, stored, f"{run}/ingest", append_to=appended)
    budget.change_contracts(spark, store, employee, added=read_path(spark, appended, "employee_contract"))

    contracts = read_paths(spark, [stored, appended], "employee_contract")
    veterans = maintenance.veteran_contracts({"employee": employee, "employee_contract": contracts})
    budget.change_contracts(spark, store, employee, removed=veterans,
                            added=changes.raise_veteran_salaries(veterans, employee))

    raised = changes.raise_veteran_salaries(contracts, employee)
    budget.change_contracts(spark, store, employee, removed=raised.where(changes.is_future_contract()))
    return budget.saved_budget(spark, store)


def apply_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole change feed; write the table and the refused and ignored changes.

    The per-employee decisions are written once and every output is derived from
    that written table, so the large tables are scanned once.
    """
    employee, change, contracts, assignments = _t(
        spark, data_dir, "employee", "employee_change", "employee_contract", "shift_assignment")
    run = new_work_dir(spark, "employee-changes")
    summary = feed.summarize_changes(feed.clean_changes(change))
    named = feed.named_employee_ids(contracts, assignments)
    feed.decide(employee, summary, named).write.parquet(f"{run}/decisions")
    decisions = spark.read.parquet(f"{run}/decisions")
    feed.apply_decisions(employee, decisions).write.parquet(f"{run}/employee")
    decisions.where(F.col("refused")).select(
        "employee_id", "change_id", "changed_at", F.lit("refused_delete").alias("reason")
    ).write.parquet(f"{run}/refused_deletes")
    feed.ignored_changes(employee, change).write.parquet(f"{run}/ignored_changes")
    return read_path(spark, f"{run}/employee", "employee")


def employee_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table as of 2025-02-01 00:00 UTC."""
    return feed.employee_snapshot_asof(*_t(
        spark, data_dir, "employee", "employee_change", "employee_contract", "shift_assignment"),
        at=SNAPSHOT_AT)


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_history.employee_history(*_t(
        spark, data_dir, "employee", "employee_change", "employee_contract", "shift_assignment"))


def employee_department_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.employee_department_moves(*_t(spark, data_dir, "employee", "employee_change"))


# ---------------------------------------------------------------- publishing


def preview_change(spark: SparkSession, data_dir: str) -> DataFrame:
    (contracts,) = _t(spark, data_dir, "employee_contract")
    return publish.preview_change(contracts, publish.salary_times(10))


def discard_change(spark: SparkSession, data_dir: str) -> DataFrame:
    (contracts,) = _t(spark, data_dir, "employee_contract")
    return publish.discard_change(contracts, publish.salary_times(10),
                                  F.col("salary") > F.lit(Decimal("100000.00")))


def publish_change(spark: SparkSession, data_dir: str) -> DataFrame:
    (contracts,) = _t(spark, data_dir, "employee_contract")
    return publish.publish_change(spark, contracts, publish.salary_plus(100),
                                  new_work_dir(spark, "published"))


def salary_change_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    (contracts,) = _t(spark, data_dir, "employee_contract")
    return publish.salary_change_transaction(spark, contracts, new_work_dir(spark, "published"))


# ---------------------------------------------------------------- backup and load


def backup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return backup.backup_tables(spark, read_staff_tables(spark, data_dir), new_work_dir(spark, "backup"))


def load_staff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_work_dir(spark, "load")
    return backup.load_staff_tables(spark, data_dir, f"{run}/tables", f"{run}/quarantine")


# ---------------------------------------------------------------- generators

def generate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many contracts as the folder's contract table holds, for its employees."""
    employee, contracts = _t(spark, data_dir, "employee", "employee_contract")
    return generate.generate_contracts(employee, contracts.count(), GENERATOR_SEED)


def generate_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many assignments as the folder's assignment table holds, for its employees and shifts."""
    employee, shift, assignments = _t(spark, data_dir, "employee", "shift", "shift_assignment")
    return generate.generate_assignments(employee, shift, assignments.count(), GENERATOR_SEED)


# ---------------------------------------------------------------- streams


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def stream_employee_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole change feed into the employee table; return the final table."""
    employee, contracts, assignments = _t(spark, data_dir, "employee", "employee_contract",
                                          "shift_assignment")
    out = new_work_dir(spark, "employee-change-stream")
    _finish(change_feed.start_employee_change_stream(
        spark, data_dir, out, employee, contracts, assignments, glob="employee_change.parquet"))
    return change_feed.current_employees(spark, out)


def stream_assignment_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the assignments into a clean table with one row per employee, shift and day."""
    out = new_work_dir(spark, "assignment-dedupe-stream")
    _finish(stream_assignments.start_assignment_dedupe(spark, data_dir, out,
                                                       glob="shift_assignment.parquet"))
    return stream_assignments.clean_assignments(spark, out)


def stream_daily_shift_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the assignments and keep running row counts per department, day and shift."""
    out = new_work_dir(spark, "shift-count-stream")
    _finish(stream_assignments.start_daily_shift_counts(spark, data_dir, out,
                                                        glob="shift_assignment.parquet"))
    return stream_assignments.daily_shift_counts(spark, out)


def stream_contract_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the submissions; write the accepted contracts and the quarantine; return statuses.

    The accepted contracts are written as a part to append to the stored contracts.
    """
    contracts, employee = _t(spark, data_dir, "employee_contract", "employee")
    out = new_work_dir(spark, "submission-stream")
    _finish(*stream_submissions.start_submission_streams(
        spark, data_dir, out, contracts, employee, glob="contract_submission.parquet"))
    return spark.read.parquet(f"{stream_submissions.publish_intake(spark, out, contracts, employee)}/statuses")
