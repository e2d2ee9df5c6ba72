"""Every job with exact semantics equals its reference SQL, run on DuckDB over the same tables.

Run on the smallest scale and on the odd tables (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import pytest
from helpers import as_bag, duck

from staffline import jobs
from staffline.operators import (
    changes,
    feed,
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
from staffline.sources import backup, monthly
from staffline.streaming import assignments as stream_assignments

CASES = {
    "birthdays_in_month": reports.BIRTHDAYS_IN_DECEMBER_SQL,
    "employee_directory": reports.EMPLOYEE_DIRECTORY_SQL,
    "employee_profile": reports.EMPLOYEE_PROFILE_SQL,
    "salary_above_dept_avg_subquery": reports.SALARY_ABOVE_DEPT_AVG_SQL,
    "salary_above_dept_avg_window": reports.SALARY_ABOVE_DEPT_AVG_SQL,
    "available_employees_not_in": reports.AVAILABLE_NOT_IN_ON_2024_01_15_SQL,
    "available_employees_not_exists": reports.AVAILABLE_NOT_EXISTS_ON_2024_01_15_SQL,
    "veteran_employees_join": reports.VETERAN_EMPLOYEES_SQL,
    "veteran_employees_intersect": reports.VETERAN_EMPLOYEES_SQL,
    "departments_without_office": reports.DEPARTMENTS_WITHOUT_OFFICE_SQL,
    "employees_without_contract": reports.EMPLOYEES_WITHOUT_CONTRACT_SQL,
    "inactive_employees": reports.INACTIVE_EMPLOYEES_2024_SQL,
    "role_diversity_having": reports.ROLE_DIVERSITY_SQL,
    "role_diversity_derived": reports.ROLE_DIVERSITY_SQL,
    "department_salary_budget": reports.DEPARTMENT_SALARY_BUDGET_2024_SQL,
    "salary_budget_by_year": reports.SALARY_BUDGET_BY_YEAR_SQL,
    "weekly_roster": reports.WEEKLY_ROSTER_2024_01_14_SQL,
    "table_row_counts": reports.TABLE_ROW_COUNTS_SQL,
    "top_active_employees": reports.TOP_ACTIVE_EMPLOYEES_2024_SQL,
    "department_headcount_by_role": reports.DEPARTMENT_HEADCOUNT_BY_ROLE_SQL,
    "shift_coverage_daily": reports.SHIFT_COVERAGE_DAILY_SQL,
    "workload_by_role_month": reports.WORKLOAD_BY_ROLE_MONTH_SQL,
    "night_shift_share": reports.NIGHT_SHIFT_SHARE_SQL,
    "double_booked_employees": reports.DOUBLE_BOOKED_EMPLOYEES_SQL,
    "certification_coverage": reports.CERTIFICATION_COVERAGE_SQL,
    "salary_percentiles_by_department": reports.SALARY_QUARTILES_BY_DEPARTMENT_SQL,
    "employee_year_summary": reports.EMPLOYEE_YEAR_SUMMARY_2024_SQL,
    "contract_history": history.CONTRACT_HISTORY_SQL,
    "current_contract_asof": history.CURRENT_CONTRACT_ON_2024_06_30_SQL,
    "employee_tenure": history.EMPLOYEE_TENURE_ON_2024_06_30_SQL,
    "salary_growth_per_employee": history.SALARY_GROWTH_PER_EMPLOYEE_SQL,
    "monthly_payroll_by_department": history.MONTHLY_PAYROLL_2024_SQL,
    "headcount_trend_monthly": history.HEADCOUNT_TREND_MONTHLY_SQL,
    "longest_work_streak": history.LONGEST_WORK_STREAK_SQL,
    "assignments_before_first_contract": history.ASSIGNMENTS_BEFORE_FIRST_CONTRACT_SQL,
    "raise_veteran_salaries": changes.RAISE_VETERAN_SALARIES_SQL,
    "promote_role": changes.PROMOTE_ROLE_SQL,
    "relocate_offices": changes.RELOCATE_OFFICES_SQL,
    "purge_old_assignments": changes.PURGE_OLD_ASSIGNMENTS_SQL,
    "purge_unused_roles": changes.PURGE_UNUSED_ROLES_SQL,
    "purge_future_contracts": changes.PURGE_FUTURE_CONTRACTS_SQL,
    "dedupe_assignments": changes.DEDUPE_ASSIGNMENTS_SQL,
    "truncate_cascade": changes.TRUNCATE_JOB_ROLE_COUNTS_SQL,
    "default_start_date": changes.DEFAULT_START_DATE_2026_03_17_SQL,
    "insert_rows": submissions.INSERT_ALL_SUBMISSIONS_SQL,
    "reject_invalid_insert": submissions.REJECT_INVALID_INSERT_SQL,
    "ingest_contract_submissions": submissions.INGEST_CONTRACT_SUBMISSIONS_SQL,
    "check_min_salary": quality.CHECK_MIN_SALARY_SQL,
    "find_duplicate_assignments": quality.FIND_DUPLICATE_ASSIGNMENTS_SQL,
    "check_unique_phone": quality.CHECK_UNIQUE_PHONE_SQL,
    "check_primary_keys": quality.CHECK_PRIMARY_KEYS_SQL,
    "check_foreign_keys": quality.CHECK_FOREIGN_KEYS_SQL,
    "check_assignment_department": quality.CHECK_ASSIGNMENT_DEPARTMENT_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "enforce_unique_assignments": changes.DEDUPE_ASSIGNMENTS_SQL,
    "apply_employee_changes": feed.APPLY_EMPLOYEE_CHANGES_SQL,
    "employee_snapshot_asof": feed.EMPLOYEE_SNAPSHOT_AT_2025_02_01_SQL,
    "employee_department_moves": feed.EMPLOYEE_DEPARTMENT_MOVES_SQL,
    "preview_change": publish.PREVIEW_SALARY_TIMES_TEN_SQL,
    "discard_change": publish.DISCARD_SALARY_TIMES_TEN_SQL,
    "publish_change": publish.PUBLISH_SALARY_PLUS_100_SQL,
    "salary_change_transaction": publish.PUBLISH_SALARY_PLUS_100_SQL,
    "backup_tables": backup.BACKUP_MANIFEST_SQL,
    "load_staff_tables": backup.LOAD_STAFF_TABLES_SQL,
    "stream_employee_changes": feed.APPLY_EMPLOYEE_CHANGES_SQL,
    "stream_assignment_dedupe": changes.DEDUPE_ASSIGNMENTS_SQL,
    "stream_daily_shift_counts": stream_assignments.DAILY_SHIFT_COUNTS_SQL,
    "stream_contract_submissions": submissions.INGEST_CONTRACT_SUBMISSIONS_SQL,
    "roster_gaps": scheduling.ROSTER_GAPS_2024_TO_FEBRUARY_2025_SQL,
    "contract_gaps": history.CONTRACT_GAPS_SQL,
    "weekly_overtime": scheduling.WEEKLY_OVERTIME_SQL,
    "short_rest_after_night": scheduling.SHORT_REST_AFTER_NIGHT_SQL,
    "salary_above_role_avg": reports.SALARY_ABOVE_ROLE_AVG_SQL,
    "shifts_without_first_aid": scheduling.SHIFTS_WITHOUT_FIRST_AID_SQL,
    "run_staff_changes": maintenance.STAFF_CHANGES_SQL,
    "merge_duplicate_roles": maintenance.REPEATED_ROLES_SQL,
    "purge_assignments_by_month": monthly.PURGE_BY_MONTH_BEFORE_2024_03_10_SQL,
    "monthly_timesheets": timesheets.MONTHLY_TIMESHEETS_SQL,
    "employee_history": record_history.EMPLOYEE_HISTORY_SQL,
    "run_monthly_payroll": payroll.PAYSLIPS_OF_JUNE_2024_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cur = duck(folder).execute(CASES[name])
    expected = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    assert as_bag(df.collect()) == as_bag(expected)
