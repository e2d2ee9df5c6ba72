"""Physical plans: no Python in the hot path, no cartesian products, filters pushed into scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from staffline import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PLANNED = ["department_salary_budget", "salary_above_dept_avg_subquery", "salary_above_dept_avg_window",
           "available_employees_not_in", "available_employees_not_exists", "top_active_employees",
           "weekly_roster", "monthly_payroll_by_department", "salary_percentiles_by_department",
           "data_quality_report", "apply_employee_changes", "ingest_contract_submissions",
           "longest_work_streak", "employee_year_summary", "purge_unused_roles", "check_foreign_keys"]


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_year_filter_reaches_parquet(spark, data_root):
    text = plan(jobs.department_salary_budget(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date,2024-01-01)" in text
    text = plan(jobs.top_active_employees(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(work_date,2024-01-01), LessThan(work_date,2025-01-01)" in text
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_requested_columns(spark, data_root):
    text = plan(jobs.scan_table(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<employee_id:bigint,phone:string>" in text


@pytest.mark.parametrize("name", ["current_contract_asof", "employee_profile", "employee_year_summary"])
def test_per_key_picks_limit_before_the_shuffle(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "SortAggregate" not in text


def test_window_form_does_not_window_every_contract(spark, data_root):
    tree = plan(jobs.salary_above_dept_avg_window(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    # The department window reads the (department, salary) aggregate, which stands below it.
    assert tree.index("Window") < tree.rindex("HashAggregate")


def test_dedupe_aggregates_without_sorting(spark, data_root):
    text = plan(jobs.dedupe_assignments(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in text and "Window" not in text and "Sort" not in text


@pytest.mark.parametrize("name", ["contract_history", "salary_growth_per_employee"])
def test_neighbouring_contracts_take_one_shuffle(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert text.count("Exchange\n") == 1 or text.count(") Exchange") == 1


def test_preview_of_a_column_change_does_not_join(spark, data_root):
    text = plan(jobs.preview_change(spark, f"{data_root}/sf0.001"))
    assert "Join" not in text and "Exchange" not in text


@pytest.mark.parametrize("name", ["longest_work_streak", "weekly_overtime", "double_booked_employees", "night_shift_share"])
def test_tasks_per_employee_grow_with_the_assignments(spark, data_root, name, monkeypatch):
    monkeypatch.setattr("staffline.plans.spread.ROWS_PER_PARTITION", 100)
    folder = f"{data_root}/sf0.001"
    df = getattr(jobs, name)(spark, folder)
    assert plan(df).split("\n\n")[0].count("- Exchange (") == 1
    assert df.rdd.getNumPartitions() == -(-jobs.read_table(spark, folder, "shift_assignment").count() // 100)


def test_quality_report_counts_each_grouping_on_its_own(spark, data_root):
    tree = plan(jobs.data_quality_report(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    assert "Expand" not in tree  # repeats are counted per grouping, not on copies of all rows


def test_assignments_are_dealt_once_for_shifts_and_busy_days(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which exchanges are shared
    try:
        text = plan(jobs.shifts_without_first_aid(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert text.count("shift_assignment.parquet]") == 1
