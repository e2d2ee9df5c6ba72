"""Properties on random small tables: paired forms agree, deletes and dedupe are idempotent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staffline.operators import changes, reports
from staffline.sources.schemas import SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

employees_st = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3)), min_size=1, max_size=12)
contracts_st = st.lists(st.tuples(st.integers(1, 14), st.integers(0, 6), st.integers(0, 1500)),
                        min_size=0, max_size=25)
assignments_st = st.lists(st.tuples(st.integers(1, 14), st.integers(1, 3), st.integers(0, 3)),
                          min_size=0, max_size=25)


def build(spark, employees, contracts, assignments):
    emp = spark.createDataFrame(
        [(i, f"Made Up {i}", None, dep, role, None) for i, (dep, role) in enumerate(employees, 1)],
        SCHEMAS["employee"])
    con = spark.createDataFrame(
        [(i, e, Decimal(cents) / 100 + 5000, dt.date(2023, 12, 30) + dt.timedelta(days=day), None)
         for i, (e, day, cents) in enumerate(contracts, 1)], SCHEMAS["employee_contract"])
    asg = spark.createDataFrame(
        [(i, e, s, dt.date(2024, 1, 14) + dt.timedelta(days=day), 1)
         for i, (e, s, day) in enumerate(assignments, 1)], SCHEMAS["shift_assignment"])
    return emp, con, asg


def bag(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(map(str, r)))


@SETTINGS
@given(employees=employees_st, contracts=contracts_st, assignments=assignments_st)
def test_paired_forms_agree(spark, employees, contracts, assignments):
    emp, con, asg = build(spark, employees, contracts, assignments)
    dep = spark.createDataFrame([(i, f"Dept {i}") for i in range(1, 4)], SCHEMAS["department"])
    assert bag(reports.veteran_employees_join(emp, con, (1, 2), "2024-01-01")) == \
        bag(reports.veteran_employees_intersect(emp, con, (1, 2), "2024-01-01"))
    assert bag(reports.role_diversity_having(emp, dep)) == bag(reports.role_diversity_derived(emp, dep))
    assert bag(reports.salary_above_dept_avg_subquery(con, emp)) == \
        bag(reports.salary_above_dept_avg_window(con, emp))
    assert bag(reports.available_employees_not_in(emp, asg, "2024-01-15")) == \
        bag(reports.available_employees_not_exists(emp, asg, "2024-01-15"))


@SETTINGS
@given(employees=employees_st, contracts=contracts_st, assignments=assignments_st)
def test_deletes_and_dedupe_are_idempotent(spark, employees, contracts, assignments):
    _, con, asg = build(spark, employees, contracts, assignments)
    once = changes.dedupe_assignments(asg)
    assert bag(changes.dedupe_assignments(once)) == bag(once)
    assert once.groupBy("employee_id", "shift_id", "work_date").count().where("count > 1").count() == 0
    purged = changes.purge_old_assignments(asg, "2024-01-16")
    assert bag(changes.purge_old_assignments(purged, "2024-01-16")) == bag(purged)
    future = changes.purge_future_contracts(con, "2024-01-02")
    assert bag(changes.purge_future_contracts(future, "2024-01-02")) == bag(future)
