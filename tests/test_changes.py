"""Row changes, schema changes and deletes on the hand-made database."""

from __future__ import annotations

import pytest
from helpers import d, m

from staffline.operators import changes
from staffline.sources.schemas import SCHEMAS


def by_key(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_raise_rounds_half_up_and_only_early_contracts(hand):
    out = by_key(changes.raise_veteran_salaries(hand["employee_contract"], hand["employee"]),
                 "contract_id", "salary")
    assert out[1] == m("5500.17") and out[2] == m("7700.00")
    assert out[3] == m("9000.00") and out[6] == m("6000.00")


def test_promote_role_only_that_department(hand):
    out = by_key(changes.promote_role(hand["employee"], hand["job_role"]), "employee_id", "role_id")
    assert out == {1: 1, 2: 2, 3: 1, 4: 2, 5: 3, 6: 1}


def test_promote_role_errors(hand, spark):
    with pytest.raises(changes.RoleLookupError):
        changes.promote_role(hand["employee"], hand["job_role"], to_role="No Such Role")
    doubled = hand["job_role"].unionByName(spark.createDataFrame([(9, "Guide")], SCHEMAS["job_role"]))
    with pytest.raises(changes.RoleLookupError):
        changes.promote_role(hand["employee"], doubled, from_role="Guide")
    same = changes.promote_role(hand["employee"], hand["job_role"], from_role="No Such Role")
    assert same.count() == 6


def test_relocate_overwrites_null_location(hand):
    out = by_key(changes.relocate_offices(hand["office"]), "office_id", "office_location")
    assert out == {1: "North Wing - Level 2", 2: "North Wing - Level 2", 3: "East Wing", 4: "West Wing"}


def test_purges_keep_boundaries_and_nulls(hand, spark):
    a = hand["shift_assignment"].unionByName(
        spark.createDataFrame([(11, 1, 1, None, 1)], SCHEMAS["shift_assignment"]))
    kept = sorted(by_key(changes.purge_old_assignments(a), "assignment_id", "work_date"))
    assert kept == [5, 7, 8, 9, 10, 11]
    twice = changes.purge_old_assignments(changes.purge_old_assignments(a))
    assert twice.count() == 6
    left = sorted(by_key(changes.purge_future_contracts(hand["employee_contract"]), "contract_id", "salary"))
    assert left == [1, 2, 3, 4, 5, 6, 7]


def test_purge_unused_roles_not_in_semantics(hand, spark):
    assert sorted(by_key(changes.purge_unused_roles(hand["job_role"], hand["employee"]),
                         "role_id", "role_name")) == [1, 2, 3]
    with_null = hand["employee"].unionByName(
        spark.createDataFrame([(7, "Made Up", None, 1, None, None)], SCHEMAS["employee"]))
    assert changes.purge_unused_roles(hand["job_role"], with_null).count() == 4
    nobody = hand["employee"].where("false")
    assert changes.purge_unused_roles(hand["job_role"], nobody).count() == 0


def test_dedupe_keeps_lowest_id_and_is_idempotent(hand, spark):
    a = hand["shift_assignment"].unionByName(spark.createDataFrame(
        [(12, None, 1, d("2024-01-15"), 1), (13, None, 1, d("2024-01-15"), 1)], SCHEMAS["shift_assignment"]))
    once = changes.dedupe_assignments(a)
    assert sorted(by_key(once, "assignment_id", "shift_id")) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13]
    assert sorted(map(tuple, changes.dedupe_assignments(once).collect())) == sorted(map(tuple, once.collect()))


def test_truncate_cascade_keeps_schemas(hand):
    out = changes.truncate_cascade(hand, ["job_role"])
    counts = {n: df.count() for n, df in out.items()}
    assert counts == {"department": 5, "job_role": 0, "office": 4, "shift": 3, "employee": 0,
                      "employee_contract": 0, "shift_assignment": 0}
    assert out["employee"].schema == hand["employee"].schema


def test_add_columns(hand):
    without = hand["employee"].drop("birth_date")
    added = changes.add_birth_date(without)
    assert added.columns[-1] == "birth_date" and added.where("birth_date IS NOT NULL").count() == 0
    assert changes.add_birth_date(hand["employee"]).collect() == hand["employee"].collect()
    assert changes.add_office_location(hand["office"].drop("office_location")).schema == hand["office"].schema


def test_default_start_date_only_fills_nulls(spark):
    rows = [(1, 10, 1, m("6000"), None, None, None), (2, 11, 1, m("6000"), d("2025-01-01"), None, None)]
    subs = spark.createDataFrame(rows, SCHEMAS["contract_submission"])
    out = by_key(changes.default_start_date(subs, "2026-03-17"), "submission_id", "start_date")
    assert out == {1: d("2026-03-17"), 2: d("2025-01-01")}
