"""Data-quality rules find every injected defect and nothing on clean data."""

from __future__ import annotations

import pytest
from helpers import d, m

from staffline.operators import quality, submissions
from staffline.sources.schemas import SCHEMAS


def test_duplicates_and_wrong_department(hand):
    dups = [tuple(r) for r in quality.find_duplicate_assignments(hand["shift_assignment"]).collect()]
    assert dups == [(1, 1, d("2024-01-15"), 2)]
    wrong = quality.check_assignment_department(hand["shift_assignment"], hand["employee"]).collect()
    assert [r.assignment_id for r in wrong] == [6]


def test_keys_and_references_on_broken_data(hand, spark):
    tables = dict(hand)
    tables["employee"] = hand["employee"].unionByName(spark.createDataFrame(
        [(1, "Made Up Copy", None, 1, 1, None), (None, "Made Up Null", None, 9, 1, None)],
        SCHEMAS["employee"]))
    pk = {(r.table_name, r.key_value): r.copies for r in quality.check_primary_keys(
        tables, ["employee", "department"]).collect()}
    assert pk == {("employee", 1): 2, ("employee", None): 1}
    fk = {(r.table_name, r.column_name, r.row_id, r.missing_key)
          for r in quality.check_foreign_keys(tables).collect()}
    assert fk == {("employee", "department_id", None, 9)}
    assert quality.check_foreign_keys(hand).count() == 0


def test_unique_phone_ignores_nulls(hand, spark):
    e = hand["employee"].unionByName(spark.createDataFrame(
        [(7, "Made Up", "0500000001", 1, 1, None), (8, "Made Up", "050-0000001", 1, 1, None)],
        SCHEMAS["employee"]))
    assert [tuple(r) for r in quality.check_unique_phone(e).collect()] == [("0500000001", 2)]


def test_report_has_eighteen_rules(hand):
    rows = {(r.table_name, r.rule): r.violations for r in quality.data_quality_report(hand).collect()}
    assert len(rows) == 18
    assert rows[("shift_assignment", "unique_assignment")] == 1
    assert rows[("shift_assignment", "own_department")] == 1
    assert rows[("employee_contract", "min_salary")] == 0
    assert sum(rows.values()) == 2


def test_enforce_unique_fails_then_repairs(hand, spark, tmp_path):
    with pytest.raises(quality.DuplicateAssignments) as err:
        quality.enforce_unique_assignments(spark, hand["shift_assignment"], str(tmp_path / "a"))
    assert err.value.groups.count() == 1
    assert not (tmp_path / "a").exists()
    saved = quality.enforce_unique_assignments(spark, hand["shift_assignment"], str(tmp_path / "b"),
                                               repair=True)
    assert saved.count() == 9


def test_reject_whole_batch(hand, spark):
    batch = spark.createDataFrame(
        [(1, 100, 1, m("2000.00"), d("2025-01-01"), None, None),
         (2, 1, 99, m("6000.00"), None, None, None),
         (3, 101, 1, m("6000.00"), d("2025-01-01"), None, None)],
        SCHEMAS["contract_submission"])
    with pytest.raises(submissions.InsertRejected) as err:
        submissions.reject_invalid_insert(hand["employee_contract"], hand["employee"], batch)
    got = sorted((r.submission_id, r.rule) for r in err.value.violations.collect())
    assert got == [(1, "min_salary"), (2, "duplicate_key"), (2, "not_null"), (2, "unknown_employee")]
    good = batch.where("submission_id = 3")
    assert submissions.reject_invalid_insert(hand["employee_contract"], hand["employee"], good).count() == 9
