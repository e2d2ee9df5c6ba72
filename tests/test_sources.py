"""Reading under declared schemas, appending to stored tables, and rerunning the intake."""

from __future__ import annotations

import pytest
from helpers import d, m

from staffline.operators import submissions
from staffline.sources import backup
from staffline.sources.schemas import SCHEMAS, STAFF_TABLES
from staffline.sources.tables import SchemaMismatch, append_rows, read_path, read_table, scan_table


def test_scan_keeps_order_and_refuses_unknown_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    df = scan_table(spark, folder, "employee", ["phone", "employee_id"])
    assert df.columns == ["phone", "employee_id"]
    assert all(r.phone is None or r.phone.startswith("05") for r in df.collect())
    with pytest.raises(SchemaMismatch):
        scan_table(spark, folder, "employee", ["employee_id", "salary"])


def test_wrong_or_missing_stored_column_fails(hand, spark, tmp_path):
    hand["employee"].drop("phone").write.parquet(str(tmp_path / "employee.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column phone"):
        read_table(spark, str(tmp_path), "employee")
    hand["department"].selectExpr("cast(department_id as int) department_id", "department_name") \
        .write.parquet(str(tmp_path / "department.parquet"))
    with pytest.raises(SchemaMismatch, match="department_id is int"):
        read_table(spark, str(tmp_path), "department")


def test_load_fails_on_a_bad_export(hand, spark, tmp_path):
    src = tmp_path / "src"
    for n in STAFF_TABLES:
        df = hand[n].drop("salary") if n == "employee_contract" else hand[n]
        df.write.parquet(str(src / f"{n}.parquet"))
    with pytest.raises(SchemaMismatch):
        backup.load_staff_tables(spark, str(src), str(tmp_path / "t"), str(tmp_path / "q"))
    assert not (tmp_path / "t").exists()


def test_append_rows_keeps_schema(hand, spark, tmp_path):
    store = str(tmp_path / "contracts")
    hand["employee_contract"].write.parquet(store)
    rows = spark.createDataFrame([(1, 50, 1, m("6000.00"), None, None, None)], SCHEMAS["contract_submission"])
    out = append_rows(spark, store, rows, "employee_contract")
    assert out.count() == 9 and out.schema == SCHEMAS["employee_contract"]
    assert read_path(spark, store, "employee_contract").where("contract_id = 50").count() == 1


def test_intake_rerun_appends_nothing(hand, spark, tmp_path):
    import datetime as dt

    store = str(tmp_path / "contracts")
    hand["employee_contract"].write.parquet(store)
    at = dt.datetime(2026, 1, 5, 23, 30, tzinfo=dt.timezone.utc)
    # Made-up submissions: one good (repeated exactly), one below the minimum.
    subs = spark.createDataFrame([
        (1, 60, 1, m("6000.00"), None, None, at),
        (1, 60, 1, m("6000.00"), None, None, at),
        (2, 61, 2, m("100.00"), d("2025-01-01"), None, at),
    ], SCHEMAS["contract_submission"])
    first = {r.submission_id: (r.status, r.start_date) for r in submissions.ingest_contract_submissions(
        spark, subs, hand["employee"], store, str(tmp_path / "run1")).collect()}
    assert first == {1: ("accepted", d("2026-01-05")), 2: ("below_minimum", d("2025-01-01"))}
    assert read_path(spark, store, "employee_contract").count() == 9
    again = {r.submission_id: (r.status, r.start_date) for r in submissions.ingest_contract_submissions(
        spark, subs, hand["employee"], store, str(tmp_path / "run1")).collect()}
    assert again == first
    assert read_path(spark, store, "employee_contract").count() == 9
    assert spark.read.parquet(str(tmp_path / "run1" / "quarantine")).count() == 1


def test_intake_with_read_only_base(hand, spark, tmp_path):
    import datetime as dt

    from staffline.sources.tables import read_paths

    base, appended = str(tmp_path / "base"), str(tmp_path / "appended")
    hand["employee_contract"].write.parquet(base)
    at = dt.datetime(2026, 1, 5, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up submission of a new contract for employee 2.
    subs = spark.createDataFrame([(1, 70, 2, m("7000.00"), None, None, at)], SCHEMAS["contract_submission"])
    submissions.ingest_contract_submissions(spark, subs, hand["employee"], base, str(tmp_path / "r1"),
                                            append_to=appended)
    assert read_path(spark, base, "employee_contract").count() == 8
    assert read_paths(spark, [base, appended], "employee_contract").count() == 9
    again = submissions.ingest_contract_submissions(
        spark, subs, hand["employee"], [base, appended], str(tmp_path / "r2"), append_to=appended)
    assert [r.status for r in again.collect()] == ["duplicate_contract_id"]
    assert read_paths(spark, [base, appended], "employee_contract").count() == 9
