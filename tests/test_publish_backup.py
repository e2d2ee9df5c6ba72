"""Preview, discard, publish and verify; backup, restore and load round trips."""

from __future__ import annotations

import pytest
from helpers import m
from pyspark.sql import functions as F

from staffline.operators import publish
from staffline.sources import backup
from staffline.sources.schemas import SCHEMAS, STAFF_TABLES


def total(df):
    return df.agg(F.sum("salary")).first()[0]


def test_preview_discard_publish_verify(hand, spark, tmp_path):
    c = hand["employee_contract"]
    preview = publish.preview_change(c, publish.salary_times(10))
    assert preview.count() == 8 and total(preview.withColumnRenamed("new_salary", "salary")) == m("610001.50")
    kept = publish.discard_change(c, publish.salary_times(10), F.col("salary") > 100000)
    assert total(kept) == m("61000.15")
    folder = str(tmp_path / "pub")
    saved = publish.publish_change(spark, c, publish.salary_plus(100), folder)
    assert total(saved) == m("61800.15")
    with pytest.raises(publish.PublishRefused):
        publish.publish_change(spark, c, publish.salary_plus(100), folder)
    match = publish.verify_published(spark, publish.salary_plus(100)(c), folder).first()
    assert (match.row_count, match.missing_rows, match.unexpected_rows) == (8, 0, 0)
    miss = publish.verify_published(spark, c, folder).first()
    assert (miss.missing_rows, miss.unexpected_rows) == (8, 8)


def test_publish_refuses_null_key(hand, spark, tmp_path):
    broken = hand["employee_contract"].unionByName(
        spark.createDataFrame([(None, 1, m("6000"), None, None)], SCHEMAS["employee_contract"]))
    with pytest.raises(publish.PublishRefused):
        publish.publish_change(spark, broken, publish.salary_plus(100), str(tmp_path / "x"))
    assert not (tmp_path / "x").exists()


def test_backup_restore_round_trip(hand, spark, tmp_path):
    manifest = {r.table_name: r.row_count for r in
                backup.backup_tables(spark, hand, str(tmp_path / "b")).collect()}
    assert manifest == {n: hand[n].count() for n in STAFF_TABLES}
    with pytest.raises(backup.BackupError):
        backup.backup_tables(spark, hand, str(tmp_path / "b"))
    report = backup.restore_tables(spark, str(tmp_path / "b"), str(tmp_path / "r")).collect()
    assert all(r.expected_rows == r.restored_rows and r.missing_parent_rows == 0 for r in report)
    for n in STAFF_TABLES:
        back = spark.read.parquet(str(tmp_path / "r" / n))
        assert back.schema == SCHEMAS[n]
        assert back.exceptAll(hand[n]).count() == 0 == hand[n].exceptAll(back).count()


def test_restore_refuses_incomplete_backup(hand, spark, tmp_path):
    hand["department"].write.parquet(str(tmp_path / "partial" / "department"))
    with pytest.raises(backup.BackupError):
        backup.restore_tables(spark, str(tmp_path / "partial"), str(tmp_path / "r"))


def test_load_rejects_bad_rows(hand, spark, tmp_path):
    src = tmp_path / "src"
    tables = dict(hand)
    tables["employee"] = hand["employee"].unionByName(spark.createDataFrame(
        [(2, "Made Up Copy", None, 1, 1, None), (8, "Made Up Orphan", None, 77, 1, None)],
        SCHEMAS["employee"]))
    for n in STAFF_TABLES:
        tables[n].write.parquet(str(src / f"{n}.parquet"))
    report = {r.table_name: (r.rows_read, r.rows_written, r.rows_rejected) for r in
              backup.load_staff_tables(spark, str(src), str(tmp_path / "t"), str(tmp_path / "q")).collect()}
    assert report["employee"] == (8, 5, 3)
    rules = sorted(r.rule for r in spark.read.parquet(str(tmp_path / "q" / "employee")).collect())
    assert rules == ["duplicate_key", "duplicate_key", "foreign_key:department_id"]
    accepted = spark.read.parquet(str(tmp_path / "t" / "employee"))
    assert accepted.schema == SCHEMAS["employee"] and accepted.count() == 5
    clean = spark.read.parquet(str(tmp_path / "q" / "department"))
    assert clean.count() == 0 and clean.columns == [*SCHEMAS["department"].fieldNames(), "rule"]
    assert SCHEMAS["department"].fieldNames() == ["department_id", "department_name"]
