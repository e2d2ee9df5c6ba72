"""Streams read in several micro-batches, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import shutil

import pytest
from helpers import as_bag

from staffline import jobs
from staffline.operators import changes, feed, submissions
from staffline.sources.tables import read_table
from staffline.streaming import assignments as sa
from staffline.streaming import change_feed as cf
from staffline.streaming import submissions as ss


def split_into_files(spark, folder, name, parts, target):
    """Write table ``name`` as ``parts`` files in arrival order, one folder per part."""
    df = read_table(spark, folder, name)
    key = df.columns[0]
    for i in range(parts):
        df.where(f"pmod({key}, {parts}) = {i}").coalesce(1).write.parquet(str(target / f"part{i}"))
    return [target / f"part{i}" for i in range(parts)]


def feed_parts(parts, source):
    """Move prepared part files into the stream's source folder."""
    source.mkdir(exist_ok=True)
    for p in parts:
        for f in p.glob("*.parquet"):
            shutil.copy(f, source / f"{p.name}-{f.name}")


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


def run_in_two_sessions(start, parts, source, compact=None):
    """Feed half the files, run to the end, stop; feed the rest and restart on the same checkpoint.

    ``compact``, if given, runs between the two sessions.
    """
    half = len(parts) // 2
    feed_parts(parts[:half], source)
    for q in start():
        q.awaitTermination()
    if compact:
        compact()
    feed_parts(parts[half:], source)
    for q in start():
        q.awaitTermination()


def test_assignment_streams_survive_restart(spark, folder, tmp_path):
    parts = split_into_files(spark, folder, "shift_assignment", 4, tmp_path / "prep")
    source, out_a, out_b = tmp_path / "src", str(tmp_path / "dedupe"), str(tmp_path / "counts")
    run_in_two_sessions(
        lambda: [sa.start_assignment_dedupe(spark, str(source), out_a, files_per_batch=1),
                 sa.start_daily_shift_counts(spark, str(source), out_b, files_per_batch=1, compact_every=3)],
        parts, source, lambda: sa.compact(spark, out_b))
    expected = changes.dedupe_assignments(read_table(spark, folder, "shift_assignment"))
    assert as_bag(sa.clean_assignments(spark, out_a).collect()) == as_bag(expected.collect())
    counts = jobs.shift_coverage_daily(spark, folder).drop("headcount")
    assert as_bag(sa.daily_shift_counts(spark, out_b).collect()) == as_bag(counts.collect())


def test_change_feed_stream_survives_restart(spark, folder, tmp_path):
    parts = split_into_files(spark, folder, "employee_change", 3, tmp_path / "prep")
    employee, contracts, assignments = (read_table(spark, folder, n) for n in
                                        ("employee", "employee_contract", "shift_assignment"))
    source, out = tmp_path / "src", str(tmp_path / "out")
    run_in_two_sessions(
        lambda: [cf.start_employee_change_stream(spark, str(source), out, employee, contracts,
                                                 assignments, files_per_batch=1, compact_every=2, bucket_rows=7)],
        parts, source, lambda: cf.compact(spark, out))
    expected = feed.apply_employee_changes(employee, read_table(spark, folder, "employee_change"),
                                           contracts, assignments).employees
    assert as_bag(cf.current_employees(spark, out).collect()) == as_bag(expected.collect())


def test_submission_stream_survives_restart(spark, folder, tmp_path):
    parts = split_into_files(spark, folder, "contract_submission", 3, tmp_path / "prep")
    contracts, employee = read_table(spark, folder, "employee_contract"), read_table(spark, folder, "employee")
    source, out = tmp_path / "src", str(tmp_path / "out")
    run_in_two_sessions(
        lambda: ss.start_submission_streams(spark, str(source), out, contracts, employee, files_per_batch=1,
                                            compact_every=2),
        parts, source, lambda: ss.compact(spark, out))
    subs = read_table(spark, folder, "contract_submission")
    expected = submissions.submission_statuses(subs, contracts, employee)
    assert as_bag(ss.stream_statuses(spark, out, contracts, employee).collect()) == as_bag(expected.collect())
    accepted = expected.where("status = 'accepted'").select(*submissions.CONTRACT_COLUMNS)
    version = ss.publish_intake(spark, out, contracts, employee)
    assert ss.publish_intake(spark, out, contracts, employee) == version
    stored = spark.read.parquet(f"{version}/employee_contract").select(*submissions.CONTRACT_COLUMNS)
    assert as_bag(stored.collect()) == as_bag(accepted.collect())
    assert spark.read.parquet(f"{version}/quarantine").count() == expected.where("status <> 'accepted'").count()


def test_replayed_epoch_is_written_once(spark, tmp_path):
    from staffline.streaming.epochs import read_epochs, write_epoch

    root = str(tmp_path / "log")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    first = write_epoch(rows, root, 0)
    again = write_epoch(rows.union(rows), root, 0)  # a replay of batch 0
    assert first == again
    assert read_epochs(spark, root, "k bigint, v string").count() == 2


def test_small_batches_touch_only_their_own_rows(spark, tmp_path):
    employee = spark.range(1000).selectExpr(
        "id AS employee_id", "'n' AS full_name", "'0' AS phone", "1L AS department_id", "1L AS role_id",
        "DATE'1990-01-01' AS birth_date")
    folder = cf._write_starting(spark, str(tmp_path / "start"), employee, spark.range(5).toDF("employee_id"), 20)
    assert cf.starting_rows(spark, folder).count() == 1000
    few = cf.starting_rows(spark, folder, spark.range(2).toDF("employee_id"))
    assert {0, 1} <= {r[0] for r in few.select("employee_id").collect()} and few.count() < 100

    source, out, prep = tmp_path / "src", str(tmp_path / "out"), tmp_path / "prep"
    row = "id AS assignment_id, id % 50 AS employee_id, 1L AS shift_id, DATE'2024-01-01' AS work_date, 2L AS assigned_department_id"
    spark.range(100, 300).selectExpr(*row.split(", ")).coalesce(1).write.parquet(str(prep / "a"))
    spark.range(3).selectExpr(*row.split(", ")).coalesce(1).write.parquet(str(prep / "b"))
    for part in ("a", "b"):
        feed_parts([prep / part], source)
        sa.start_assignment_dedupe(spark, str(source), out).awaitTermination()
    assert spark.read.parquet(f"{out}/lowest/epoch=1").count() == 3
    assert {r[0] for r in sa.clean_assignments(spark, out).select("assignment_id").collect()} == {0, 1, 2, *range(103, 150)}


def test_log_is_folded_once_it_has_doubled(spark, tmp_path):
    from staffline.streaming.epochs import fold_if_due, read_epochs, write_epoch

    root, schema, folds = str(tmp_path / "log"), "k bigint, v bigint", []
    for epoch, rows in enumerate([50_000, 10, 60_000]):
        write_epoch(spark.range(rows).selectExpr("id AS k", f"{epoch} * 1000000L + id AS v"), root, epoch)
        fold_if_due(spark, root, schema, ["k"], epoch, 1)
        folds.append(len(list((tmp_path / "log" / "_compacted").glob("upto=*"))))
    assert folds == [1, 1, 2]
    assert read_epochs(spark, root, schema).where("v >= 2000000").count() == 60_000
