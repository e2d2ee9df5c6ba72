"""Loading, backing up and restoring the seven staff tables.

A backup folder holds one Parquet folder per table and a ``_manifest`` of row
counts, written last: a backup without it is incomplete and is refused.
Tables are written in parallel by the executors; only counts reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staffline.operators.changes import truncate_cascade
from staffline.operators.quality import reference_flags
from staffline.session import list_folder, path_exists, rename
from staffline.sources.schemas import REFERENCES, SCHEMAS, STAFF_TABLES, key_of, required_columns
from staffline.sources.tables import append_rows, read_path, read_table

MANIFEST = "_manifest"
# Folder name Spark gives the partition of rows whose partition value is NULL.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
T = TypeVar("T")


def per_table(work: Callable[[str], T], names: Iterable[str]) -> dict[str, T]:
    """Run ``work`` for each table name as concurrent Spark jobs; results by name.

    The tables are independent, so their jobs share the cluster instead of
    waiting for one another; small tables no longer leave executors idle.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return dict(zip(names, pool.map(work, names)))


class BackupError(RuntimeError):
    """A backup target exists, a manifest is missing, or a restored count differs."""


def _stored_count(spark: SparkSession, path: str) -> int:
    # Row counts of Parquet files come from their footers; no column is decoded.
    return spark.read.parquet(path).count()


def backup_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str,
                  names: tuple[str, ...] = STAFF_TABLES) -> DataFrame:
    """Write every table with its schema to a new folder, then the row-count manifest.

    The manifest holds the counts of the source; a copy that lacks rows is an error.
    """
    root = path.rstrip("/")
    if path_exists(spark, root):
        raise BackupError(f"backup folder exists: {root}")

    def save(n: str) -> int:
        tables[n].write.mode("errorifexists").parquet(f"{root}/{n}")
        rows, stored = tables[n].count(), _stored_count(spark, f"{root}/{n}")
        if rows != stored:
            raise BackupError(f"{n} has {rows} rows, but {stored} were written")
        return rows

    counts = per_table(save, names)
    manifest = spark.createDataFrame([(n, counts[n]) for n in names], "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{MANIFEST}")
    return spark.read.parquet(f"{root}/{MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    root = path.rstrip("/")
    if not path_exists(spark, f"{root}/{MANIFEST}"):
        raise BackupError(f"no manifest in {root}: the backup is incomplete")
    return spark.read.schema("table_name string, row_count bigint").parquet(f"{root}/{MANIFEST}")


def rows_missing_parents(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """Rows of ``name`` with at least one non-NULL reference that has no parent row."""
    df, tests = reference_flags(tables, name)
    broken = F.lit(False)
    for _, test in tests:
        broken = broken | test
    return df.where(broken)


def restore_tables(spark: SparkSession, backup: str, target: str,
                   names: tuple[str, ...] = STAFF_TABLES) -> DataFrame:
    """Empty the staff tables in a new target folder, reload them and check them against the manifest.

    Every table is first written empty with its declared schema and read back, then
    the backup's rows are appended. Returns per table the manifest count, the restored count and the restored
    rows whose references lack a parent. Fails if any count differs.
    """
    manifest = {r.table_name: r.row_count for r in read_manifest(spark, backup).collect()}
    root, dst = backup.rstrip("/"), target.rstrip("/")
    if path_exists(spark, dst):
        raise BackupError(f"restore target exists: {dst}")
    lacking = [n for n in names if n not in manifest]
    if lacking:
        raise BackupError(f"manifest lacks {lacking}")

    emptied = truncate_cascade({n: read_path(spark, f"{root}/{n}", n) for n in names}, names)

    def reload(n: str) -> int:
        emptied[n].write.mode("errorifexists").parquet(f"{dst}/{n}")
        if read_path(spark, f"{dst}/{n}", n).count():
            raise BackupError(f"{n} was not emptied")
        append_rows(spark, f"{dst}/{n}", read_path(spark, f"{root}/{n}", n), n)
        return _stored_count(spark, f"{dst}/{n}")

    counts = per_table(reload, names)
    restored = {n: read_path(spark, f"{dst}/{n}", n) for n in names}
    wrong = {n: (manifest[n], counts[n]) for n in names if manifest[n] != counts[n]}
    if wrong:
        raise BackupError(f"restored counts differ from the manifest: {wrong}")
    parts = [
        rows_missing_parents(restored, n).agg(F.count(F.lit(1)).alias("missing_parent_rows")).select(
            F.lit(n).alias("table_name"), F.lit(manifest[n]).cast("long").alias("expected_rows"),
            F.lit(counts[n]).cast("long").alias("restored_rows"), "missing_parent_rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RESTORE_ROUND_TRIP_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS expected_rows, "
    f"(SELECT count(*) FROM {n}) AS restored_rows, "
    + (f"(SELECT count(*) FROM {n} c WHERE "
       + " OR ".join(
           f"(c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {par} p WHERE p.{pk} = c.{col}))"
           for ch, col, par, pk in REFERENCES if ch == n)
       + ")" if any(ch == n for ch, _, _, _ in REFERENCES) else "CAST(0 AS BIGINT)")
    + " AS missing_parent_rows"
    for n in STAFF_TABLES
)

BACKUP_MANIFEST_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in STAFF_TABLES
)


def _rejection_rule(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """``name`` with a ``rule`` column: the first rule the row breaks, NULL if none."""
    df = tables[name]
    key = key_of(name)
    copies = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__copies")).where("__copies > 1")
    df = df.join(copies, F.col(key).eqNullSafe(F.col("__key")), "left").drop("__key")
    missing = F.lit(False)
    for c in required_columns(name):
        missing = missing | F.col(c).isNull()
    rule = F.when(missing, F.lit("not_null")).when(F.col("__copies") > 1, F.lit("duplicate_key"))
    flagged = {**tables, name: df}
    df, tests = reference_flags(flagged, name)
    for column, test in tests:
        rule = rule.when(test, F.lit(f"foreign_key:{column}"))
    return df.select(*tables[name].columns, rule.alias("rule"))


def load_staff_tables(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Read the raw exports under declared schemas, write accepted rows and quarantine the rest.

    A row is rejected if a required column is NULL, its key occurs on more than
    one row, or a non-NULL reference has no parent in the input as read.
    Returns per table the rows read, written and rejected.

    Each table is ruled and written once, partitioned by the broken rule. The
    partition of rows that broke none holds exactly the table's columns and is
    renamed into place as the accepted table; the other partitions, one per
    rule, become the table's quarantine folder.
    """
    for folder in (target, quarantine):
        if path_exists(spark, folder):
            raise BackupError(f"output folder exists: {folder}")
    raw = {n: read_table(spark, source, n) for n in STAFF_TABLES}

    def load(n: str) -> tuple[str, int, int, int]:
        staging = f"{quarantine}/_staging/{n}-{uuid.uuid4().hex}"
        _rejection_rule(raw, n).write.partitionBy("rule").parquet(staging)
        accepted = f"{staging}/rule={DEFAULT_PARTITION}"
        if path_exists(spark, accepted):
            rename(spark, accepted, f"{target}/{n}")
        else:
            spark.createDataFrame([], SCHEMAS[n]).write.parquet(f"{target}/{n}")
        if any(x.startswith("rule=") for x in list_folder(spark, staging)):
            rename(spark, staging, f"{quarantine}/{n}")
        else:
            with_rule = StructType([*SCHEMAS[n].fields, StructField("rule", StringType())])
            spark.createDataFrame([], with_rule).write.parquet(f"{quarantine}/{n}")
        written = _stored_count(spark, f"{target}/{n}")
        rejected = spark.read.schema(SCHEMAS[n]).parquet(f"{quarantine}/{n}").count()
        read = raw[n].count()
        if read != written + rejected:
            raise BackupError(f"{n}: {read} rows read, but {written} written and {rejected} rejected")
        return (n, read, written, rejected)

    report = per_table(load, STAFF_TABLES)
    return spark.createDataFrame(
        [report[n] for n in STAFF_TABLES],
        "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def _load_sql() -> str:
    parts = []
    for n in STAFF_TABLES:
        key = key_of(n)
        conds = [f"{c} IS NULL" for c in required_columns(n)]
        conds.append(f"(SELECT count(*) FROM {n} x WHERE x.{key} = t.{key}) > 1")
        conds += [
            f"({col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {par} p WHERE p.{pk} = t.{col}))"
            for ch, col, par, pk in REFERENCES if ch == n
        ]
        bad = " OR ".join(conds)
        parts.append(
            f"SELECT '{n}' AS table_name, count(*) AS rows_read, "
            f"count(*) FILTER (WHERE NOT ({bad})) AS rows_written, "
            f"count(*) FILTER (WHERE {bad}) AS rows_rejected FROM {n} t")
    return " UNION ALL ".join(parts)


LOAD_STAFF_TABLES_SQL = _load_sql()
