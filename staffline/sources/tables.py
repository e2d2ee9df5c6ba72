"""Reading and appending stored staff tables.

A stored table is a Parquet folder or file named ``<name>.parquet`` under a data
folder. Tables are always read under their declared schema; a stored column that
is missing or of another type is an error, never a silent NULL column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffline.session import modification_time, path_exists
from staffline.sources.schemas import ALL_TABLES, SCHEMAS, STAFF_TABLES

# Stored tables whose schema was already checked: (path, table, modification time).
_CHECKED: set[tuple[str, str, int]] = set()


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_stored_schema(stored: StructType, declared: StructType, name: str) -> None:
    """Fail if a declared column is missing from ``stored`` or has another type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table at ``path`` under the declared schema of ``name``.

    The stored schema comes from the Parquet footers only, so the check reads no
    row data; it is repeated only when the path has been modified since.
    """
    declared = SCHEMAS[name]
    seen = (path, name, modification_time(spark, path))
    if seen not in _CHECKED:
        check_stored_schema(spark.read.parquet(path).schema, declared, name)
        _CHECKED.add(seen)
    return spark.read.schema(declared).parquet(path)


def read_paths(spark: SparkSession, paths: Iterable[str], name: str) -> DataFrame:
    """Read one table stored as several folders (a base and appended parts) as one DataFrame."""
    paths = list(paths)
    for path in paths:
        read_path(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a data folder under its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return read_path(spark, table_path(folder, name), name)


def scan_table(spark: SparkSession, folder: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one stored table, optionally keeping only ``columns`` in the given order.

    Asking for a column the table lacks is an error. The projection reaches the
    Parquet reader, so only the requested columns are read.
    """
    df = read_table(spark, folder, name)
    if columns is None:
        return df
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name} has no column(s) {missing}")
    return df.select(*columns)


def read_tables(spark: SparkSession, folder: str,
                names: Iterable[str] = ALL_TABLES) -> dict[str, DataFrame]:
    """Read several tables of a data folder into a name-to-DataFrame mapping."""
    return {name: read_table(spark, folder, name) for name in names}


def read_staff_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seven staff tables of a data folder."""
    return read_tables(spark, folder, STAFF_TABLES)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df``'s columns to the declared schema of ``name``, by name."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def insert_rows(table: DataFrame, rows: DataFrame, name: str = "employee_contract") -> DataFrame:
    """The table followed by ``rows``, matched by column name; no checks applied."""
    return conform(table, name).unionByName(conform(rows, name))


def append_rows(spark: SparkSession, path: str, rows: DataFrame, name: str) -> DataFrame:
    """Append ``rows`` to the stored table at ``path`` under its schema; return it read back.

    A path that does not exist yet is created, so a new folder can hold only the
    appended part of a table whose other parts are read-only.
    """
    if path_exists(spark, path):
        read_path(spark, path, name)
        conform(rows, name).write.mode("append").parquet(path)
    else:
        conform(rows, name).write.mode("errorifexists").parquet(path)
    return read_path(spark, path, name)
