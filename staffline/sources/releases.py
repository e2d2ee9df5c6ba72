"""Tables published together, and tables whose parts are replaced one at a time.

A release lists the folders that make up each table, part by part. It is written
last, in one step, and readers follow the latest one: they see all tables of a
release or none of them, and a run that fails leaves the one before in force.
Folders are never changed once written. To replace or drop a part of a table is
to publish a release that names another folder for it, or none.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffline.session import list_folder, rename

LISTING = "table_name string, part string, path string"
PREFIX = "release-"
#: Name of the only part of a table that is stored whole.
WHOLE = "all"


class StaleRelease(RuntimeError):
    """Another run published first; repeat the work on the release now in force."""


@dataclass(frozen=True)
class Release:
    """The folders of each table by part; number 0 is the state before the first release."""

    number: int = 0
    tables: dict[str, dict[str, str]] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
        """All parts of one table under a declared schema; empty if it has none."""
        paths = sorted(self.tables.get(name, {}).values())
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_release(spark: SparkSession, root: str) -> Release:
    """The release in force in a folder."""
    numbers = [int(n.removeprefix(PREFIX)) for n in list_folder(spark, root) if n.startswith(PREFIX)]
    if not numbers:
        return Release()
    tables: dict[str, dict[str, str]] = {}
    for row in spark.read.schema(LISTING).parquet(_path(root, max(numbers))).collect():
        parts = tables.setdefault(row.table_name, {})
        if row.part is not None:
            parts[row.part] = row.path
    return Release(max(numbers), tables)


def publish(spark: SparkSession, root: str, base: Release, tables: dict[str, dict[str, str]]) -> Release:
    """Put new lists of parts in force for the named tables; the other tables of ``base`` stay as they are.

    ``base`` is the release that the work started from. If it is no longer the
    latest one, nothing is published and ``StaleRelease`` is raised.
    """
    release = Release(base.number + 1, {**base.tables, **tables})
    rows = [(name, part, path) for name, parts in release.tables.items()
            for part, path in (parts or {None: None}).items()]
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, LISTING).coalesce(1).write.parquet(staging)
    try:
        rename(spark, staging, _path(root, release.number))
    except FileExistsError as exc:
        raise StaleRelease(f"release {release.number} of {root} exists already") from exc
    return release


def _path(root: str, number: int) -> str:
    return f"{root}/{PREFIX}{number:08d}"
