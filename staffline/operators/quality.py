"""Business rules of the staff tables, checked as distributed queries.

Parquet tables enforce no keys or CHECK rules, so each rule is a query that
returns the violating rows; only verdicts and counts reach the driver. A NULL
in a checked value passes, as in a SQL CHECK, unless the rule is about NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.plans.joins import null_safe_differs
from staffline.plans.spread import spread_by
from staffline.sources.schemas import ALL_TABLES, REFERENCES, STAFF_TABLES, key_of

MIN_SALARY = Decimal("5000.00")
ASSIGNMENT_TRIPLE = ("employee_id", "shift_id", "work_date")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_min_salary(contracts: DataFrame, minimum: Decimal | str = MIN_SALARY) -> DataFrame:
    """Contracts paid strictly below ``minimum``; NULL salaries pass."""
    return contracts.where(F.col("salary") < F.lit(Decimal(str(minimum))))


CHECK_MIN_SALARY_SQL = "SELECT * FROM employee_contract WHERE salary < 5000.00"


def find_duplicate_assignments(assignments: DataFrame) -> DataFrame:
    """(employee, shift, day) combinations entered more than once; NULL employees skipped."""
    entered = assignments.where(F.col("employee_id").isNotNull()).select(*ASSIGNMENT_TRIPLE)
    return (
        spread_by(assignments, entered, "employee_id")
        .groupBy(*ASSIGNMENT_TRIPLE).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


FIND_DUPLICATE_ASSIGNMENTS_SQL = """
SELECT employee_id, shift_id, work_date, count(*) AS copies FROM shift_assignment
WHERE employee_id IS NOT NULL GROUP BY employee_id, shift_id, work_date HAVING count(*) > 1
"""


def check_unique_phone(employee: DataFrame) -> DataFrame:
    """Phones, compared as stored, held by two or more employee rows; NULLs never collide."""
    return (
        employee.where(F.col("phone").isNotNull())
        .groupBy("phone").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


CHECK_UNIQUE_PHONE_SQL = """
SELECT phone, count(*) AS copies FROM employee WHERE phone IS NOT NULL
GROUP BY phone HAVING count(*) > 1
"""


def _key_groups(df: DataFrame, key: str) -> DataFrame:
    keys = df.select(F.col(key).alias("key_value"))
    return (
        spread_by(df, keys, "key_value").groupBy("key_value").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("key_value").isNull() | (F.col("copies") > 1))
    )


def check_primary_keys(tables: dict[str, DataFrame],
                       names: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Key values (each table's first column) that are NULL or occur more than once."""
    return _union_all([
        _key_groups(tables[n], key_of(n)).select(
            F.lit(n).alias("table_name"), F.col("key_value").cast("long"), "copies")
        for n in names
    ])


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {key_of(n)} AS key_value, count(*) AS copies FROM {n} "
    f"GROUP BY {key_of(n)} HAVING {key_of(n)} IS NULL OR count(*) > 1"
    for n in ALL_TABLES
)


def reference_flags(tables: dict[str, DataFrame], child: str) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """``child`` joined to the distinct keys of each parent, with one broken-reference test each.

    All references of a table are checked in one pass over it. A test is true
    when the column is not NULL and no parent has that key. A second join key,
    zero for every parent, spreads the rows without a reference over all tasks.
    """
    df = tables[child]
    tests = []
    for i, (c, column, parent, pkey) in enumerate(REFERENCES):
        if c != child:
            continue
        keys = tables[parent].select(F.col(pkey).alias(f"__p{i}")).distinct().withColumn(
            f"__ok{i}", F.lit(True))
        spread = F.when(F.col(column).isNull(), F.xxhash64(key_of(child))).otherwise(0)
        zero = F.col(f"__p{i}") % 1  # not a literal, which the optimizer would take out of the join keys
        df = df.join(keys, (F.col(column) == F.col(f"__p{i}")) & (spread == zero), "left")
        tests.append((column, F.col(column).isNotNull() & F.col(f"__ok{i}").isNull()))
    return df, tests


def _children() -> list[str]:
    return list(dict.fromkeys(child for child, _, _, _ in REFERENCES))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per child row and reference that points to no parent row."""
    parts = []
    for child in _children():
        df, tests = reference_flags(tables, child)
        broken = F.array(*[
            F.when(test, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("missing_key")))
            for column, test in tests
        ])
        parts.append(df.select(
            F.lit(child).alias("table_name"), F.col(key_of(child)).alias("row_id"),
            F.explode(F.filter(broken, lambda b: b.isNotNull())).alias("__b"),
        ).select("table_name", "__b.column_name", "row_id", "__b.missing_key"))
    return _union_all(parts)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, c.{key_of(child)} AS row_id, "
    f"c.{column} AS missing_key FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{column})"
    for child, column, parent, pkey in REFERENCES
)


def check_assignment_department(assignments: DataFrame, employee: DataFrame) -> DataFrame:
    """Assignments placed outside the employee's own department."""
    return (
        assignments.join(employee.select("employee_id", "department_id"), "employee_id")
        .where(null_safe_differs(F.col("assigned_department_id"), F.col("department_id")))
        .select("assignment_id", "employee_id", "assigned_department_id", "department_id")
    )


CHECK_ASSIGNMENT_DEPARTMENT_SQL = """
SELECT a.assignment_id, a.employee_id, a.assigned_department_id, e.department_id
FROM shift_assignment a JOIN employee e USING (employee_id)
WHERE a.assigned_department_id IS DISTINCT FROM e.department_id
"""


def _count_rule(table: str, rule: str, violating: DataFrame) -> DataFrame:
    return violating.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _sum_rule(table: str, rule: str, groups: DataFrame, amount: F.Column) -> DataFrame:
    return groups.agg(F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _one_row_per_rule(table: str, counted: DataFrame, violations: dict[str, F.Column]) -> DataFrame:
    """The sums of several rules' columns, from one pass over ``counted``."""
    sums = F.array(*(F.struct(F.lit(rule).alias("rule"), F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias("violations"))
                     for rule, amount in violations.items()))
    return counted.agg(sums.alias("__c")).select(F.explode("__c").alias("__r")).select(
        F.lit(table).alias("table_name"), "__r.rule", "__r.violations")


def _references(tables: dict[str, DataFrame], child: str) -> DataFrame:
    """Broken references of a table; for assignments also those outside the employee's department, in the same pass.

    Rows that refer to the same parents are counted first, so that far fewer take part in the joins.
    """
    key = key_of(child)
    alike = tables[child].groupBy(*(column for c, column, _, _ in REFERENCES if c == child)).agg(
        F.min(key).alias(key), F.count("*").alias("__rows"))
    df, tests = reference_flags({**tables, child: alike}, child)
    violations = {f"foreign_key:{column}": F.when(test, F.col("__rows")) for column, test in tests}
    if child == "shift_assignment":
        homes = tables["employee"].where(F.col("employee_id").isNotNull()).groupBy(
            F.col("employee_id").alias("__employee")).agg(F.collect_list(F.struct("department_id")).alias("__homes"))
        df = df.join(homes, F.col("employee_id") == F.col("__employee"), "left")
        elsewhere = F.filter("__homes", lambda home: ~home.department_id.eqNullSafe(F.col("assigned_department_id")))
        violations["own_department"] = F.when(F.col("__homes").isNotNull(), F.size(elsewhere) * F.col("__rows"))
    return _one_row_per_rule(child, df, violations)


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violating-row counts for every rule of the seven staff tables, zeros included."""
    parts = [
        _sum_rule(n, "primary_key", _key_groups(tables[n], key_of(n)), F.col("copies"))
        for n in STAFF_TABLES
    ]
    parts += [_references(tables, child) for child in _children()]
    parts.append(_sum_rule("shift_assignment", "unique_assignment",
                           find_duplicate_assignments(tables["shift_assignment"]), F.col("copies") - 1))
    parts.append(_count_rule("employee_contract", "min_salary",
                             check_min_salary(tables["employee_contract"])))
    parts.append(_sum_rule("employee", "unique_phone", check_unique_phone(tables["employee"]),
                           F.col("copies")))
    return _union_all(parts)


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(k), 0) AS BIGINT) AS violations "
     f"FROM (SELECT count(*) AS k FROM {n} GROUP BY {key_of(n)} "
     f"HAVING {key_of(n)} IS NULL OR count(*) > 1)" for n in STAFF_TABLES]
    + [f"SELECT '{child}', 'foreign_key:{column}', count(*) FROM {child} c WHERE c.{column} IS NOT NULL "
       f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{column})"
       for child, column, parent, pkey in REFERENCES]
    + ["SELECT 'employee_contract', 'min_salary', count(*) FROM employee_contract WHERE salary < 5000.00",
       "SELECT 'shift_assignment', 'unique_assignment', CAST(coalesce(sum(k - 1), 0) AS BIGINT) FROM "
       "(SELECT count(*) AS k FROM shift_assignment WHERE employee_id IS NOT NULL "
       "GROUP BY employee_id, shift_id, work_date HAVING count(*) > 1)",
       "SELECT 'employee', 'unique_phone', CAST(coalesce(sum(k), 0) AS BIGINT) FROM "
       "(SELECT count(*) AS k FROM employee WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) > 1)",
       "SELECT 'shift_assignment', 'own_department', count(*) FROM shift_assignment a "
       "JOIN employee e USING (employee_id) WHERE a.assigned_department_id IS DISTINCT FROM e.department_id"]
)


class DuplicateAssignments(ValueError):
    """The unique rule on (employee, shift, day) is broken; ``groups`` lists the duplicates."""

    def __init__(self, groups: DataFrame, count: int):
        super().__init__(f"{count} duplicate (employee_id, shift_id, work_date) groups")
        self.groups = groups
        self.count = count


def require_unique_assignments(assignments: DataFrame) -> None:
    """Raise ``DuplicateAssignments`` if any (employee, shift, day) repeats."""
    groups = find_duplicate_assignments(assignments)
    if groups.limit(1).count():
        raise DuplicateAssignments(groups, groups.count())


def enforce_unique_assignments(spark, assignments: DataFrame, path: str,
                               repair: bool = False) -> DataFrame:
    """Apply the unique rule on (employee, shift, day) and write the table to ``path``.

    Without ``repair`` any duplicate raises ``DuplicateAssignments`` and nothing
    is written. With it, the lowest id of each repeated triple is kept. The
    written table is read back and checked again.
    """
    from staffline.operators.changes import dedupe_assignments
    from staffline.sources.tables import read_path

    if not repair:
        require_unique_assignments(assignments)
    clean = dedupe_assignments(assignments) if repair else assignments
    clean.write.mode("errorifexists").parquet(path)
    saved = read_path(spark, path, "shift_assignment")
    require_unique_assignments(saved)
    return saved
