"""Reproducible generators of realistic contracts and shift assignments.

Every value is a function of the seed and the row's id through ``xxhash64``, and
employees are chosen through a dense index of their ids, so the same inputs
give the same rows on any cluster size or partitioning.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.plans.index import dense_index
from staffline.sources.schemas import MONEY

CONTRACT_FIRST_DAY = dt.date(2020, 1, 1)
CONTRACT_LAST_DAY = dt.date(2026, 8, 1)
SHIFT_FIRST_DAY = dt.date(2024, 1, 1)
SHIFT_LAST_DAY = dt.date(2025, 2, 28)

# Certification items a generated contract may list.
CERTIFICATION_ITEMS = (
    "first aid", "reptile handling", "large mammal care", "veterinary assistance",
    "aquatic life support", "bird handling", "venomous species", "crowd safety",
    "food hygiene", "forklift",
)


class GenerationError(ValueError):
    """The requested rows cannot be generated from the given tables."""


def _h(seed: int, tag: str, row_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(tag), row_id)


def _pick(seed: int, tag: str, row_id: Column, n: int) -> Column:
    return F.pmod(_h(seed, tag, row_id), F.lit(n))


def _indexed_count(indexed: DataFrame) -> int:
    return indexed.count()


def generate_contracts(employee: DataFrame, n: int = 20_000, seed: int = 0) -> DataFrame:
    """``n`` valid contracts with ids 1..n for existing employees.

    Salaries lie in 5,000.00 to 24,999.99, start dates in 2020-01-01 to
    2026-08-01, and about 30% of contracts list one certification.
    """
    spark: SparkSession = employee.sparkSession
    people = dense_index(employee, "employee_id")
    count = _indexed_count(people)
    if count == 0 and n > 0:
        raise GenerationError("no employees to give contracts to")
    rid = F.col("contract_id")
    days = (CONTRACT_LAST_DAY - CONTRACT_FIRST_DAY).days + 1
    items = F.array(*[F.lit(x) for x in CERTIFICATION_ITEMS])
    rows = spark.range(1, n + 1).select(F.col("id").alias("contract_id")).select(
        "contract_id",
        _pick(seed, "employee", rid, max(count, 1)).alias("__idx"),
        ((_pick(seed, "salary", rid, 2_000_000) + 500_000).cast("decimal(20,0)") / 100).cast(MONEY)
        .alias("salary"),
        F.date_add(F.lit(CONTRACT_FIRST_DAY), _pick(seed, "start", rid, days).cast("int")).alias("start_date"),
        F.when(_pick(seed, "certified", rid, 10) < 3,
               F.element_at(items, (_pick(seed, "item", rid, len(CERTIFICATION_ITEMS)) + 1).cast("int")))
        .alias("certifications"),
    )
    return rows.join(people, "__idx").select(
        "contract_id", "employee_id", "salary", "start_date", "certifications")


def _coprime_step(seed: int, modulus: int) -> int:
    step = (seed * 2_654_435_761 + 40_503) % modulus or 1
    while math.gcd(step, modulus) != 1:
        step = step % modulus + 1
    return step


def generate_assignments(employee: DataFrame, shift: DataFrame, n: int = 20_000,
                         seed: int = 0) -> DataFrame:
    """``n`` valid assignments with ids 1..n; no (employee, shift, day) repeats.

    Row ``i`` takes slot ``(step * i + offset) mod M`` of the ``M`` possible
    (employee, shift, day) triples, with ``step`` coprime to ``M``: distinct rows
    get distinct slots. Each assignment is placed in the employee's department.
    """
    spark: SparkSession = employee.sparkSession
    people = dense_index(employee, "employee_id")
    shifts = dense_index(shift, "shift_id", buckets=16, index_col="__sidx")
    n_emp, n_shift = _indexed_count(people), _indexed_count(shifts)
    n_day = (SHIFT_LAST_DAY - SHIFT_FIRST_DAY).days + 1
    slots = n_emp * n_shift * n_day
    if n > slots:
        raise GenerationError(f"{n} assignments requested but only {slots} distinct triples exist")
    step, offset = _coprime_step(seed, max(slots, 1)), (seed * 97 + 13) % max(slots, 1)
    big = "decimal(38,0)"
    slot = F.pmod(F.lit(step).cast(big) * (F.col("id") - 1).cast(big) + F.lit(offset).cast(big),
                  F.lit(slots).cast(big)).cast("long")
    per_emp = n_shift * n_day
    rows = spark.range(1, n + 1).select(F.col("id").alias("assignment_id"), slot.alias("__slot")).select(
        "assignment_id",
        (F.col("__slot") / F.lit(per_emp)).cast("long").alias("__idx"),
        (F.pmod(F.col("__slot"), F.lit(per_emp)) / F.lit(n_day)).cast("long").alias("__sidx"),
        F.date_add(F.lit(SHIFT_FIRST_DAY), F.pmod(F.col("__slot"), F.lit(n_day)).cast("int"))
        .alias("work_date"),
    )
    departments = employee.select("employee_id", "department_id")
    return (
        rows.join(people, "__idx").join(shifts, "__sidx")
        .join(departments, "employee_id")
        .select("assignment_id", "employee_id", "shift_id", "work_date",
                F.col("department_id").alias("assigned_department_id"))
    )


# Word lists for generated names; combined by hash of the row id and seed.
AREAS = (
    "Reptiles", "Birds", "Aquarium", "Mammals", "Administration", "Visitor Services", "Big Cats",
    "Primates", "Insectarium", "Savanna", "Polar Zone", "Petting Farm", "Nocturnal House",
    "Education", "Veterinary Clinic", "Herpetology Lab",
)
SIDES = ("North", "South", "East", "West", "Upper", "Lower", "Outer", "Inner")
ROLE_RANKS = ("Junior", "Senior", "Head", "Assistant", "Chief", "Trainee")
ROLE_TITLES = ("Keeper", "Curator", "Cleaner", "Inspector", "Guide", "Technician", "Nutritionist")
FIRST_NAMES = (
    "Noa", "Ariel", "Yael", "Omer", "Tamar", "Itai", "Maya", "Neta", "Shira", "Lior", "Dana",
    "Yonatan", "Roni", "Amit", "Gal", "Hila", "Nadav", "Michal", "Tal", "Rotem",
)
LAST_NAMES = (
    "Levi", "Cohen", "Mizrahi", "Peretz", "Biton", "Friedman", "Azulay", "Katz", "Dahan",
    "Avraham", "Shapira", "Ben David", "Golan", "Navon", "Segal", "Hadad",
)
SHIFT_NAMES = ("morning", "evening", "night")
BIRTH_FIRST_DAY = dt.date(1955, 1, 1)
BIRTH_LAST_DAY = dt.date(2006, 12, 31)


def _word(words: tuple[str, ...], seed: int, tag: str, row_id: Column) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (_pick(seed, tag, row_id, len(words)) + 1).cast("int"))


def generate_base_tables(spark: SparkSession, n: int = 500, seed: int = 0,
                         n_employees: int | None = None) -> dict[str, DataFrame]:
    """Departments, roles and offices (``n`` each), the three shifts, and employees.

    ``n_employees`` defaults to ``n``. Role 1 is "Junior Assistant" and role 2
    "Senior Keeper"; every employee refers to an existing department and role;
    phones are unique ten-digit numbers starting "05"; about 8% of office
    locations and 4% of birth dates are NULL.
    """
    ids = spark.range(1, n + 1)
    rid = F.col("id")
    department = ids.select(
        rid.alias("department_id"),
        F.concat_ws(" ", _word(AREAS, seed, "area", rid), _word(SIDES, seed, "side", rid),
                    (F.pmod(rid, F.lit(20)) + 1).cast("string")).alias("department_name"))
    role_name = (
        F.when(rid == 1, F.lit("Junior Assistant")).when(rid == 2, F.lit("Senior Keeper"))
        .otherwise(F.concat_ws(" ", _word(ROLE_RANKS, seed, "rank", rid),
                               _word(ROLE_TITLES, seed, "title", rid), _word(AREAS, seed, "rarea", rid)))
    )
    job_role = ids.select(rid.alias("role_id"), role_name.alias("role_name"))
    location = F.concat(_word(SIDES, seed, "wing", rid), F.lit(" Wing - Level "),
                        (_pick(seed, "level", rid, 4) + 1).cast("string"))
    office = ids.select(
        rid.alias("office_id"), (_pick(seed, "office_dept", rid, n) + 1).alias("department_id"),
        F.when(_pick(seed, "no_location", rid, 100) >= 8, location).alias("office_location"))
    shift = spark.createDataFrame(list(enumerate(SHIFT_NAMES, 1)), "shift_id bigint, shift_type string")
    m = n if n_employees is None else n_employees
    eid = F.col("id")
    birth_days = (BIRTH_LAST_DAY - BIRTH_FIRST_DAY).days + 1
    employee = spark.range(1, m + 1).select(
        eid.alias("employee_id"),
        F.concat_ws(" ", _word(FIRST_NAMES, seed, "first", eid), _word(LAST_NAMES, seed, "last", eid))
        .alias("full_name"),
        F.concat(F.lit("05"), F.lpad(eid.cast("string"), 8, "0")).alias("phone"),
        (_pick(seed, "emp_dept", eid, n) + 1).alias("department_id"),
        (_pick(seed, "emp_role", eid, min(n, 40)) + 1).alias("role_id"),
        F.when(_pick(seed, "no_birth", eid, 100) >= 4,
               F.date_add(F.lit(BIRTH_FIRST_DAY), _pick(seed, "birth", eid, birth_days).cast("int")))
        .alias("birth_date"),
    )
    return {"department": department, "job_role": job_role, "office": office, "shift": shift,
            "employee": employee}
