"""Monthly payslips from the contracts in force on each day."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from staffline.functions.dates import as_date
from staffline.sources.releases import latest_release, publish
from staffline.sources.schemas import MONEY

PAYSLIP_SCHEMA = StructType([
    StructField("month", DateType()), StructField("employee_id", LongType()), StructField("department_id", LongType()),
    StructField("paid_days", IntegerType()), StructField("gross_pay", MONEY)])

SETTLEMENT_SCHEMA = "month date, employee_id bigint, paid decimal(12,2), due decimal(12,2), difference decimal(13,2)"


def _month_days(month: dt.date | str) -> tuple[dt.date, dt.date, int]:
    """First day, last day and number of days of a month given by its first day."""
    first = as_date(month)
    if first.day != 1:
        raise ValueError(f"a month is named by its first day, not {first}")
    following = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return first, following - dt.timedelta(days=1), (following - first).days


def monthly_payslips(employee: DataFrame, contracts: DataFrame, contract_ends: DataFrame,
                     month: dt.date | str) -> DataFrame:
    """One payslip per employee who is paid for at least one day of ``month``.

    Every day is paid by the employee's latest-started contract (the highest id of
    those that started together), and not at all if that contract had ended: an
    earlier one never resumes. A day earns the salary divided by the days of the
    month. The exact sum is rounded once, halves away from zero.

    Contracts from before the month are first reduced to the latest, so an
    employee brings one row per day of the month at most into the ordered pass.
    """
    first, last, days = _month_days(month)
    running = contracts.where(F.col("start_date") <= F.lit(last)).groupBy(
        "employee_id", F.greatest("start_date", F.lit(first)).alias("from_day")).agg(
        F.max(F.struct("start_date", "contract_id", "salary")).alias("latest"))
    following = F.lead("from_day").over(Window.partitionBy("employee_id").orderBy("from_day"))
    periods = running.select(
        "employee_id", "from_day", F.coalesce(F.date_sub(following, 1), F.lit(last)).alias("to_day"),
        F.col("latest.contract_id").alias("contract_id"), F.col("latest.salary").alias("salary"))
    ended = contract_ends.where(F.col("end_date") < F.lit(last)).groupBy("contract_id").agg(
        F.min("end_date").alias("end_date"))
    paid_days = F.date_diff(F.least("to_day", "end_date"), F.col("from_day")) + 1
    paid = periods.join(ended, "contract_id", "left").withColumn("days", paid_days).where("days > 0")
    # A sum over at most 31 days: a share of a cent is never so near a half that the
    # digits kept by the division could turn it.
    gross = F.round(F.sum(F.col("salary") * F.col("days")).cast("decimal(20,2)") / F.lit(days), 2).cast(MONEY)
    slips = paid.groupBy("employee_id").agg(F.sum("days").cast("int").alias("paid_days"), gross.alias("gross_pay"))
    departments = employee.select("employee_id", "department_id")
    return slips.join(departments, "employee_id", "left").select(
        F.lit(first).alias("month"), "employee_id", "department_id", "paid_days", "gross_pay")


def settle_back_pay(spark: SparkSession, employee: DataFrame, contracts: DataFrame, contract_ends: DataFrame,
                    months: Iterable[dt.date | str], store: str) -> DataFrame:
    """Settle what contracts as they are now change in months already paid; equal pay gives no row.

    ``difference`` is what is due now less the saved payslip, negative if too much was
    paid. The settlements are saved beside the payslips, which stay as they were; those of
    a month settled before are replaced.
    """
    base, folder = latest_release(spark, store), f"{store}/settlement/{uuid.uuid4().hex}"
    slips = base.read(spark, "payslip", PAYSLIP_SCHEMA)
    parts = dict(base.tables.get("settlement", {}))
    settled = sorted({as_date(month) for month in months})
    for month in settled:
        paid = slips.where(F.col("month") == F.lit(month)).select("employee_id", F.col("gross_pay").alias("paid"))
        due = monthly_payslips(employee, contracts, contract_ends, month).select(
            "employee_id", F.col("gross_pay").alias("due"))
        both = paid.join(due, "employee_id", "full_outer").select(
            F.lit(month).alias("month"), "employee_id",
            *(F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("paid", "due")))
        parts[str(month)] = f"{folder}/{month}"
        both.where("paid <> due").withColumn("difference", (F.col("due") - F.col("paid")).cast("decimal(13,2)")).write.parquet(
            parts[str(month)])
    publish(spark, store, base, {"settlement": parts})
    if not settled:
        return spark.createDataFrame([], SETTLEMENT_SCHEMA)
    return spark.read.schema(SETTLEMENT_SCHEMA).parquet(*(parts[str(month)] for month in settled))


# Day by day: every day of June 2024 looks up its contract.
PAYSLIPS_OF_JUNE_2024_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
c AS (SELECT d.day, c.* FROM d JOIN employee_contract c ON c.start_date <= d.day
      QUALIFY row_number() OVER (PARTITION BY d.day, c.employee_id
                                 ORDER BY c.start_date DESC, c.contract_id DESC) = 1),
p AS (SELECT c.* FROM c LEFT JOIN contract_end e USING (contract_id)
      WHERE e.end_date IS NULL OR e.end_date >= c.day),
s AS (SELECT employee_id, count(*) AS days, CAST(sum(salary) * 100 AS HUGEINT) AS cents FROM p GROUP BY employee_id)
SELECT DATE '2024-06-01' AS month, s.employee_id, e.department_id, CAST(s.days AS INTEGER) AS paid_days,
       CAST(CAST((2 * s.cents + 30) // 60 AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) AS gross_pay
FROM s LEFT JOIN employee e USING (employee_id)
"""


def run_monthly_payroll(spark: SparkSession, employee: DataFrame, contracts: DataFrame, contract_ends: DataFrame,
                        month: dt.date | str, store: str) -> DataFrame:
    """Save the payslips of a month beside those of other months; return them read back.

    Running a month again puts its new payslips in the place of the old ones.
    """
    part = str(as_date(month))
    base = latest_release(spark, store)
    path = f"{store}/payslip/{part}-{uuid.uuid4().hex}"
    monthly_payslips(employee, contracts, contract_ends, month).write.parquet(path)
    publish(spark, store, base, {"payslip": {**base.tables.get("payslip", {}), part: path}})
    return spark.read.schema(PAYSLIP_SCHEMA).parquet(path)


def saved_payslips(spark: SparkSession, store: str) -> DataFrame:
    """The payslips in force of all months."""
    return latest_release(spark, store).read(spark, "payslip", PAYSLIP_SCHEMA)
