"""Month-by-month comparisons across datasets, and how promptly filers file.

Rows collapse to one per month, filer or label before anything is compared,
so the windows below run over the calendar and the list of filers only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnflow.config import DEFAULT_AS_OF
from returnflow.contracts import CODE, CONTRACTS, INGESTED_AT, REPORT_DATE
from returnflow.functions.parsing import TOTAL_TYPE, month_start, parse_report_date, utc_date
from returnflow.plans.common import union_all
from returnflow.plans.datasets import silver_of
from returnflow.sources.tables import read_returns

_FILER_CODE = r"\A[A-Za-z]{3}-[0-9]{3}\z"


def _total(columns: list[str]) -> Column:
    """Sum over several columns that skips NULLs; NULL when all are."""
    filled = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns[1:]), F.coalesce(F.col(columns[0]), F.lit(0)))
    return F.when(F.coalesce(*columns).isNotNull(), filled).cast(TOTAL_TYPE)


def transactions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and value of each kind of transaction per month, with its share of the month's value."""
    parts = []
    for c in CONTRACTS:
        volumes = [m for m in c.measure_names if m.endswith("_volume")]
        values = [m for m in c.measure_names if m.endswith("_value")]
        if not volumes:  # balances are not transactions
            continue
        sums = [F.sum(m).alias(m) for m in volumes + values]
        by_filer = silver_of(spark, folder, c).groupBy(month_start("date").alias("month"), "institution_id").agg(*sums)
        parts.append(by_filer.groupBy("month").agg(F.count("institution_id").alias("institutions"), *sums).select(
            "month", F.lit(c.name).alias("dataset_type"), "institutions",
            _total(volumes).alias("volume"), _total(values).alias("value")))
    value = F.col("value").cast("double")
    whole = F.sum("value").over(Window.partitionBy("month")).cast("double")
    return union_all(parts).select(
        "*", F.try_divide(value, F.col("volume").cast("double")).alias("avg_value"),
        F.try_divide(value, whole).alias("value_share"))


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that appeared or disappeared since the dataset's previous month with rows."""
    months = union_all(
        silver_of(spark, folder, c).groupBy(F.lit(c.name).alias("dataset_type"), month_start("date").alias("month"))
        .agg(F.collect_set(c.label).alias("found")) for c in CONTRACTS)
    order = Window.partitionBy("dataset_type").orderBy("month")
    before = F.lag("found").over(order)
    return months.select(
        "dataset_type", "month", F.lag("month").over(order).alias("prev_month"),
        F.size("found").cast("bigint").alias("labels"),
        F.array_sort(F.array_except("found", before)).alias("appeared"),
        F.array_sort(F.array_except(before, "found")).alias("disappeared"))


def filing_timeliness_by_filer(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Median and worst days from period end to first load per filer, the slowest ranked first.

    A filing is all rows of one dataset, filer and month, in however many files.
    """
    period_end = parse_report_date(REPORT_DATE)
    rows = union_all(
        read_returns(spark, folder, c)
        .where(F.col(CODE).rlike(_FILER_CODE) & (period_end <= F.lit(as_of)))
        .select(F.lit(c.name).alias("dataset_type"), F.upper(CODE).alias("institution"),
                period_end.alias("period_end"), INGESTED_AT) for c in CONTRACTS)
    filings = rows.groupBy("dataset_type", "institution", month_start("period_end").alias("month")).agg(
        F.date_diff(utc_date(F.min(INGESTED_AT)), F.max("period_end")).alias("days"))
    filers = filings.groupBy("dataset_type", "institution").agg(
        F.count(F.lit(1)).alias("filings"), F.median("days").alias("median_days"), F.max("days").alias("worst_days"))
    slowest = Window.partitionBy("dataset_type").orderBy(F.desc("median_days"), F.desc("worst_days"))
    return filers.withColumn("late_rank", F.rank().over(slowest))
