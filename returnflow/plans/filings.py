"""Reports about how returns are filed: timeliness, resubmissions, repeats,
formats, label spellings, coverage and gaps.

Work is reduced early: rows collapse to one row per file, filer-period or
spelling with partial aggregation before any shuffle, and the few arrays
built (month lists, spelling lists) are bounded by the reporting calendar or
the number of distinct spellings, never by the number of rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.config import DEFAULT_AS_OF
from returnflow.contracts import (
    ATM,
    CONTRACTS,
    INGESTED_AT,
    REPORT_DATE,
    SOURCE_FILE,
)
from returnflow.functions.parsing import (
    TOTAL_TYPE,
    month_start,
    normalize_label,
    parse_report_date,
    utc_date,
)
from returnflow.plans.common import silver_all, union_all
from returnflow.plans.datasets import silver_of
from returnflow.plans.layers import conformed_layer, first_filed_layer
from returnflow.sources.tables import read_returns

US_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def date_format(name: str):
    """How a reporting date is written: ``us``, ``iso``, ``other`` or ``null``."""
    raw = F.col(name)
    return (F.when(raw.isNull(), "null").when(raw.rlike(US_DATE), "us")
            .when(raw.rlike(ISO_DATE), "iso").otherwise("other"))


def _readable_date(as_of: date):
    """The reporting date when rule 2 accepts it (parses and is not after ``as_of``)."""
    d = parse_report_date(REPORT_DATE)
    return F.when(d <= F.lit(as_of), d)


def _raw_all(spark: SparkSession, folder: str, *cols) -> DataFrame:
    return union_all(read_returns(spark, folder, c).select(
        F.lit(c.name).alias("dataset_type"), *cols) for c in CONTRACTS)


def late_filings(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF,
                 grace_days: int = 30) -> DataFrame:
    """Files per dataset and period month, and how many arrived after the grace period."""
    rows = _raw_all(spark, folder, SOURCE_FILE, INGESTED_AT,
                    _readable_date(as_of).alias("d"))
    files = (rows.groupBy("dataset_type", SOURCE_FILE)
             .agg(F.max("d").alias("period_end"), F.min(INGESTED_AT).alias("first_in"))
             .where(F.col("period_end").isNotNull())
             .withColumn("days_late", F.datediff(utc_date("first_in"), F.col("period_end"))))
    return (files.groupBy("dataset_type", month_start("period_end").alias("period_month"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if(F.col("days_late") > grace_days).alias("late_files"),
                 F.max("days_late").cast("int").alias("max_days_late")))


def resubmission_history(spark: SparkSession, folder: str,
                         as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Filer-periods submitted in more than one file, with first and last arrival."""
    rows = _raw_all(spark, folder, "INSTITUTIONCODE", SOURCE_FILE, INGESTED_AT,
                    _readable_date(as_of).alias("d"))
    rows = rows.where(F.col("INSTITUTIONCODE").isNotNull() & F.col("d").isNotNull())
    per_file = rows.groupBy("dataset_type", "INSTITUTIONCODE", month_start("d").alias("period_month"),
                            SOURCE_FILE).agg(
        F.min(INGESTED_AT).alias("first_in"), F.max(INGESTED_AT).alias("last_in"),
        F.count(F.lit(1)).alias("n"))
    out = per_file.groupBy("dataset_type", "INSTITUTIONCODE", "period_month").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("first_in").alias("first_ingested"),
        F.max("last_in").alias("last_ingested"),
        F.sum("n").cast("bigint").alias("rows"))
    return out.where(F.col("files") >= 2)


def duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose rows were loaded more than once, as exact duplicate rows."""
    parts = []
    for c in CONTRACTS:
        raw = read_returns(spark, folder, c)
        exact = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(exact.groupBy(SOURCE_FILE).agg(
            F.sum("n").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(c.name).alias("dataset_type"), SOURCE_FILE, "total_rows",
                    "distinct_rows"))
    out = union_all(parts).withColumn("repeated", F.col("total_rows") - F.col("distinct_rows"))
    return out.where(F.col("repeated") > 0)


def date_format_profile(spark: SparkSession, folder: str,
                        as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How reporting dates are written per dataset, and how many parse or lie in the future."""
    rows = _raw_all(spark, folder, date_format(REPORT_DATE).alias("format"), parse_report_date(REPORT_DATE).alias("d"))
    return rows.groupBy("dataset_type", "format").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("d").alias("parsed"),
        F.count_if(F.col("d") > F.lit(as_of)).alias("future"))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The raw spellings that collapse into each normalised label."""
    raw = union_all(read_returns(spark, folder, c).select(
        F.lit(c.name).alias("dataset_type"), F.col(c.label_raw).alias("raw_label"))
        for c in CONTRACTS).where(F.col("raw_label").isNotNull())
    spellings = raw.groupBy("dataset_type", "raw_label").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.groupBy("dataset_type", normalize_label("raw_label").alias("label"))
            .agg(F.sort_array(F.collect_list("raw_label")).alias("variants"),
                 F.sum("n").cast("bigint").alias("rows")))


def institution_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which datasets each institution reports, as one wide row per institution."""
    months = (silver_all(spark, folder, ("institution_id", "date"))
              .select("institution_id", "dataset_type", month_start("date").alias("month"))
              .distinct())
    flags = [F.max(F.col("dataset_type") == c.name).alias(c.short) for c in CONTRACTS]
    out = months.groupBy("institution_id").agg(
        *flags,
        F.count_distinct("dataset_type").cast("int").alias("datasets"),
        F.count_distinct("month").alias("months"))
    return out


def filing_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which each institution did not file a dataset between its first and last filing."""
    months = (silver_all(spark, folder, ("institution_id", "date"))
              .where(F.col("date").isNotNull())
              .select("dataset_type", "institution_id", month_start("date").alias("month"))
              .distinct())
    per = months.groupBy("dataset_type", "institution_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months_filed"),
        F.collect_list("month").alias("filed"))
    calendar = F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    missing = F.array_except(calendar, F.col("filed"))
    return per.select("dataset_type", "institution_id", "first_month", "last_month",
                      "months_filed", F.size(missing).cast("bigint").alias("months_missing"),
                      missing.alias("missing_months"))


def atm_conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """ATM return lines filed in several files with differing amounts, and the surviving amount."""
    key = ["institution_id", "date", "description_no"]
    conformed = conformed_layer(read_returns(spark, folder, ATM), ATM)
    per_key = conformed.groupBy(*key).agg(
        F.count_distinct(SOURCE_FILE).alias("versions"),
        F.count_distinct("amount_value").alias("values"),
        F.max(F.col("amount_value").isNull().cast("int")).alias("has_null"),
        F.min("amount_value").alias("min_amount"),
        F.max("amount_value").alias("max_amount"))
    conflicts = per_key.where((F.col("versions") >= 2) & (F.col("values") + F.col("has_null") > 1))
    kept = silver_of(spark, folder, ATM).select(*[F.col(k).alias(f"k_{k}") for k in key],
                                                F.col("amount_value").alias("kept_amount"))
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"k_{k}"))
        cond = c if cond is None else cond & c
    return (conflicts.join(kept, cond, "left")
            .select(*key, "versions", "min_amount", "max_amount", "kept_amount"))


def atm_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ATM value totals as first filed versus after all corrections."""
    bronze = read_returns(spark, folder, ATM)
    latest = silver_of(spark, folder, ATM).select("date", "amount_value", F.lit("latest").alias("v"))
    first = first_filed_layer(bronze, ATM).select("date", "amount_value", F.lit("first").alias("v"))
    both = latest.unionByName(first).withColumn("month", month_start("date"))

    def side(v: str):
        return F.sum(F.when(F.col("v") == v, F.col("amount_value"))).cast(TOTAL_TYPE)

    out = both.groupBy("month").agg(side("first").alias("first_total"),
                                    side("latest").alias("latest_total"))
    return out.withColumn("delta", (F.col("latest_total") - F.col("first_total")).cast(TOTAL_TYPE))
