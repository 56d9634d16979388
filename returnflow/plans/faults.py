"""Faults of rejected rows that occur together, as a hint at their common causes."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.contracts import CODE, REPORT_DATE
from returnflow.operators.validate import REASON
from returnflow.plans.common import flagged_all, union_all
from returnflow.plans.filings import date_format
from returnflow.session import materialize

SCHEMA = "dataset_type string, items array<string>, rows long, share double, lift double"


def frequent_together(rows: DataFrame, min_share: float) -> DataFrame:
    """Sets of two or more items found together in at least ``min_share`` of a dataset's rows.

    ``rows`` has ``dataset_type`` and ``items``, an array without repeats, and
    is read several times.  ``lift`` compares a set's share with what it would
    be if its items were independent.  A dataset without rows has no sets.
    """
    totals = {r["dataset_type"]: r["n"] for r in rows.groupBy("dataset_type").agg(F.count("*").alias("n")).collect()}
    found = []
    for dataset, total in sorted(totals.items()):
        # Half a row less than the least count, so that rounding can't shift it.
        least = max(1, ceil(Fraction(str(min_share)) * total))
        own = rows.where(F.col("dataset_type") == dataset).select("items")
        sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(own).freqItemsets
        alone = (own.select(F.explode("items").alias("item")).groupBy("item").agg((F.count("*") / total).alias("alone"))
                 .where(F.col("alone") * total > least - 0.5))
        share = F.col("freq") / total
        found.append(sets.where(F.size("items") > 1)
                     .select(F.sort_array("items").alias("items"), "freq", F.explode("items").alias("item"))
                     .join(alone, "item").groupBy("items", "freq").agg(F.product("alone").alias("expected"))
                     .select(F.lit(dataset).alias("dataset_type"), "items", F.col("freq").alias("rows"),
                             share.alias("share"), (share / F.col("expected")).alias("lift")))
    return union_all(found) if found else rows.sparkSession.createDataFrame([], SCHEMA)


def faults_together(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Messages, filers and date formats that often meet in rejected rows; each set has a message."""
    filer = F.upper(F.trim(CODE))
    items = F.array_compact(F.concat(
        F.split(REASON, r" \| "),
        F.array(F.when(filer != "", F.concat(F.lit("filer: "), filer)),
                F.concat(F.lit("date: "), date_format(REPORT_DATE)))))
    rejected = flagged_all(spark, folder, REPORT_DATE).where(F.col(REASON) != "")
    sets = frequent_together(materialize(rejected.select("dataset_type", items.alias("items"))), min_share)
    return sets.where(F.exists("items", lambda i: ~i.startswith("filer: ") & ~i.startswith("date: ")))
