"""National totals with the months that filers missed estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from returnflow.contracts import CONTRACTS
from returnflow.functions.parsing import TOTAL_TYPE, month_start
from returnflow.plans.common import union_all
from returnflow.plans.datasets import silver_of


def fill_gaps(figures: DataFrame) -> DataFrame:
    """Monthly totals of ``figures``, with gaps within a filer's months on a straight line.

    ``figures`` has ``dataset_type, measure, filer, month, figure``, one row
    per filer's month.  Nothing is estimated before a filer's first month or
    after its last.
    """
    own = Window.partitionBy("dataset_type", "measure", "filer").orderBy("month")
    steps = F.coalesce(F.months_between(F.col("next_month"), F.col("month")).cast("int"), F.lit(1))
    months = (figures.withColumns({"next_month": F.lead("month").over(own), "next": F.lead("figure").over(own).cast("double")})
              .withColumn("steps", steps)
              .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1))))
    filed, start = F.col("step") == 0, F.col("figure").cast("double")
    estimate = F.when(~filed, start + (F.col("next") - start) * F.col("step") / F.col("steps"))
    sums = months.groupBy("dataset_type", "measure", F.add_months("month", F.col("step")).alias("month")).agg(
        F.count_if(filed).alias("filers"), F.count_if(~filed).alias("estimated_filers"),
        F.coalesce(F.sum(F.when(filed, F.col("figure"))), F.lit(0)).cast(TOTAL_TYPE).alias("reported"),
        F.coalesce(F.sum(estimate), F.lit(0.0)).alias("estimates"))
    total = F.col("reported").cast("double") + F.col("estimates")
    return sums.withColumn("total", total).select(
        "dataset_type", "measure", "month", "filers", "estimated_filers", "reported", "total",
        F.when(F.col("total") != 0, F.col("estimates") / F.col("total")).alias("estimated_share"))


def gap_filled_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly totals of every measure; a filer is its code in any case."""
    def figures(c) -> DataFrame:
        sums = silver_of(spark, folder, c).groupBy(F.upper("institution_id").alias("filer"), month_start("date").alias("month")).agg(
            *[F.sum(m).cast(TOTAL_TYPE).alias(m) for m in c.measure_names])
        return sums.unpivot(["filer", "month"], c.measure_names, "measure", "figure").select(
            F.lit(c.name).alias("dataset_type"), "measure", "filer", "month", "figure")

    return fill_gaps(union_all(map(figures, CONTRACTS)).where(F.col("figure").isNotNull()))
