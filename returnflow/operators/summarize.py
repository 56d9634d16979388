"""Monthly Gold summaries of Silver rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.contracts import DatasetContract
from returnflow.functions.parsing import TOTAL_TYPE, month_start


def monthly_totals(silver: DataFrame, contract: DatasetContract,
                   run_time: datetime | None = None) -> DataFrame:
    """One row per (institution_id, month, label): measure totals and row count.

    Totals are sums of non-NULL values (NULL when all are NULL), so the sum of
    a measure over Gold equals its sum over Silver.  Aggregation is partial
    before the shuffle, so a filer holding a large share of rows costs one
    partial row per task and group.
    """
    run_time = run_time or datetime.now().astimezone()
    totals = [F.sum(m).cast(TOTAL_TYPE).alias(f"total_{m}") for m in contract.measure_names]
    return (silver
            .groupBy(F.col("institution_id"), month_start("date").alias("month"),
                     F.col(contract.label))
            .agg(*totals, F.count(F.lit(1)).alias("row_count"))
            .withColumns({"dataset_type": F.lit(contract.name),
                          "_aggregated_at": F.lit(run_time).cast("timestamp")}))
