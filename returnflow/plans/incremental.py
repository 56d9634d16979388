"""Incremental maintenance of Silver and Gold by month.

The reporting date is part of every return key, so months are independent:
a new batch can only change the Silver and Gold rows of the months its
accepted rows fall in.  Each batch is stored append-only (quarantined rows by
batch id, accepted raw rows by batch id and month); then only the touched
months are rebuilt from all accepted rows of those months and replaced.
Untouched months keep their stored rows and ``_aggregated_at``.  Re-applying a
batch id (a replayed stream batch) stores nothing twice and rebuilds the same
months to the same rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.config import DEFAULT_AS_OF
from returnflow.contracts import DatasetContract
from returnflow.functions.parsing import month_start
from returnflow.operators.dedup import keep_first
from returnflow.plans.batches import BATCH, BatchTable, replace_partitions
from returnflow.plans.layers import (
    K_DATE,
    conform_keyed,
    gold_layer,
    key_columns,
    keyed_accepted,
    newest_first,
    quarantine_layer,
)
from returnflow.session import utc_now


class MonthStore:
    """Tables of one dataset under ``root``: quarantine, accepted, silver, gold.

    The first two are partitioned by batch, the others by month.
    """

    def __init__(self, spark: SparkSession, root: str, contract: DatasetContract):
        self.spark = spark
        self.root = root.rstrip("/")
        self.contract = contract

    def batches(self, table: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/{table}")

    def replace_months(self, df: DataFrame, table: str) -> None:
        replace_partitions(df, f"{self.root}/{table}", ["month"])

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}").withColumn("month", F.col("month").cast("date"))


def apply_batch(spark: SparkSession, store: MonthStore, batch: DataFrame, batch_id: str,
                as_of: date = DEFAULT_AS_OF, run_time: datetime | None = None) -> DataFrame | None:
    """Store one batch of Bronze rows and rebuild the months it touches.

    Returns the touched months (one ``month`` column), or None when the batch
    has no accepted rows.
    """
    c = store.contract
    run_time = run_time or utc_now()
    store.batches("quarantine").append(quarantine_layer(batch, c, as_of, run_time), batch_id)
    accepted = keyed_accepted(batch, c, as_of).withColumn("month", month_start(K_DATE))
    store.batches("accepted").append(accepted, batch_id, partition_by=("month",))
    history = store.batches("accepted").read()
    if history is None:
        return None
    touched = history.where(F.col(BATCH) == batch_id).select("month").distinct()
    months = [r["month"] for r in touched.collect()]  # as many as the calendar has
    if not months:
        return None
    # Literal months on the partition column keep the other months' files unread.
    rows = history.where(F.col("month").isin(months)).drop(BATCH, "month")
    silver = conform_keyed(keep_first(rows, key_columns(c), newest_first(c)), c)
    store.replace_months(silver.withColumn("month", month_start("date")), "silver")
    stored = store.read("silver").where(F.col("month").isin(months))
    store.replace_months(gold_layer(stored.drop("month"), c, run_time), "gold")
    return touched


def current_gold(store: MonthStore) -> DataFrame:
    """Gold as currently stored, in the Gold column order."""
    return store.read("gold").select(*store.contract.gold_columns)


def current_silver(store: MonthStore) -> DataFrame:
    return store.read("silver").select(*store.contract.silver_columns)
