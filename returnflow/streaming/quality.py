"""Rejected rows per dataset and ingestion day, kept current as returns stream in.

The seven return streams are validated with their own contracts, unioned,
and counted per (dataset, UTC ingestion day) in a streaming aggregation
without a watermark: late rows (an older ingestion day arriving after newer
ones) still update their day.  The state holds one row per dataset and day,
which the calendar bounds.  Each trigger publishes the complete result as a
new version of the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnflow.contracts import INGESTED_AT, DatasetContract
from returnflow.functions.parsing import utc_date
from returnflow.operators.validate import REASON, flag_rows
from returnflow.plans.batches import BATCH, BatchTable, stream_batch


def rejected_by_day(streams: dict[DatasetContract, DataFrame]) -> DataFrame:
    """Streaming counts of rows and rejected rows per dataset and ingestion day."""
    parts = [flag_rows(df, c).select(F.lit(c.name).alias("dataset_type"),
                                     utc_date(INGESTED_AT).alias("ingest_day"), REASON)
             for c, df in streams.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per = rows.groupBy("dataset_type", "ingest_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(REASON) != "").alias("rejected"))
    return per.withColumn("rejected_share", (F.col("rejected") / F.col("rows")).cast("double"))


def start_rejected_by_day(streams: dict[DatasetContract, DataFrame], out_root: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def publish(result: DataFrame, epoch: int) -> None:
        BatchTable(result.sparkSession, out_root).append(result, stream_batch(epoch))

    writer = (rejected_by_day(streams).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_result(spark: SparkSession, out_root: str) -> DataFrame | None:
    results = BatchTable(spark, out_root).read()
    if results is None:
        return None
    newest = results.agg(F.max(BATCH)).first()[0]
    return results.where(F.col(BATCH) == newest).drop(BATCH)
