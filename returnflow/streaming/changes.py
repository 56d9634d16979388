"""Feed of the Silver rows that each arriving batch of returns adds or replaces.

The feed is its own memory: the newest row it holds of a key is that key's
Silver row.  A batch is reduced to its best row per key and compared with the
feed's rows of the months it touches, in one shuffle.  A row goes out if it
beats the one before it and differs from it.  Each batch is a partition, so a
repeated micro-batch replaces what it wrote, and looks only at earlier ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnflow.config import DEFAULT_AS_OF
from returnflow.contracts import DatasetContract
from returnflow.functions.parsing import month_start
from returnflow.operators.conform import silver_projection
from returnflow.operators.dedup import keep_first
from returnflow.plans.batches import BATCH, BatchTable, stream_batch
from returnflow.plans.layers import K_DATE, K_LINE, key_columns, keyed_accepted, newest_first

CHANGE, _MONTH = "change", "__month"


def changed_rows(batch: DataFrame, feed: DataFrame | None, contract: DatasetContract, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Accepted rows of ``batch`` that become the Silver row of their key, as ``insert`` or ``update``.

    ``feed`` holds the rows that earlier batches gave.
    """
    keys, order = key_columns(contract), newest_first(contract)
    new = keep_first(keyed_accepted(batch, contract, as_of), keys, order).withColumn(_MONTH, month_start(K_DATE))
    columns = new.columns
    if feed is None:
        return new.withColumn(CHANGE, F.lit("insert"))
    months = [r[0] for r in new.select(_MONTH).distinct().collect()]     # as many as the calendar has
    held = keep_first(feed.where(F.col(_MONTH).isin(months)).select(*columns), keys, order)
    both = new.withColumn("__held", F.lit(0)).unionByName(held.withColumn("__held", F.lit(1)))
    both = both.withColumn("__silver", F.struct(*silver_projection(contract, F.col(K_DATE), F.col(K_LINE))))
    best = Window.partitionBy(*keys).orderBy(*order, F.desc("__held"))
    return (both.withColumns({"__place": F.row_number().over(best), "__next": F.lead("__silver").over(best)})
            .where("__place = 1 AND __held = 0 AND NOT (__silver <=> __next)")
            .select(*columns, F.when(F.col("__next").isNull(), "insert").otherwise("update").alias(CHANGE)))


def start_change_feed(stream: DataFrame, path: str, contract: DatasetContract, checkpoint: str,
                      as_of: date = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Start feeding the changes of a stream of Bronze rows into the table at ``path``."""
    def run(batch: DataFrame, epoch: int) -> None:
        table, batch_id = BatchTable(batch.sparkSession, path), stream_batch(epoch)
        feed = table.read()
        earlier = None if feed is None else feed.where(F.col(BATCH) < batch_id)
        batch = batch.persist()
        try:
            table.append(changed_rows(batch, earlier, contract, as_of), batch_id, partition_by=(_MONTH,))
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_changes(spark: SparkSession, path: str, contract: DatasetContract) -> DataFrame | None:
    """The feed with Silver columns, ``change`` and ``_batch_id``; None before the first row."""
    feed = BatchTable(spark, path).read()
    return None if feed is None else feed.select(
        BATCH, CHANGE, *silver_projection(contract, F.col(K_DATE), F.col(K_LINE)))
