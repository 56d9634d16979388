"""Poll the submissions mailbox: ingest attachments of unread messages once.

Messages arrive as a stream of stored mail rows.  Per micro-batch, messages
already marked read (``seen`` on arrival, or marked by an earlier batch) are
skipped; the attachments of the rest are decoded and stored, and only then
are the messages marked read in an append-only marks table.  The stream
checkpoint and the marks together make restarts and replays repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from returnflow.plans.batches import BATCH, BatchTable, stream_batch
from returnflow.session import utc_now
from returnflow.sources.mail import ATTACHMENT_SCHEMA, mail_attachments


class MailboxStore:
    """Decoded attachments and the marks of messages already read, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.attachments = BatchTable(spark, f"{root.rstrip('/')}/attachments")
        self.read_marks = BatchTable(spark, f"{root.rstrip('/')}/read_marks")


def _poll_batch(store: MailboxStore):
    def run(batch: DataFrame, epoch: int) -> None:
        batch_id = stream_batch(epoch)
        unread = batch.where(~F.col("seen"))
        marks = store.read_marks.read()
        if marks is not None:
            earlier = marks.where(F.col(BATCH) < batch_id)  # a repeated batch does not stop itself
            unread = unread.join(earlier.select("message_id"), "message_id", "left_anti")
        store.attachments.append(mail_attachments(unread), batch_id)
        store.read_marks.append(unread.select("message_id").distinct().withColumn(
            "marked_at", F.lit(utc_now()).cast("timestamp")), batch_id)
    return run


def start_mail_poll(messages: DataFrame, store: MailboxStore, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start polling a stream of stored mail rows."""
    writer = (messages.writeStream.foreachBatch(_poll_batch(store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def stored_attachments(store: MailboxStore) -> DataFrame:
    rows = store.attachments.read()
    return store.attachments.spark.createDataFrame([], ATTACHMENT_SCHEMA) if rows is None else rows.drop(BATCH)
