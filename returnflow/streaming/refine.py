"""Keep Quarantine, Silver and Gold current as Bronze batches stream in.

Every micro-batch goes through :func:`returnflow.plans.incremental.apply_batch`
under the stream's batch number, so only the months it touches are rebuilt,
a late resubmission replaces earlier rows of its key, and a replayed batch
changes nothing.  The stream checkpoint makes a restart resume after the
last committed batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from returnflow.config import DEFAULT_AS_OF
from returnflow.plans.batches import stream_batch
from returnflow.plans.incremental import MonthStore, apply_batch


def _refresh_batch(store: MonthStore, as_of: date):
    def run(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            apply_batch(batch.sparkSession, store, batch, stream_batch(epoch), as_of)
        finally:
            batch.unpersist()
    return run


def start_refresh(stream: DataFrame, store: MonthStore, checkpoint: str,
                  as_of: date = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the layers of ``store`` from a stream of Bronze rows."""
    writer = (stream.writeStream.foreachBatch(_refresh_batch(store, as_of))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
