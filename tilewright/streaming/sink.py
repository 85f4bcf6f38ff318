"""An exactly-once streaming sink for a table store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tilewright.sources.store import Transaction, TableStore

LAST_BATCH_KEY = "last_batch"


def checkpoint_path(store_path: str) -> str:
    """Return the checkpoint location (offsets and state) of the stream that writes to a store."""
    return f"{store_path}/progress"


def stream_to_store(
    stream: DataFrame,
    store_path: str,
    apply_batch: Callable[[DataFrame, Transaction], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each batch to the store, triggered every ``interval`` or by ``availableNow`` if unset.

    The batch id is committed atomically with the batch's changes, so a batch that Spark replays after a restart is
    detected and skipped. Restarting with the same ``store_path`` resumes the query.
    """
    store = TableStore(stream.sparkSession, store_path)

    def apply_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.properties.get(LAST_BATCH_KEY, -1):
            # Spark's state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as txn:
            apply_batch(batch, txn)
            txn.properties[LAST_BATCH_KEY] = batch_id

    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint_path(store_path)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(apply_idempotently).start()
