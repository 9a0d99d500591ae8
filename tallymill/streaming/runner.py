"""Write a stream to a store in micro-batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.sources.store import Store, Transaction
from tallymill.workspace import intermediate_scope, materialize

BatchHandler = Callable[[DataFrame, int], None]
BatchWriter = Callable[[Transaction, DataFrame], None]

_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Without an `interval`, such as "5 minutes", the query processes the available files and stops.
    Each micro-batch is limited by `max_files` if set, otherwise by `max_bytes`, which also bounds its tasks.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 2**30

    @property
    def source_options(self) -> dict[str, str]:
        """Rate limit options for the file source."""
        if self.max_files:
            return {"maxFilesPerTrigger": str(self.max_files)}
        return {"maxBytesPerTrigger": str(self.max_bytes)}

    @property
    def trigger(self) -> dict[str, str | bool]:
        """Keyword arguments for `DataStreamWriter.trigger`."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


AVAILABLE_NOW = Pace()


def run_batches(
    stream_df: DataFrame, store: Store, handler: BatchHandler, trigger_config: Pace
) -> None:
    """Call `handler` with each micro-batch of new or updated rows and its batch ID until the query terminates.

    The checkpoint is kept in the store's directory. On restart Spark replays the in-flight batch, so
    `handler` must be idempotent.
    """

    def handle_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with intermediate_scope(store.spark):
            handler(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_in_scope)
        .trigger(**trigger_config.trigger)
    )
    query = writer.option("checkpointLocation", f"{store.folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_at_least_once_handler(store: Store, write_batch: BatchWriter) -> BatchHandler:
    """Create a batch handler for idempotent writes, such as upserts of streaming aggregation results."""

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with store.transaction() as transaction:
            write_batch(transaction, materialize(batch_df, "batch"))

    return handle_batch


def make_exactly_once_handler(store: Store, write_batch: BatchWriter) -> BatchHandler:
    """Create a batch handler for non-idempotent writes. It commits the batch ID with the data and skips replays."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.counters.get(_LAST_BATCH_KEY, -1):
            with store.transaction() as transaction:
                write_batch(transaction, batch_df)
                transaction.counters[_LAST_BATCH_KEY] = batch_id

    return handle_batch
