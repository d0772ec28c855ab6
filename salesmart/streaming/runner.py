"""Run a streaming query whose micro-batches update the tables of a store.

Messages may arrive months late, so no watermark could safely evict state. The feed's state is therefore kept in
partitioned Parquet tables, and each micro-batch runs as a regular batch job, with adaptive execution, over the affected
partitions. Batch functions treat duplicate rows as redeliveries, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.relational import create_empty_df
from salesmart.storage.scratch import scratch_scope
from salesmart.storage.store import Store, Transaction

BatchFunction = Callable[[DataFrame, Transaction], None]

_STREAMED = "streamed"


def apply_batch(batch: DataFrame, update: BatchFunction, store: Store) -> None:
    """Process one micro-batch and commit all its writes in a single transaction."""
    with scratch_scope(), store.transaction() as txn:
        update(batch, txn)


def start(
    stream_df: DataFrame,
    update: BatchFunction,
    store: Store,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume the named stream. It triggers every ``interval`` or, if that is unset, stops once caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch, _: apply_batch(batch, update, store)
        )
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def run(
    stream_df: DataFrame,
    update: BatchFunction,
    store: Store,
    output_table: str,
    interval: str | None = None,
) -> DataFrame:
    """Run the stream that maintains ``output_table`` until it terminates, and return that table."""
    if store.note(output_table) != _STREAMED:
        if store.has(output_table):
            raise ValueError(
                f"{store.root} holds a {output_table} table that no stream wrote. Choose another output folder."
            )
        with store.transaction() as txn:
            txn.record(output_table, _STREAMED)
    start(stream_df, update, store, output_table, interval).awaitTermination()
    if not store.has(output_table):
        apply_batch(create_empty_df(store.spark, stream_df.schema), update, store)
    return store.read(output_table)
