"""Write micro-batches to result tables with exactly-once semantics.

On restart, Spark replays the unfinished batch with the same batch id. Writes of absolute values
are idempotent. Other writes commit the batch id with their rows and are skipped on replay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from issuemill.session import map_concurrently
from issuemill.sources.scratch import scratch_scope
from issuemill.sources.store import TableStore


def process_available(
    stream_df: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available input, storing the checkpoint alongside the target tables."""

    def apply_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            apply_batch(batch_df, batch_id)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(apply_and_clean_up)
        .option(
            "checkpointLocation", (store.root / "checkpoints" / checkpoint_name).path
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_applied(store: TableStore, table: str, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    last_batch_id = store.version(table).mark
    return last_batch_id is not None and last_batch_id >= batch_id


def append_once(
    store: TableStore, tables: Mapping[str, DataFrame], batch_id: int
) -> None:
    """Append a batch idempotently, skipping tables where it is already committed."""
    pending = [name for name in tables if not is_batch_applied(store, name, batch_id)]
    map_concurrently(
        store.spark, lambda name: store.append(name, tables[name], batch_id), pending
    )
