"""Commit each micro-batch of a stream to a store exactly once.

If a query stops before checkpointing a micro-batch as complete, Spark replays it with the same
batch ID. The ID is committed together with the batch's changes, so replays can be detected.
"""

from collections import deque
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from subtrail.sources import files, task_files
from subtrail.sources.scratch import scratch_scope
from subtrail.sources.store import Store
from subtrail.sources.tables import StagedChange

_LAST_MICRO_BATCH_KEY = "last_delivery"

# Parts written and then replaced by this run are retained for readers for this many micro-batches.
RETAINED_MICRO_BATCHES = 10

AnyStore = TypeVar("AnyStore", bound=Store)


def start_micro_batch_query(
    stream_df: DataFrame,
    store: AnyStore,
    stage_batch: Callable[[AnyStore, DataFrame], StagedChange],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits ``stage_batch(store, batch_df)`` for each micro-batch.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. The checkpoint is kept in the store, so the next
    run resumes from it.
    """
    cleanup_queue: deque[set[str]] = deque()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(_LAST_MICRO_BATCH_KEY, -1):
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            task_files.run(batch_df)
            return
        with scratch_scope():
            change = stage_batch(store, batch_df)
        previous_dirs = store.staged_folders()
        store.commit(
            replace=change.tables,
            notes=change.notes | {_LAST_MICRO_BATCH_KEY: batch_id},
        )
        cleanup_queue.append(previous_dirs - store.staged_folders())
        if len(cleanup_queue) > RETAINED_MICRO_BATCHES:
            files.remove_owned_paths(store.spark, cleanup_queue.popleft())

    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
