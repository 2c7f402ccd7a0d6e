"""Run a function on every micro-batch of a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadmood.scaling.scratch import scratch_scope
from threadmood.sources.store import Store


def for_each_batch(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, label)`` for each micro-batch, checkpointing inside the store.

    A batch replayed after a restart has the same label, so writes that use it are idempotent.
    State is kept in the store's tables, so no watermark is needed to expire it. The query stops
    after processing all available data, unless ``every`` sets a trigger interval such as
    ``"5 minutes"``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            handler(batch_df, f"{name}.{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", store.checkpoint_folder(name))
        .trigger(**trigger)
        .start()
    )
