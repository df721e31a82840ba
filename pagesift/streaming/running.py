"""Helpers for starting streaming queries.

Each query stores its checkpoint inside its output table, so the two stay in sync. With a `trigger_interval` such as
"5 minutes", the query keeps running at that interval; without one, it processes the available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagesift.sinks.warehouse import Batch
from pagesift.storage.scratch import short_lived_stores


def start(
    writer: DataStreamWriter, table_path: str, trigger_interval: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{table_path}/_checkpoint"
    ).start()


def foreach_batch_with_token(
    stream: DataFrame, process_batch: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch and an idempotency token that is stable across restarts."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stores(batch_df.sparkSession):
            process_batch(batch_df, Batch("stream", batch_id))

    return stream.writeStream.foreachBatch(process_with_cleanup)
