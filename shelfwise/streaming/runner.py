"""Running a streaming query over what is available and waiting for it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append",
                        available_now: bool = True, processing_time: str | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``process(batch_df, batch_id)`` per micro-batch.

    ``available_now`` drains what the source holds and stops (a scheduled
    run); otherwise the query keeps running on ``processing_time``.
    """
    writer = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def drain(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append") -> None:
    """Process everything available now, then return."""
    query = start_foreach_batch(stream, process, checkpoint, output_mode, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
