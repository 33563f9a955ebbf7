"""A stored topic delivered again, a few messages per trigger.

The topic is copied once with every message's position.  Spark's
``rate-micro-batch`` source then counts the positions up, a fixed number per
trigger, and keeps how far it came in the query's checkpoint; each trigger
reads just its own messages.  A restarted query goes on where it stopped, and a
trigger that is run again gets the same messages.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.sequence import dense_positions
from shelfwise.sinks.tables import path_exists

POSITION = "position"


def record_topic(messages: DataFrame, path: str, order: str = "message_id") -> None:
    """Write the messages with their positions in ``order``, unless ``path``
    already holds a complete recording."""
    if not path_exists(messages.sparkSession, f"{path}/_SUCCESS"):
        dense_positions(messages, order, POSITION).write.mode("overwrite").parquet(path)


def replay_topic(spark: SparkSession, path: str, process: Callable[[DataFrame, int], None], checkpoint: str,
                 per_trigger: int, triggers: int | None = None, processing_time: str | None = None) -> None:
    """Call ``process(messages, trigger)`` for the recording at ``path``.

    Every trigger has the next ``per_trigger`` messages; the last may have fewer.
    Returns at the end of the topic, or after ``triggers`` of them in all.
    """
    total = spark.read.parquet(path).count()
    if triggers is not None:
        total = min(total, triggers * per_trigger)
    ended = threading.Event()

    def deliver(positions: DataFrame, trigger: int) -> None:
        first = trigger * per_trigger
        if first >= total:  # so the last messages' trigger is committed
            ended.set()
            return
        process(spark.read.parquet(path).where(F.col(POSITION).between(first, min(first + per_trigger, total) - 1))
                .drop(POSITION), trigger)

    positions = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(per_trigger)).option(
        "numPartitions", "1").load()
    writer = positions.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    while not ended.wait(0.1) and query.isActive:
        pass
    if query.exception() is not None:
        raise query.exception()
    query.stop()
