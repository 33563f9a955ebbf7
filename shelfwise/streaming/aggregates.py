"""Streaming aggregates kept as keyed tables.

A streaming aggregate in update mode emits, per micro-batch, the groups
whose value changed.  Writing those rows under the micro-batch's folder of
a :class:`~shelfwise.sinks.tables.VersionedTable` gives a table whose
current view is the final aggregate, and a retried micro-batch rewrites
its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.attributes import product_item_key, with_attribute_map
from shelfwise.functions.lines import is_blank, item_key
from shelfwise.operators.ingest import parse_lines, split_messages
from shelfwise.sinks.tables import VersionedTable
from shelfwise.streaming.runner import start_foreach_batch


class KeyedAggregate:
    """Final values of a streaming aggregate, upserted per micro-batch."""

    def __init__(self, target: str, schema: T.StructType, keys: Sequence[str],
                 bucket_by: str | None = None):
        self.table = VersionedTable(target, schema, keys, bucket_by=bucket_by)

    def process(self, updates: DataFrame, micro_batch: int) -> None:
        self.table.write(updates, micro_batch)

    def start(self, aggregate: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        return start_foreach_batch(aggregate, self.process, checkpoint, output_mode="update",
                                   available_now=available_now, processing_time=processing_time)

    def current(self, spark, touched: DataFrame | None = None) -> DataFrame:
        return self.table.current(spark, touched=touched).drop("batch")


def window_item_counts(messages: DataFrame, seconds: int = 15) -> DataFrame:
    """Lines per item per tumbling window of broker send time.

    No watermark: every message counts in its window however late it
    arrives, so window state is kept for the life of the query.
    """
    lines = split_messages(messages, keep=["sent_at"])
    items = lines.where(~is_blank("line")).select("sent_at", item_key("line").alias("item"))
    counts = items.groupBy(F.window("sent_at", f"{seconds} seconds"), "item").agg(
        F.count(F.lit(1)).alias("purchases"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "item", "purchases")


WINDOW_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("item", T.StringType()), T.StructField("purchases", T.LongType())])


def daily_product_counts(messages: DataFrame) -> DataFrame:
    """Valid lines per product key per purchase day (``floor(day_offset)``).

    Days stay open for late lines: the aggregate has no watermark.  Lines
    naming no product fall in a null-item group that readers drop; filtering
    them here would let the optimizer push the attribute parse into the
    filter and run it twice per line.
    """
    parsed = parse_lines(split_messages(messages.select("message_id", "value")))
    valid = parsed.where(F.col("reason").isNull())
    keyed = with_attribute_map(valid, "product", "_attrs").select(
        F.floor("day_offset").cast("bigint").alias("day"),
        product_item_key("_attrs").alias("item"))
    return keyed.groupBy("day", "item").agg(F.count(F.lit(1)).alias("purchases"))


DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.LongType()), T.StructField("item", T.StringType()),
    T.StructField("purchases", T.LongType())])
