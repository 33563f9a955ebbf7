"""The popularity stream: per interval, count purchases per item, derive the
percentile threshold, and emit the items above the previous interval's bar.

An interval is one topic message: its position in message id order
(``batch_id`` 0, 1, 2, ...).  Micro-batches may carry any number of
messages; inside each, every message is its own interval, so the result
does not depend on trigger sizes.  The only state carried between
micro-batches is small and lives in the job's own tables, written in the
same micro-batch as the counts:

* ``carry``: after each micro-batch, the next free position and the last
  threshold in force.  A retried micro-batch reads only the carry row of
  the micro-batch before it, so it writes the same rows again.
* ``latest``: each item's newest per-interval count (newest interval wins,
  items missing from it keep their older value).
* ``thresholds``: one row per interval that had lines.
* ``counts`` and ``popular``: per-interval counts and the emitted items.

With ``lag=1`` (default) interval n is judged by the threshold of the last
earlier interval that had lines, so interval 0 emits nothing; ``lag=0``
uses the interval's own threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.attributes import parse_distinct_texts, product_item_key
from shelfwise.functions.lines import drop_trailing_cr, fields, is_blank, item_key
from shelfwise.functions.quantiles import DEFAULT_PERCENTILE
from shelfwise.operators.baskets import item_counts
from shelfwise.operators.ingest import split_messages
from shelfwise.operators.popularity import count_threshold
from shelfwise.operators.sequence import carry_previous, dense_positions
from shelfwise.sinks.tables import BatchTable, VersionedTable, path_exists
from shelfwise.streaming.runner import start_foreach_batch

COUNTS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                              T.StructField("item", T.StringType()),
                              T.StructField("purchases", T.LongType())])
THRESHOLD_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                                 T.StructField("threshold", T.DoubleType()),
                                 T.StructField("items", T.LongType())])
POPULAR_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                               T.StructField("item", T.StringType()),
                               T.StructField("purchases", T.LongType()),
                               T.StructField("threshold", T.DoubleType())])
LATEST_SCHEMA = T.StructType([T.StructField("item", T.StringType()),
                              T.StructField("purchases", T.LongType()),
                              T.StructField("batch_id", T.LongType())])
CARRY_SCHEMA = T.StructType([T.StructField("next_position", T.LongType()),
                             T.StructField("last_batch_id", T.LongType()),
                             T.StructField("last_threshold", T.DoubleType())])


def first_field_items(lines: DataFrame) -> DataFrame:
    """Item = the text before the first comma, unchanged; blank lines dropped."""
    return lines.where(~is_blank("line")).withColumn("item", item_key("line"))


def product_items(lines: DataFrame) -> DataFrame:
    """Item = the ``category|brand|flavor|size`` key of eight-field lines."""
    cleaned = (lines.withColumn("line", drop_trailing_cr("line")).where(~is_blank("line"))
               .withColumn("_parts", fields("line")))
    eight = (cleaned.where(F.size("_parts") == 8)
             .withColumn("_product", F.get("_parts", 7)).drop("_parts"))
    return (parse_distinct_texts(eight, "_product", "_attrs")
            .withColumn("item", product_item_key("_attrs")).drop("_attrs", "_product")
            .where(F.col("item").isNotNull()))


ITEM_RULES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "first_field": first_field_items,
    "product": product_items,
}


class PopularityStream:
    """Tables and per-micro-batch logic of the popularity stream."""

    def __init__(self, target: str, percentile: float = DEFAULT_PERCENTILE, lag: int = 1,
                 items: str = "first_field", order: tuple[str, ...] | None = None,
                 interval: str = "message", messages: int = 1):
        """``order`` gives the arrival order of messages: (send time, partition,
        offset) for a live topic.  By default it is (send time, file) for
        messages with a ``file_name``, and the message id for others.

        ``interval="message"`` makes every message its own interval, or every
        ``messages`` of them; a micro-batch may hold many intervals, but whole ones.
        ``interval="micro_batch"`` makes every micro-batch one interval
        numbered by Spark's batch id, the processing-time form where counts
        restart each trigger.
        """
        if lag not in (0, 1):
            raise ValueError("lag must be 0 or 1")
        if interval not in ("message", "micro_batch"):
            raise ValueError("interval must be 'message' or 'micro_batch'")
        if messages < 1 or messages > 1 and interval != "message":
            raise ValueError("messages must be 1 or more, and 1 when every micro-batch is an interval")
        self.interval = interval
        self.messages = messages
        self.order = order
        self.target = target.rstrip("/")
        self.percentile = percentile
        self.lag = lag
        self.items = ITEM_RULES[items]
        self.counts = BatchTable(f"{self.target}/counts", COUNTS_SCHEMA)
        self.thresholds = BatchTable(f"{self.target}/thresholds", THRESHOLD_SCHEMA)
        self.popular = BatchTable(f"{self.target}/popular", POPULAR_SCHEMA)
        self.latest = VersionedTable(f"{self.target}/latest", LATEST_SCHEMA, ["item"],
                                     version="batch_id")
        self.carry = BatchTable(f"{self.target}/carry", CARRY_SCHEMA)

    def _order(self, messages: DataFrame) -> tuple[str, ...]:
        """The columns that give the messages' order of arrival."""
        return self.order or (("sent_at", "file_name") if "file_name" in messages.columns
                              else ("message_id",))

    def _needed(self, messages: DataFrame) -> DataFrame:
        return messages.select(*dict.fromkeys(["message_id", "value", *self._order(messages)]))

    def _previous_carry(self, spark, micro_batch: int):
        path = f"{self.carry.path}/batch={micro_batch - 1}"
        if micro_batch == 0:
            return 0, None, None
        if not path_exists(spark, path):
            raise RuntimeError(f"{path} is missing; without it the last threshold and the number of "
                               "the next interval are lost")
        row = spark.read.schema(CARRY_SCHEMA).parquet(path).first()
        return row["next_position"], row["last_batch_id"], row["last_threshold"]

    def process(self, messages: DataFrame, micro_batch: int) -> None:
        spark = messages.sparkSession
        start, last_id, last_threshold = self._previous_carry(spark, micro_batch)
        if self.interval == "micro_batch":
            positioned = messages.select(F.lit(micro_batch).cast("bigint").alias("batch_id"),
                                         "message_id", "value")
            n_messages = 1
            start = micro_batch
        else:
            if start % self.messages:
                raise ValueError(f"micro-batch {micro_batch} starts within an interval of {self.messages} messages")
            positioned = dense_positions(self._needed(messages),
                                         [F.col(c) for c in self._order(messages)], out="local")
            positioned = positioned.select(
                F.expr(f"(local + {start}L) div {self.messages}").alias("batch_id"), "message_id", "value")
            n_messages = positioned.count()
        lines = split_messages(positioned, keep=["batch_id"])
        counts = item_counts(self.items(lines), "item", by=["batch_id"])
        self.counts.write(counts, micro_batch)
        counts = self.counts.read_batch(spark, micro_batch)

        latest = counts.groupBy("item").agg(
            F.max_by("purchases", "batch_id").alias("purchases"),
            F.max("batch_id").alias("batch_id"))
        self.latest.write(latest, micro_batch)

        bars = count_threshold(counts, "purchases", ["batch_id"], self.percentile)
        self.thresholds.write(bars, micro_batch)
        bars = self.thresholds.read_batch(spark, micro_batch)

        if self.lag == 0:
            applied = bars.select("batch_id", "threshold")
        else:
            known = bars.select("batch_id", "threshold")
            if last_id is not None:
                known = known.unionByName(spark.createDataFrame(
                    [(last_id, last_threshold)], "batch_id bigint, threshold double"))
            applied = carry_previous(known, "batch_id", "threshold", "applied").select(
                "batch_id", F.col("applied").alias("threshold"))
        popular = (counts.join(applied, "batch_id")
                   .where(F.col("threshold").isNotNull()
                          & (F.col("purchases") > F.col("threshold"))))
        self.popular.write(popular, micro_batch)

        newest = bars.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if newest:
            last_id, last_threshold = newest[0]["batch_id"], newest[0]["threshold"]
        carry = spark.createDataFrame([(start + n_messages, last_id, last_threshold)], CARRY_SCHEMA)
        self.carry.write(carry, micro_batch)

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        """Start the job on a stream of ``message_id, value`` rows (plus the
        ``order`` columns)."""
        return start_foreach_batch(self._needed(messages), self.process,
                                   checkpoint, available_now=available_now,
                                   processing_time=processing_time)

    # Readers of the published tables.
    def popular_items(self, spark) -> DataFrame:
        return self.popular.read(spark).drop("batch")

    def latest_counts(self, spark) -> DataFrame:
        return self.latest.current(spark).drop("batch")

    def batch_thresholds(self, spark) -> DataFrame:
        return self.thresholds.read(spark).drop("batch")

    def batch_counts(self, spark) -> DataFrame:
        return self.counts.read(spark).drop("batch")
