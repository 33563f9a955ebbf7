"""Streaming ingest of topic messages into typed purchase rows.

Each micro-batch splits its messages into lines, writes valid records to
the typed table and every other non-blank line to quarantine, both under
the micro-batch's own folder.  The checkpoint records which messages each
micro-batch held, so after a stop the query resumes where it left off and
a retried micro-batch rewrites the same folders: nothing is lost or
written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.operators.ingest import parse_lines, quarantine, split_messages, valid_records
from shelfwise.sinks.tables import BatchTable
from shelfwise.streaming.runner import start_foreach_batch

RECORD_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("line_index", T.IntegerType()),
    T.StructField("transaction_id", T.LongType()), T.StructField("day_offset", T.DoubleType()),
    T.StructField("store_id", T.LongType()), T.StructField("store_zip", T.StringType()),
    T.StructField("customer_id", T.LongType()), T.StructField("customer_name", T.StringType()),
    T.StructField("customer_zip", T.StringType()), T.StructField("product", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("line_index", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


class MessageIngest:
    """Typed and quarantine tables fed from a stream of ``message_id, value``."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")
        self.records = BatchTable(f"{self.target}/purchases", RECORD_SCHEMA)
        self.rejects = BatchTable(f"{self.target}/quarantine", QUARANTINE_SCHEMA)

    def process(self, messages: DataFrame, micro_batch: int) -> None:
        parsed = parse_lines(split_messages(messages.select("message_id", "value"))).persist()
        try:
            self.records.write(valid_records(parsed, ["message_id", "line_index"]), micro_batch)
            self.rejects.write(quarantine(parsed, ["message_id", "line_index"]), micro_batch)
        finally:
            parsed.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        return start_foreach_batch(messages, self.process, checkpoint,
                                   available_now=available_now, processing_time=processing_time)

    def purchases(self, spark) -> DataFrame:
        return self.records.read(spark).drop("batch")

    def quarantined(self, spark) -> DataFrame:
        return self.rejects.read(spark).drop("batch")


__all__ = ["MessageIngest"]
