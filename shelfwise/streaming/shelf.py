"""Streams of shelf sensor events.

Events are read on event time with a 48-hour watermark, the longest an
event is known to arrive late; resent copies are dropped by event id while
their id is within the watermark.  Hourly counts are tumbling event-time
windows in update mode, so late events update their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.quantiles import DEFAULT_PERCENTILE
from shelfwise.operators.popularity import popular_items
from shelfwise.operators.shelf import RETURN, TAKE, canonical_action
from shelfwise.sinks.tables import VersionedTable
from shelfwise.streaming.aggregates import KeyedAggregate
from shelfwise.streaming.runner import start_foreach_batch

LATE_LIMIT = "48 hours"


def distinct_events(events: DataFrame) -> DataFrame:
    """One copy per event id, accepting events up to 48 hours late."""
    return (events.withWatermark("event_time", LATE_LIMIT)
            .dropDuplicates(["event_id", "event_time"]))


def hourly_takes(events: DataFrame, by: tuple[str, ...] = ("store_id",)) -> DataFrame:
    """Takes of known products per UTC hour (and ``by`` keys)."""
    takes = distinct_events(events).where(
        (canonical_action() == TAKE) & F.col("product_id").isNotNull())
    counts = takes.groupBy(F.window("event_time", "1 hour"), *by, "product_id").agg(
        F.count(F.lit(1)).alias("takes"))
    return counts.select(F.col("window.start").alias("hour_start"), *by, "product_id", "takes")


HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("takes", T.LongType())])
PRODUCT_HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("product_id", T.LongType()),
    T.StructField("takes", T.LongType())])
LIVE_POPULAR_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("product_id", T.LongType()),
    T.StructField("takes", T.LongType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("marker", T.BooleanType())])


class LivePopularity:
    """Hourly take counts and, per hour, the products above that hour's bar.

    Each micro-batch upserts the changed hour-product counts, then
    republishes the popular set of every hour it touched from that hour's
    current counts.
    """

    def __init__(self, target: str, percentile: float = DEFAULT_PERCENTILE):
        self.target = target.rstrip("/")
        self.percentile = percentile
        self.counts = KeyedAggregate(f"{self.target}/takes", PRODUCT_HOURLY_SCHEMA,
                                     ["hour_start", "product_id"], bucket_by="hour_start")
        self.popular = VersionedTable(f"{self.target}/popular", LIVE_POPULAR_SCHEMA,
                                      ["hour_start"], marker="marker")

    def process(self, updates: DataFrame, micro_batch: int) -> None:
        spark = updates.sparkSession
        self.counts.process(updates, micro_batch)
        touched = self.counts.table.read_batch(spark, micro_batch).select(
            "hour_start").distinct()
        current = self.counts.current(spark, touched)
        popular = popular_items(current, "takes", by=["hour_start"], percentile=self.percentile)
        rows = popular.select("hour_start", "product_id", "takes", "threshold",
                              F.lit(False).alias("marker"))
        markers = touched.select("hour_start", F.lit(None).cast("bigint").alias("product_id"),
                                 F.lit(None).cast("bigint").alias("takes"),
                                 F.lit(None).cast("double").alias("threshold"),
                                 F.lit(True).alias("marker"))
        self.popular.write(rows.unionByName(markers), micro_batch)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        return start_foreach_batch(hourly_takes(events, by=()), self.process, checkpoint,
                                   output_mode="update", available_now=available_now,
                                   processing_time=processing_time)

    def popular_now(self, spark) -> DataFrame:
        return self.popular.current(spark).drop("batch")


VISIT_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType()), T.StructField("day_start", T.TimestampType()),
    T.StructField("product_id", T.LongType()), T.StructField("delta", T.LongType()),
    T.StructField("customer_id", T.LongType()), T.StructField("store_id", T.LongType())])


class VisitState:
    """What each visit currently holds (takes minus put-backs, never below 0).

    The running sums live in the streaming state store, keyed by visit,
    product and event day; a day's state is dropped once the watermark
    passes it, so state stays bounded while late events still count.
    Events that change no holding (unknown product or action) keep a group
    without product, which carries the visit's customer and store.  The
    current view adds up a visit's days and floors at zero.
    """

    def __init__(self, target: str):
        self.sums = KeyedAggregate(target, VISIT_SCHEMA, ["visit_id", "day_start", "product_id"])

    @staticmethod
    def holdings(events: DataFrame) -> DataFrame:
        a = canonical_action()
        counts = F.col("product_id").isNotNull() & a.isin(TAKE, RETURN)
        signed = distinct_events(events).select(
            "visit_id", "event_time", "customer_id", "store_id",
            F.when(counts, F.col("product_id")).alias("product_id"),
            F.when(counts & (a == TAKE), 1).when(counts, -1).otherwise(0).alias("delta"))
        sums = signed.groupBy("visit_id", F.window("event_time", "1 day"), "product_id").agg(
            F.sum("delta").cast("bigint").alias("delta"),
            F.max("customer_id").alias("customer_id"), F.max("store_id").alias("store_id"))
        return sums.select("visit_id", F.col("window.start").alias("day_start"), "product_id",
                           "delta", "customer_id", "store_id")

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        return self.sums.start(self.holdings(events), checkpoint, available_now, processing_time)

    def current(self, spark) -> DataFrame:
        rows = self.sums.current(spark)
        held = (rows.where(F.col("product_id").isNotNull())
                .groupBy("visit_id", "product_id").agg(F.sum("delta").alias("quantity"))
                .where(F.col("quantity") > 0))
        visits = rows.groupBy("visit_id").agg(F.max("customer_id").alias("customer_id"),
                                              F.max("store_id").alias("store_id"))
        return held.join(visits, "visit_id").select(
            "visit_id", "product_id", "customer_id", "store_id",
            F.col("quantity").cast("bigint").alias("quantity"))


BILL_SCHEMA = T.StructType([
    T.StructField("visit_id", T.LongType()), T.StructField("units", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("unpriced_units", T.LongType()),
    T.StructField("marker", T.BooleanType())])


EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("visit_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("delta", T.LongType())])


class VisitBills:
    """What each visit owes for the products it holds.

    The job keeps the takes and put-backs of all visits in a store of its own,
    by visit and one copy per event, so an event counts however late it comes.
    Every micro-batch bills the visits it touched anew, from their events alone,
    and each bill replaces the visit's earlier one.  A retried batch writes the
    same bills, so nothing is charged twice.  Products without a price are
    counted but add nothing to the amount.
    """

    def __init__(self, target: str, products: DataFrame):
        self.target = target.rstrip("/")
        self.prices = products.select("product_id", "per_unit_cost")
        self.events = VersionedTable(f"{self.target}/events", EVENT_SCHEMA, ["event_id"], bucket_by="visit_id")
        self.bills = VersionedTable(f"{self.target}/bills", BILL_SCHEMA, ["visit_id"], marker="marker")

    def process(self, events: DataFrame, micro_batch: int) -> None:
        spark = events.sparkSession
        action = canonical_action()
        moved = events.where(F.col("product_id").isNotNull() & action.isin(TAKE, RETURN))
        self.events.write(moved.withColumn("delta", F.when(action == TAKE, 1).otherwise(-1))
                          .select(*EVENT_SCHEMA.names).dropDuplicates(["event_id"]), micro_batch)
        touched = self.events.read_batch(spark, micro_batch).select("visit_id").distinct()
        held = (self.events.current(spark, before=micro_batch + 1, touched=touched)
                .groupBy("visit_id", "product_id").agg(F.sum("delta").alias("quantity"))
                .where(F.col("quantity") > 0).join(self.prices, "product_id", "left"))
        bills = held.groupBy("visit_id").agg(
            F.sum("quantity").alias("units"),
            F.coalesce(F.sum(F.col("quantity") * F.col("per_unit_cost")), F.lit(0)).alias("amount"),
            F.sum(F.when(F.col("per_unit_cost").isNull(), F.col("quantity")).otherwise(0)).alias("unpriced_units"))
        # A marker per visit, so that one that put everything back loses its bill.
        self.bills.write(bills.withColumn("marker", F.lit(False)).unionByName(
            touched.withColumn("marker", F.lit(True)), allowMissingColumns=True), micro_batch)

    def start(self, events: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        return start_foreach_batch(events, self.process, checkpoint, available_now=available_now,
                                   processing_time=processing_time)

    def current(self, spark) -> DataFrame:
        return self.bills.current(spark).drop("batch")
