"""Shelf sensor events: takes and put-backs in cashierless stores.

Sensors resend events, so every computation keeps one copy per
``event_id``.  Actions arrive in mixed case with stray spaces; the
canonical forms are ``take`` and ``return``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAKE = "take"
RETURN = "return"
# An event arriving this many seconds or more after it happened is late.
LATE_AFTER_SECONDS = 3600


def canonical_action(action="action") -> Column:
    a = F.lower(F.trim(F.col(action) if isinstance(action, str) else action))
    return F.when(a.isin(TAKE, RETURN), a)


def hour_start(ts="event_time") -> Column:
    """The timestamp truncated to its UTC hour, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)


def normalize_events(events: DataFrame) -> DataFrame:
    """One row per event id, canonical action (null when unknown), the
    arrival delay in whole seconds rounded down, and a late flag."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1000000.0))
    return (events.dropDuplicates(["event_id"])
            .select("event_id", "visit_id", "customer_id", "store_id", "product_id",
                    canonical_action().alias("action"), "event_time",
                    delay.cast("bigint").alias("delay_seconds"))
            .withColumn("is_late", F.col("delay_seconds") >= LATE_AFTER_SECONDS))


def visit_contents(events: DataFrame) -> DataFrame:
    """What each visit holds: ``visit_id, product_id, customer_id, store_id,
    quantity`` with quantity = takes minus returns, kept when above 0."""
    a = canonical_action()
    distinct = events.dropDuplicates(["event_id"])
    held = (distinct.where(F.col("product_id").isNotNull() & a.isNotNull())
            .groupBy("visit_id", "product_id")
            .agg(F.sum(F.when(a == TAKE, 1).otherwise(-1)).cast("bigint").alias("quantity"))
            .where(F.col("quantity") > 0))
    # Customer and store belong to the visit: taken over all of its events.
    visits = distinct.groupBy("visit_id").agg(F.max("customer_id").alias("customer_id"),
                                              F.max("store_id").alias("store_id"))
    return held.join(visits, "visit_id").select(
        "visit_id", "product_id", "customer_id", "store_id", "quantity")
