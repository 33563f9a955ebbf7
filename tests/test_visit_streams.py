"""Shelf streams give the same rows over one trigger, several, and a restart."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from shelfwise.streaming.shelf import VisitBills

EVENTS = ("event_id bigint, visit_id bigint, customer_id bigint, store_id bigint, product_id bigint, "
          "action string, event_time timestamp")
# Made-up visits: one keeps two products, one puts everything back after its
# bill was written, one takes a product without a price, one event is resent.
# Event 8 arrives long after later ones: it happened ten days before them.
STEPS = [
    [(1, 1, 7, 1, 10, "take"), (2, 1, 7, 1, 11, " Take "), (3, 2, None, 1, 10, "take")],
    [(2, 1, 7, 1, 11, " Take "), (4, 2, None, 1, 10, "return"), (5, 3, 8, 1, 99, "take")],
    [(6, 1, 7, 1, 10, "take"), (7, 3, 8, 1, None, "take"), (8, 1, 7, 1, 11, "take")],
]


@pytest.mark.parametrize("batches", [[[0, 1, 2]], [[0], [1], [2]], [[0, 1], [2]]])
def test_each_visit_has_one_bill(spark, scratch, batches):
    prices = spark.createDataFrame([(10, Decimal("1.10")), (11, Decimal("2.05"))],
                                   "product_id bigint, per_unit_cost decimal(10,2)")
    source, target = os.path.join(scratch, "events"), os.path.join(scratch, "out")
    start = datetime(2026, 5, 1, 12)
    for steps in batches:
        for step in steps:
            rows = [(*e, start - timedelta(days=10 * (e[0] == 8), minutes=-e[0])) for e in STEPS[step]]
            spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(source)
        # A new job object each time, as after a restart.
        job = VisitBills(target, prices)
        job.start(spark.readStream.schema(EVENTS).parquet(source), f"{scratch}/checkpoint").awaitTermination()
    assert sorted(tuple(r) for r in VisitBills(target, prices).current(spark).collect()) == [
        (1, 4, Decimal("6.30"), 0), (3, 1, Decimal("0.00"), 1)]
