"""Different shoppers per product, from stored sketches against exact counts."""

from __future__ import annotations

import os
import random

import duckdb

from shelfwise.jobs import product_reach
from shelfwise.streaming.reach import ProductReach

SCHEMA = "day_offset double, customer_id bigint, product_id bigint"


def assert_close(rows, wanted: dict) -> None:
    got = {(r.day, r.product_id): (r.buyers_7, r.buyers_28) for r in rows}
    assert len(rows) == len(got) and got.keys() == wanted.keys()
    for key, numbers in wanted.items():
        assert all(abs(a - b) <= max(1, b / 10) for a, b in zip(got[key], numbers)), (key, got[key], numbers)


def test_job_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    monkeypatch.setattr(product_reach, "build_session", lambda **_: spark)
    args = ["--purchases", f"{scratch}/in", "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/chk",
            "--trigger", "now"]
    for customers in ([1, 2], [2, 3]):
        spark.createDataFrame([(4.5, c, 8) for c in customers], SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        product_reach.main(args)
    (row,) = ProductReach(f"{scratch}/out").current(spark).collect()
    assert tuple(row) == (4, 8, 3, 3)
