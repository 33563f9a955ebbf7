"""Batch jobs: a rerun replaces its own output instead of adding copies."""

from __future__ import annotations

import os

import pytest

from shelfwise.jobs import product_index, purchase_ingest
from shelfwise.operators.itemsets import list_itemsets

# Made-up landing lines: three customers buying the same two products in one
# file, plus a header line, a blank line and a short line.
LINES = [
    "transaction_id,day_offset,store_id,store_zip,customer_id,customer_name,customer_zip,product",
    "1,0.5,1001,02134,7,Made Up,00501,category=bedding;brand=Acme;size=20.0;per_unit_cost=1.1;",
    "1,0.5,1001,02134,7,Made Up,00501,CATEGORY = Bird Seed;brand=Acme;size=7.0;",
    "2,0.6,1001,02134,8,Made Up,00501,category=bedding;brand=Acme;size=20.0;",
    "2,0.6,1001,02134,8,Made Up,00501,category=bird seed;brand=ACME;size=7.0;per_unit_cost=2",
    "",
    "3,0.7,1001,02134,9,Made Up,00501,brand=Acme;category=bedding;size=20.0\r",
    "3,0.7,1001,02134,9,Made Up,00501,category=bird seed;brand=Acme;size=7.0",
    "4,0.7,1001",
]


def _landing(scratch):
    folder = os.path.join(scratch, "landing", "store-1001")
    os.makedirs(folder)
    with open(os.path.join(folder, "drop-1.csv"), "w", newline="") as fh:
        fh.write("\n".join(LINES) + "\n")
    return os.path.join(scratch, "landing")


def test_purchase_ingest_reload_replaces_file_rows(spark, scratch):
    landing, out = _landing(scratch), os.path.join(scratch, "out")
    purchase_ingest.run(spark, landing, out)
    purchase_ingest.run(spark, landing, out)
    rows = spark.read.parquet(f"{out}/purchases")
    assert rows.count() == 6
    assert sorted(r.line_no for r in rows.collect()) == [2, 3, 4, 5, 7, 8]


def test_product_index_run_is_idempotent(spark, scratch, data_root):
    purchases = os.path.join(data_root, "sf0.001", "purchases.parquet")
    out = os.path.join(scratch, "index")
    product_index.run(spark, purchases, out, "r1")
    first = spark.read.parquet(out).count()
    product_index.run(spark, purchases, out, "r1")
    assert spark.read.parquet(out).count() == first > 0
    lines = [r.value for r in spark.read.text(f"{out}_report/run_id=r1").collect()]
    assert lines and all("\t(" in line and line.endswith(")") for line in lines)


def test_fail_fast_ingest_stops_at_the_header_line(spark, scratch):
    landing, out = _landing(scratch), os.path.join(scratch, "out")
    with pytest.raises(ValueError, match="bad_integer"):
        purchase_ingest.run(spark, landing, out, fail_fast=True)
