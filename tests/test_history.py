"""Loading landing files into the purchase history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import history_load
from shelfwise.sinks.history import PURCHASES, PurchaseHistory

# Made-up lines and catalog.
LINE = "{},0.5,1001,02134,7,Made Up,00501,category=Bedding;brand=Acme;flavor=None;size=20"


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(5, "bedding", "acme", None, 20.0, 1)],
                                 "product_id long, category string, brand string, flavor string, size double, cost int"
                                 ).withColumn("per_unit_cost", F.col("cost").cast("decimal(10,2)"))


def _lines(spark, *rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _state(history, spark):
    return (sorted((r.source_file, r.transaction_id, r.product_id) for r in history.purchases(spark).collect()),
            sorted((r.source_file, r.line_no, r.reason) for r in history.quarantine(spark).collect()))


@pytest.mark.parametrize("merge_after", [50, 1])
def test_files_loaded_again_replace_their_rows(spark, scratch, catalog, merge_after):
    history = PurchaseHistory(os.path.join(scratch, "history"), merge_after)
    old = spark.createDataFrame([(1, 0.5, 2, "z", 3, None, None, "p", None, "old"),
                                 (2, 0.5, 2, "z", 3, None, None, "p", 9, "a")], PURCHASES)
    first = _lines(spark, ("a", 1, LINE.format(10)), ("a", 2, LINE.format(10)), ("a", 3, "short"), ("b", 1, LINE.format(11)))
    history_load.publish(history, old, first, catalog)
    loaded = ([("a", 10, 5), ("a", 10, 5), ("b", 11, 5), ("old", 1, None)], [("a", 3, "field_count")])
    assert _state(history, spark) == loaded
    history_load.publish(history, old, first, catalog)
    assert _state(history, spark) == loaded
    # Nothing in the corrected file is valid, and a blank line is nothing at all.
    history_load.publish(history, None, _lines(spark, ("b", 1, "x,y"), ("old", 1, "  ")), catalog)
    assert _state(history, spark) == ([("a", 10, 5), ("a", 10, 5)], [("a", 3, "field_count"), ("b", 1, "field_count")])


def test_load_stopped_halfway_changes_nothing(spark, scratch, catalog, monkeypatch):
    history = PurchaseHistory(os.path.join(scratch, "history"))
    history_load.publish(history, None, _lines(spark, ("a", 1, LINE.format(10))), catalog)
    before = _state(history, spark)

    def stop(*_):
        raise RuntimeError("stopped before the load was published")

    monkeypatch.setattr(PurchaseHistory, "_publish", stop)
    with pytest.raises(RuntimeError):
        history_load.publish(history, None, _lines(spark, ("a", 1, "bad"), ("c", 1, LINE.format(12))), catalog)
    assert _state(history, spark) == before


def test_job_reads_its_locations(spark, scratch, catalog):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "drop.csv"), "w") as fh:
        fh.write(LINE.format(10) + "\n" + LINE.format(11) + "\nbad\n")
    catalog.write.parquet(f"{scratch}/products")
    history_load.run(spark, landing, f"{scratch}/products", f"{scratch}/history")
    rows, invalid = _state(PurchaseHistory(f"{scratch}/history"), spark)
    assert [r[1:] for r in rows] == [(10, 5), (11, 5)] and [r[1:] for r in invalid] == [(3, "field_count")]
