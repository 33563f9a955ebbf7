"""External-store writers and per-run outputs."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.quantiles import threshold
from shelfwise.operators.ingest import parse_lines, require_valid
from shelfwise.operators.recommend import also_bought
from shelfwise.sinks.external import write_partitions
from shelfwise.sinks.tables import overwrite_partitions


class RecordingClient:
    """A stand-in store client that records each call as a file (made up for the test)."""

    def __init__(self, folder):
        self.folder = folder

    def set_many(self, pairs):
        path = os.path.join(self.folder, f"{uuid.uuid4().hex}.json")
        with open(path, "w") as fh:
            json.dump(pairs, fh)


def test_external_writer_sends_every_row_once_per_key(spark, scratch):
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    df = spark.range(0, 2500, numPartitions=4).select(
        F.col("id").cast("string").alias("item"), (F.col("id") % 7).alias("purchases"))
    write_partitions(df, lambda: RecordingClient(calls),
                     lambda c, rows: c.set_many([[r.item, r.purchases] for r in rows]),
                     chunk_rows=300)
    sent = []
    for name in os.listdir(calls):
        with open(os.path.join(calls, name)) as fh:
            sent += json.load(fh)
    assert sorted(k for k, _ in sent) == sorted(str(i) for i in range(2500))
    assert len(os.listdir(calls)) >= 4 * 3


def test_partition_overwrite_replaces_only_its_run(spark, scratch):
    out = os.path.join(scratch, "runs")
    a = spark.createDataFrame([(1, "r1"), (2, "r1")], "x long, run_id string")
    b = spark.createDataFrame([(3, "r2")], "x long, run_id string")
    overwrite_partitions(a, out, ["run_id"])
    overwrite_partitions(b, out, ["run_id"])
    overwrite_partitions(a.limit(1), out, ["run_id"])
    got = sorted((r.x, r.run_id) for r in spark.read.parquet(out).collect())
    assert got == [(1, "r1"), (3, "r2")]


def test_fail_fast_mode_raises_on_a_bad_line(spark):
    lines = spark.createDataFrame([(1, "1,2.0,3,z,4,n,z,p=1"), (2, "bad")], "line_no long, line string")
    parsed = parse_lines(lines)
    try:
        require_valid(parsed, ["line_no"])
    except ValueError as err:
        assert "field_count" in str(err)
    else:
        raise AssertionError("expected a ValueError")


def test_also_bought_for_chosen_items(spark):
    pairs = spark.createDataFrame([(1, 2, 9), (1, 3, 5), (2, 3, 4)],
                                  "product_a long, product_b long, support long")
    items = spark.createDataFrame([(3,)], "item long")
    got = [(r.product_id, r.rank, r.other) for r in also_bought(pairs, items=items).collect()]
    assert sorted(got) == [(3, 1, 1), (3, 2, 2)]


def test_kll_threshold_is_an_observed_value_near_the_rank(spark):
    df = spark.range(1, 5001).select(F.col("id").alias("n"))
    t = df.select(threshold("n", 0.75, method="kll")).first()[0]
    assert t == int(t) and abs(t - 3750) <= 0.03 * 5000


def test_retried_snapshot_batch_keeps_the_view(spark, scratch):
    from shelfwise.sinks.tables import VersionedTable

    rows = lambda n: spark.createDataFrame([(1, n), (n + 10, n)], "key long, value long")
    table = VersionedTable(os.path.join(scratch, "keyed"), rows(0).schema, ["key"], snapshot_every=2)
    for batch in (0, 1, 2, 2, 2, 3):
        table.write(rows(batch), batch)
    assert sorted((r.key, r.value) for r in table.current(spark).collect()) == [
        (1, 3), (10, 0), (11, 1), (12, 2), (13, 3)]


def test_replaced_partitions_may_end_up_empty(spark, scratch):
    from shelfwise.sinks.tables import replace_partitions

    path = os.path.join(scratch, "files")
    rows = spark.createDataFrame([(1, "a/x=1"), (2, "b"), (3, "c")], "n long, file string")
    replace_partitions(rows, path, "file", rows)
    replace_partitions(rows.where("n = 2"), path, "file", rows.where("n < 3"))
    assert sorted(r.n for r in spark.read.parquet(path).collect()) == [2, 3]


def test_table_without_rows_can_be_read(spark, scratch):
    from shelfwise.sinks.tables import replace_partitions

    rows = spark.createDataFrame([(1, "a/x=1")], "n long, file string")
    for name, values in (("named", rows), ("none", rows.limit(0))):
        path = os.path.join(scratch, name)
        replace_partitions(rows.limit(0), path, "file", values)
        assert spark.read.parquet(path).columns == ["n", "file"] and spark.read.parquet(path).count() == 0
        replace_partitions(rows, path, "file", rows)
        assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a/x=1")]


@pytest.mark.parametrize("snapshot_every", [None, 2])
def test_bucketed_store_opens_only_the_touched_buckets(spark, scratch, snapshot_every):
    from shelfwise.sinks.tables import VersionedTable

    rows = lambda *r: spark.createDataFrame(list(r), "key long, visit long, value string")
    table = VersionedTable(os.path.join(scratch, "keyed"), rows((1, 1, "")).schema, ["key"], bucket_by="visit",
                           buckets=16, snapshot_every=snapshot_every)
    table.write(rows(*[(i, i // 2, "old") for i in range(100)], (100, None, "old")), 0)
    table.write(rows((4, 2, "new"), (6, 3, "new")), 1)
    table.write(rows((4, 2, "newest")), 2)
    touched = rows((0, 2, ""), (0, None, ""), (0, 2, ""))
    found = table.current(spark, touched=touched)
    assert sorted((r.key, r.value) for r in found.collect()) == [(4, "newest"), (5, "old"), (100, "old")]
    assert table.current(spark).count() == 101
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket#" in plan
