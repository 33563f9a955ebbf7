"""Percentile thresholds, popular items and ordered helpers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shelfwise.operators.popularity import count_threshold, popular_after_previous, popular_items
from shelfwise.operators.sequence import carry_previous, dense_positions


def nearest_rank(values, p):
    s = sorted(values)
    return float(s[math.ceil(p * len(s)) - 1])


def test_nearest_rank_matches_definition(spark):
    rng = random.Random(7)
    rows = []
    expected = {}
    for g in range(30):
        vals = [rng.randint(1, 50) for _ in range(rng.randint(1, 40))]
        rows += [(g, v) for v in vals]
        expected[g] = (nearest_rank(vals, 0.75), nearest_rank(vals, 0.9), len(vals))
    df = spark.createDataFrame(rows, "g long, n long")
    got75 = {r.g: (r.threshold, r.items) for r in count_threshold(df, "n", ["g"], 0.75).collect()}
    got90 = {r.g: r.threshold for r in count_threshold(df, "n", ["g"], 0.9).collect()}
    for g, (t75, t90, n) in expected.items():
        assert got75[g] == (t75, n)
        assert got90[g] == t90


def test_six_counts_threshold_is_nearest_rank(spark):
    # Counts 3, 9, 15, 24, 30, 42 give 30 (interpolation would give 28.5).
    df = spark.createDataFrame([(i, c) for i, c in enumerate([42, 30, 15, 24, 9, 3])], "item long, n long")
    assert count_threshold(df, "n").collect()[0]["threshold"] == 30.0
    popular = popular_items(df, "n").collect()
    assert [(r.item, r.n, r.threshold) for r in popular] == [(0, 42, 30.0)]


def test_ties_and_single_items_give_nothing(spark):
    equal = spark.createDataFrame([(i, 5) for i in range(8)], "item long, n long")
    assert popular_items(equal, "n").count() == 0
    single = spark.createDataFrame([(1, 9)], "item long, n long")
    assert popular_items(single, "n").count() == 0
    empty = spark.createDataFrame([], "item long, n long")
    assert count_threshold(empty, "n").count() == 0


def test_approx_threshold_within_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.randint(1, 10000) for _ in range(20000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "item long, n long")
    t = count_threshold(df, "n", method="approx").collect()[0]["threshold"]
    n = len(vals)
    below = sum(1 for v in vals if v < t)
    at_most = sum(1 for v in vals if v <= t)
    assert t in set(vals)
    assert below <= 0.75 * n + 0.01 * n and at_most >= 0.75 * n - 0.01 * n


def test_lagged_popularity_over_six_intervals(spark):
    # Six intervals of counts of items 0..5; interval 4 is smaller.
    full = [42, 30, 15, 24, 9, 3]
    small = [28, 20, 10, 16, 6, 2]
    rows = []
    for b in range(6):
        counts = small if b == 4 else full
        rows += [(b, item, c) for item, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "batch long, item long, n long")
    got = {}
    for r in popular_after_previous(df, "n", "batch").collect():
        got.setdefault(r.batch, []).append(r.item)
    assert {b: sorted(v) for b, v in got.items()} == {1: [0], 2: [0], 3: [0], 5: [0, 1, 3]}
    same = {}
    for r in popular_items(df, "n", by=["batch"]).collect():
        same.setdefault(r.batch, []).append(r.item)
    assert {b: sorted(v) for b, v in same.items()} == {b: [0] for b in range(6)}


def test_carry_previous_skips_empty_rows_and_buckets(spark):
    rows = [(0, 1.0), (1, None), (2, 3.0), (5, None), (9, 4.0), (10, None)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.prev for r in carry_previous(df, "k", "v", "prev", bucket_width=4).collect()}
    assert got == {0: None, 1: 1.0, 2: 1.0, 5: 3.0, 9: 3.0, 10: 4.0}


def test_dense_positions_are_exact(spark):
    ids = random.Random(1).sample(range(1, 10**9), 500)
    df = spark.createDataFrame([(i,) for i in ids], "message_id long")
    got = {r.message_id: r.position for r in dense_positions(df, "message_id", partitions=7).collect()}
    assert got == {m: p for p, m in enumerate(sorted(ids))}


def test_dense_positions_with_several_sort_keys(spark):
    rows = [(1, 5), (2, 9), (3, 5), (4, 1), (5, 9)]
    df = spark.createDataFrame(rows, "id long, n long")
    got = {r.id: r.position for r in dense_positions(df, [F.desc("n"), F.asc("id")], partitions=3).collect()}
    assert got == {2: 0, 5: 1, 1: 2, 3: 3, 4: 4}
