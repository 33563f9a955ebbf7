"""Frequent itemset mining against a known answer and brute force."""

from __future__ import annotations

import tracemalloc
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators.baskets import basket_items, support_count
from shelfwise.operators import itemsets
from shelfwise.operators.itemsets import (
    count_support, frequent_itemsets, grow_candidates, levelwise, local_candidates,
    merge_candidates)
from shelfwise.plans.itemset_queries import frequent_itemsets_by_file
from shelfwise.session import checkpoint_root

# Six baskets whose frequent sets at three baskets are the eleven below.
FIXTURE_BASKETS = {0: [0, 1, 2, 3], 1: [0, 1, 2, 3], 2: [0, 1, 2, 3], 3: [1, 2, 3],
                   4: [0, 1, 2], 5: [0, 1]}
FIXTURE_ITEMSETS = {
    (0, 1): 5, (0, 2): 4, (0, 3): 3, (1, 2): 5, (1, 3): 4, (2, 3): 4,
    (0, 1, 2): 4, (0, 1, 3): 3, (0, 2, 3): 3, (1, 2, 3): 4, (0, 1, 2, 3): 3}


def _bi(spark, baskets, by=None):
    rows = []
    for b, items in baskets.items():
        for i in items:
            rows.append((by.get(b, "g") if by else "g", b, i))
    df = spark.createDataFrame(rows, "grp string, customer long, product long")
    return basket_items(df, "customer", "product", ["grp"] if by else ())


def _result(df, by=False):
    out = {}
    for r in df.collect():
        key = (r["grp"], tuple(r["itemset"])) if by else tuple(r["itemset"])
        assert r["size"] == len(r["itemset"])
        out[key] = r["support"]
    return out


def brute_force(baskets, min_count, min_size=1, max_size=None):
    sets = [frozenset(v) for v in baskets.values()]
    items = sorted(set().union(*sets)) if sets else []
    out = {}
    top = max_size or len(items)
    for k in range(min_size, top + 1):
        for combo in combinations(items, k):
            s = sum(1 for b in sets if set(combo) <= b)
            if s >= min_count:
                out[combo] = s
    return out


@pytest.mark.parametrize("method", ["levelwise", "depthfirst", "fpgrowth", "son"])
def test_fixture_itemsets_every_method(spark, method):
    got = _result(frequent_itemsets(_bi(spark, FIXTURE_BASKETS), min_count=3, method=method))
    assert got == FIXTURE_ITEMSETS


def test_fixture_parameters(spark):
    bi = _bi(spark, FIXTURE_BASKETS)
    assert len(_result(frequent_itemsets(bi, min_count=3, max_size=2))) == 6
    assert len(_result(frequent_itemsets(bi, min_count=4))) == 7
    assert _result(frequent_itemsets(bi, min_count=7)) == {}
    singles = {k: v for k, v in _result(levelwise(bi, min_count=3, min_size=1)).items() if len(k) == 1}
    assert singles == {(0,): 5, (1,): 6, (2,): 5, (3,): 4}


def test_support_fraction_is_exact():
    assert support_count(200, 0.05) == 10
    assert support_count(201, 0.05) == 11
    assert support_count(10, 0.3) == 3
    assert support_count(0, 0.05) == 0


def test_repeats_and_order_do_not_change_itemsets(spark):
    rows = [(b, i) for b, items in FIXTURE_BASKETS.items() for i in items]
    rows = rows + rows[::-1] + rows[:5]
    df = spark.createDataFrame(rows, "customer long, product long").repartition(5)
    got = _result(frequent_itemsets(basket_items(df, "customer", "product"), min_count=3))
    assert got == FIXTURE_ITEMSETS


basket_strategy = st.dictionaries(
    st.integers(0, 40), st.lists(st.integers(0, 7), min_size=0, max_size=6), min_size=0, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=basket_strategy, min_count=st.integers(1, 4))
def test_levelwise_equals_brute_force(spark, baskets, min_count):
    baskets = {b: v for b, v in baskets.items() if v}
    if not baskets:
        return
    expected = brute_force(baskets, min_count, min_size=2)
    got = _result(frequent_itemsets(_bi(spark, baskets), min_count=min_count))
    assert got == expected
    for itemset, support in got.items():
        for sub in combinations(itemset, len(itemset) - 1):
            if len(sub) >= 2:
                assert got[sub] >= support


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=basket_strategy, min_count=st.integers(2, 4))
def test_son_and_fpgrowth_equal_brute_force(spark, baskets, min_count):
    baskets = {b: v for b, v in baskets.items() if v}
    if not baskets:
        return
    expected = brute_force(baskets, min_count, min_size=2)
    bi = _bi(spark, baskets)
    assert _result(frequent_itemsets(bi, min_count=min_count, method="son")) == expected
    assert _result(frequent_itemsets(bi, min_count=min_count, method="fpgrowth")) == expected


def test_grouped_mining_keeps_groups_apart(spark):
    baskets = {1: [1, 2], 2: [1, 2], 3: [1, 2, 3], 4: [2, 3], 5: [2, 3], 6: [1, 2]}
    groups = {1: "a", 2: "a", 3: "a", 4: "b", 5: "b", 6: "b"}
    got = _result(levelwise(_bi(spark, baskets, groups), by=["grp"], min_count=2, min_size=2), by=True)
    assert got == {("a", (1, 2)): 3, ("b", (2, 3)): 2}
    # A per-group fraction: 50% of each group's baskets.
    got = _result(levelwise(_bi(spark, baskets, groups), by=["grp"], min_support=0.5, min_size=2), by=True)
    assert got == {("a", (1, 2)): 3, ("b", (2, 3)): 2}


@pytest.mark.parametrize("limits", [{}, {"min_size": 1, "max_size": 3}, {"max_size": 1, "min_size": 1}])
def test_depth_first_finds_the_sets_of_every_level(spark, monkeypatch, limits):
    # Blocks of a few items each, so that every pair is grown in many steps.
    grow = itemsets._grow
    monkeypatch.setattr(itemsets, "GROWN_TOGETHER", 7)
    rng = np.random.default_rng(5)
    baskets = {b: rng.choice(9, rng.integers(1, 9), replace=False).tolist() for b in range(60)}
    groups = {b: "ab"[b % 2] for b in baskets}
    bi = _bi(spark, baskets, groups)
    for bar in ({"min_count": 3}, {"min_support": 0.2}):
        got = _result(itemsets.depthfirst(bi, by=["grp"], **bar, **limits), by=True)
        assert got == _result(levelwise(bi, by=["grp"], **bar, **limits), by=True)
    # Three equal baskets of five items, from one head of two.
    found = list(grow(np.array([[0, 1]]), np.array([3]), np.zeros(3, int), np.tile([2, 3, 4], 3),
                      np.array([0, 3, 6]), np.array([3, 6, 9]), None))
    assert sorted(tuple(s) for sets, _, _ in found for s in sets) == [
        (0, 1, 2), (0, 1, 2, 3), (0, 1, 2, 3, 4), (0, 1, 2, 4), (0, 1, 3), (0, 1, 3, 4), (0, 1, 4)]


def test_mining_a_file_stores_its_baskets_and_not_its_sets(spark, scratch):
    pd.DataFrame([("drop.csv", c, p) for c in range(3) for p in range(16)],
                 columns=["source_file", "customer_id", "product_id"]).to_parquet(f"{scratch}/purchases.parquet")
    work = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(work.rglob("part-*"))
    assert frequent_itemsets_by_file(spark, scratch).count() == 2 ** 16 - 17
    assert sum(f.stat().st_size for f in set(work.rglob("part-*")) - before) < 100_000


def test_count_support_matches_containment(spark):
    bi = _bi(spark, FIXTURE_BASKETS)
    cands = spark.createDataFrame([([0, 3],), ([3, 1, 2],), ([0, 9],), ([2],)], "itemset array<long>")
    got = {tuple(r.itemset): r.support for r in count_support(bi, cands).collect()}
    assert got == {(0, 3): 3, (1, 2, 3): 4, (2,): 5}


def test_grow_candidates_unites_any_two_sets(spark):
    pairs = spark.createDataFrame([([1, 3],), ([2, 3],), ([4, 5],), ([1, 2],)], "itemset array<long>")
    got = sorted(tuple(r.itemset) for r in grow_candidates(pairs).collect())
    assert got == [(1, 2, 3)]
    pairs = spark.createDataFrame([([1, 3],), ([2, 3],)], "itemset array<long>")
    assert [tuple(r.itemset) for r in grow_candidates(pairs).collect()] == [(1, 2, 3)]


def test_local_candidates_cover_the_answer(spark):
    bi = _bi(spark, FIXTURE_BASKETS)
    cands = {tuple(r.itemset) for r in merge_candidates(local_candidates(bi, 3, chunks=2)).collect()}
    assert set(FIXTURE_ITEMSETS) <= cands


def test_frequent_itemsets_by_group_front_door(spark):
    from shelfwise.operators.itemsets import frequent_itemsets_by

    rows = [("a", 1, 1), ("a", 1, 2), ("a", 2, 1), ("a", 2, 2), ("b", 3, 1), ("b", 3, 2)]
    df = spark.createDataFrame(rows, "store string, customer long, product long")
    got = {(r.store, tuple(r.itemset)): r.support
           for r in frequent_itemsets_by(df, ["store"], "customer", "product", min_count=2).collect()}
    assert got == {("a", (1, 2)): 2}


@pytest.mark.parametrize("method", ["levelwise", "depthfirst", "fpgrowth", "son"])
def test_hot_shopper_and_hot_product(spark, method):
    # One shopper buys every product many times over (a third of all lines),
    # and product 1 is on most lines: results equal brute force.
    rows = [(0, p) for p in range(12) for _ in range(60)]
    baskets = {0: list(range(12))}
    for b in range(1, 61):
        items = [1, b % 12, (b * 5) % 12, (b * 7) % 12]
        baskets[b] = items
        rows += [(b, i) for i in items for _ in range(3)]
    df = spark.createDataFrame(rows, "customer long, product long").repartition(6)
    bi = basket_items(df, "customer", "product")
    got = _result(frequent_itemsets(bi, min_count=6, method=method))
    assert got == brute_force(baskets, 6, min_size=2)


def test_support_over_many_chunks_equals_brute_force(spark):
    """More baskets than a bitmap holds, in groups whose baskets share numbers."""
    n = 70_000
    bi = spark.range(n, numPartitions=3).selectExpr(
        "cast(id % 2 as string) grp", "id div 2 basket_id", "explode(array_distinct(array(id % 3, id % 5, id % 7 + 10))) item")
    candidates = spark.createDataFrame([("0", [1, 2]), ("0", [12, 1, 1]), ("1", [0, 4, 16]), ("1", [99, 1]), ("1", [3])],
                                       "grp string, itemset array<long>")
    baskets = [(str(i % 2), {i % 3, i % 5, i % 7 + 10}) for i in range(n)]
    want = {(g, tuple(sorted(set(c)))): sum(g == h and set(c) <= b for h, b in baskets)
            for g, c in candidates.collect()}
    assert _result(count_support(bi, candidates, ["grp"]), by=True) == {k: v for k, v in want.items() if v}


def test_a_chunk_is_mined_in_little_memory():
    """1,000 equal baskets of 12 items: 4,095 sets, each held by every basket."""
    tracemalloc.start()
    try:
        found = set(itemsets._local_itemsets([list(range(12))] * 1000, 1000, None))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == {s for k in range(1, 13) for s in combinations(range(12), k)}
    assert peak < 5_000_000


def test_candidates_are_counted_together():
    """Bitmaps of 128 baskets, three items and sets of one to three of them."""
    held = np.random.default_rng(1).random((3, 128)) < 0.7
    bitmaps = np.vstack([np.packbits(held, axis=1).view(np.uint64), np.zeros((1, 2), np.uint64)])
    sets = [[7], [5, 7], [5, 6], [5, 6, 7], [5, 9]]
    got = itemsets._held_by(sets, pd.Index([5, 6, 7]), bitmaps)
    assert got.tolist() == [held[2].sum(), (held[0] & held[2]).sum(), (held[0] & held[1]).sum(),
                            held.all(axis=0).sum(), 0]


def test_sets_of_the_same_baskets_share_a_row(spark):
    # Three baskets with 18 items in common and a fourth with some of them: 262,125 sets.
    shared = list(range(18))
    bi = _bi(spark, {0: shared, 1: shared + [20], 2: shared + [21], 3: [2, 5, 7, 20]})
    rows = itemsets.depthfirst(bi, min_count=3, min_size=2, listed=False)
    assert rows.count() < 200
    listed = itemsets.list_itemsets(rows)
    assert listed.distinct().count() == listed.count() == 2 ** 18 - 19
    assert {(r.itemset == sorted(set(r.itemset)), r.size == len(r.itemset), r.support == 3 + ({2, 5, 7} >= set(r.itemset)))
            for r in listed.sample(0.05, 1).union(listed.where("support = 4")).collect()} == {(True, True, True)}
