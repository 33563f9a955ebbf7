"""Item index, also-bought lists and cart suggestions on the six-basket fixture."""

from __future__ import annotations

import json

from shelfwise.operators.baskets import basket_items
from shelfwise.operators.itemsets import frequent_itemsets
from shelfwise.operators.recommend import also_bought, cart_holdings, pairs_from_itemsets, recommend
from tests.test_itemsets import FIXTURE_BASKETS


def _itemsets(spark):
    rows = [(b, i) for b, items in FIXTURE_BASKETS.items() for i in items]
    bi = basket_items(spark.createDataFrame(rows, "customer long, product long"),
                      "customer", "product")
    return frequent_itemsets(bi, min_count=3)


def test_also_bought_ranks_by_support_then_partner(spark):
    ranked = also_bought(pairs_from_itemsets(_itemsets(spark)), "item").collect()
    lists = {}
    for r in sorted(ranked, key=lambda r: (r.item, r.rank)):
        lists.setdefault(r.item, []).append((r.other, r.support))
    assert lists[0] == [(1, 5), (2, 4), (3, 3)]
    assert lists[3] == [(1, 4), (2, 4), (0, 3)]
    top1 = also_bought(pairs_from_itemsets(_itemsets(spark)), "item", k=1).collect()
    assert len(top1) == 4


def test_cart_suggestions(spark):
    carts = spark.createDataFrame(
        [(1, [0]), (2, [2, 3, 3]), (3, [0, 1, 2, 3]), (4, [9]), (5, None), (6, [])],
        "cart_id long, items array<long>")
    recs = recommend(cart_holdings(carts), "cart_id", pairs_from_itemsets(_itemsets(spark)), 5)
    got = {}
    for r in sorted(recs.collect(), key=lambda r: (r.cart_id, r.rank)):
        got.setdefault(r.cart_id, []).append((r.product_id, r.score))
    assert got == {1: [(1, 5), (2, 4), (3, 3)], 2: [(1, 5), (0, 4)]}


def test_suggestions_are_limited_before_holders_are_sorted(spark):
    """Held items lead the partner lists, and no candidates are sorted for a join."""
    pairs = [(0, other, 100 - other) for other in range(1, 20)] + [(1, 2, 5), (1, 30, 91)]
    pairs = spark.createDataFrame(pairs, "product_a long, product_b long, support long")
    carts = spark.createDataFrame([(1, [0, 1, 2, 3]), (2, [1])], "cart_id long, items array<long>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recs = recommend(cart_holdings(carts), "cart_id", pairs, 3)
        assert "SortMergeJoin" not in recs._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.cart_id, r.rank, r.product_id, r.score) for r in recs.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == [(1, 1, 4, 96), (1, 2, 5, 95), (1, 3, 6, 94), (2, 1, 0, 99), (2, 2, 30, 91), (2, 3, 2, 5)]
