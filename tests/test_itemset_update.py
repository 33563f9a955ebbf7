"""Keeping itemset supports up to date, against mining anew."""

from __future__ import annotations

import random

import pytest

from shelfwise.jobs import itemset_update
from shelfwise.jobs.itemset_update import ItemsetResults, refresh
from shelfwise.operators import itemset_update as updates
from shelfwise.operators.baskets import basket_items
from shelfwise.operators.itemsets import levelwise
from shelfwise.sinks.history import FILES, PURCHASES, QUARANTINE, PurchaseHistory


def _load(spark, history, files):
    """Made-up purchases, ``{file: {customer: products}}``, as one load."""
    rows = [(1, 0.5, 2, "z", c, None, None, "p", i, f) for f, sold in files.items() for c, items in sold.items()
            for i in items]
    history.add(spark.createDataFrame(rows, PURCHASES), spark.createDataFrame([], QUARANTINE),
                spark.createDataFrame([(f,) for f in files], FILES))


def _sets(rows):
    return {tuple(r.itemset): r.support for r in rows.collect()}


def _anew(spark, history, fraction):
    return _sets(levelwise(basket_items(history.purchases(spark), "customer_id", "product_id"),
                           min_support=fraction, min_size=2))


def test_updates_equal_mining_anew(spark, scratch, monkeypatch):
    rng = random.Random(4)
    some = lambda n: {rng.randrange(9) for _ in range(n)}
    history, results = PurchaseHistory(f"{scratch}/history"), ItemsetResults(f"{scratch}/sets")
    _load(spark, history, {"old": {c: some(4) for c in range(150)}, "reloaded": {c: some(3) for c in range(6)}})
    refresh(spark, history, results, 0.2)
    first = _sets(results.frequent(spark))
    assert first == _anew(spark, history, 0.2) and first
    assert {r.change for r in results.changes(spark).collect()} == {"new"}

    # Few baskets change: some grow, some are new, and some lose what a file held before.
    _load(spark, history, {"reloaded": {c: some(2) for c in range(3)}, "new": {c: {20, 21} for c in range(140, 153)}})
    mined = []
    monkeypatch.setattr(updates, "mined_supports", lambda *a: mined.append(a))
    refresh(spark, history, results, 0.2)
    second = _sets(results.frequent(spark))
    assert not mined and second == _anew(spark, history, 0.2)
    rows = {tuple(r.itemset): r for r in results.changes(spark).collect()}
    assert rows.keys() == first.keys() | second.keys()
    for s, r in rows.items():
        assert r.change == ("kept" if s in first and s in second else "new" if s in second else "gone")
        assert r.support_before == first.get(s, r.support_before) and r.support_after == second.get(s, r.support_after)


def test_many_changes_and_repeats(spark, scratch, monkeypatch):
    history, results = PurchaseHistory(f"{scratch}/history"), ItemsetResults(f"{scratch}/sets")
    _load(spark, history, {"a": {c: {1, 2} for c in range(10)}})
    refresh(spark, history, results, 0.5)
    new = {"b": {c: {3, 4} for c in range(5, 30)}}
    _load(spark, history, new)

    def stop(*_):
        raise RuntimeError("stopped before the result was published")

    with monkeypatch.context() as patched:
        patched.setattr(itemset_update.Manifest, "publish", stop)
        with pytest.raises(RuntimeError):
            refresh(spark, history, results, 0.5)
    assert _sets(results.frequent(spark)) == {(1, 2): 10}
    refresh(spark, history, results, 0.5)
    changes = {(tuple(r.itemset), r.support_before, r.support_after, r.change) for r in results.changes(spark).collect()}
    assert changes == {((1, 2), 10, 10, "gone"), ((3, 4), 0, 25, "new")}
    _load(spark, history, new)
    for _ in range(2):
        refresh(spark, history, results, 0.5)
        again = [(tuple(r.itemset), r.support_before, r.support_after, r.change) for r in results.changes(spark).collect()]
        assert again == [((3, 4), 25, 25, "kept")]


def test_an_empty_history_has_no_sets(spark, scratch):
    history, results = PurchaseHistory(f"{scratch}/history"), ItemsetResults(f"{scratch}/sets")
    refresh(spark, history, results)
    assert results.frequent(spark).count() == results.changes(spark).count() == 0
    _load(spark, history, {"a": {1: {5, 6}}})
    refresh(spark, history, results)
    assert _sets(results.frequent(spark)) == {(5, 6): 1}
