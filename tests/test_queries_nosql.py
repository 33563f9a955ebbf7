"""Queries whose result SQL does not pin down, checked against exact or
brute-force versions on the sf0.01 tables."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal, InvalidOperation

import pytest

from shelfwise.plans import itemset_queries, popularity_queries, recommend_queries
from tests.sql_check import duck


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    return path, duck(path)


def _within_rank(values, t, target, slack):
    below = sum(1 for v in values if v < t)
    at_most = sum(1 for v in values if v <= t)
    return t in set(values) and below <= target + slack and at_most >= target - slack


def test_preview_is_a_part_of_the_popular_products(spark, folder):
    path, con = folder
    popular = {tuple(r) for r in con.sql(popularity_queries.POPULAR_PRODUCTS_SQL).fetchall()}
    shown = [tuple(r) for r in popularity_queries.result_preview(spark, path).collect()]
    assert len(shown) == min(10, len(popular)) == len(set(shown))
    assert set(shown) <= popular


def test_index_documents_hold_every_itemset_of_their_product(spark, folder):
    path, con = folder
    expected = {}
    for product, itemset, size, support in con.sql(itemset_queries.PRODUCT_ITEMSET_INDEX_SQL).fetchall():
        expected.setdefault(product, []).append((size, list(itemset), support))
    for entries in expected.values():
        entries.sort()
    docs = {r.product_id: json.loads(r.document)
            for r in recommend_queries.item_index_documents(spark, path).collect()}
    assert set(docs) == set(expected)
    for product, doc in docs.items():
        assert doc["id"] == product
        assert [(e["size"], e["itemset"], e["support"]) for e in doc["entries"]] == expected[product]
    job = {r.product_id: [(e.size, list(e.itemset), e.support) for e in r.entries]
           for r in recommend_queries.product_itemset_index_job(spark, path).collect()}
    assert job == expected


def _parse(text):
    """The attribute rule written out in plain Python."""
    body = text[:-1] if text.endswith(";") else text
    attrs = {}
    for piece in body.split(";"):
        if "=" not in piece:
            continue
        key, value = piece.split("=", 1)
        key = key.strip(" ").lower()
        if key:
            attrs[key] = value.strip(" ")
    return attrs


def _number(value, cast):
    try:
        return cast(value)
    except (TypeError, ValueError, InvalidOperation):
        return None


def test_first_pass_candidates_cover_every_frequent_itemset(spark, folder):
    path, con = folder
    frequent = {tuple(r[0]) for r in con.sql(itemset_queries.LEVELWISE_ITEMSETS_SQL.replace(
        "AND o.n < 3", "")).fetchall()}
    candidates = {tuple(r.itemset) for r in itemset_queries.merge_candidate_itemsets(spark, path).collect()}
    assert frequent <= candidates
    local = itemset_queries.son_local_candidates(spark, path).collect()
    assert {tuple(r.itemset) for r in local} == candidates
