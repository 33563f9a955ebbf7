"""Ranked lexical search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shelfwise.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_force(docs, items, k):
    counts = [(i, terms(t)) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in sorted(set(items), key=str):
        scored = []
        for doc, own in counts:
            m = 50 + 50 * own.total() * n // max(1, total)
            scored.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m)) for t in terms(text) if own[t]),
                           doc is not None, doc))
        out += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(x for x in scored if x[0])[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(0)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 3000}"
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(900)]
    docs += [(i, docs[7][1]) for i in range(900, 1100)] + [(2000, None), (2001, ""), (2002, "..."), (None, docs[3][1])]
    docs += [(2003, text(20000)), (2004, "Ünï 日本 W1"), (5, docs[5][1]), (2005, "w1 " * 5000)]
    items = [(i, text(30)) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "?!"), (23, "ünï W1 w1"),
                                                  (24, "nowhere"), (0, "w2"), (25, text(9000)), (25, "w3"), (None, "w4")]
    return (docs, spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, terms string"),
            items, spark.createDataFrame(items + items[:2], "item_id long, text string"))


def test_search_equals_brute_force(tables):
    docs, rows, items, asked = tables
    index = lexical.build(rows.repartition(3))
    got = lexical.search(index, asked, 10).collect()
    # Items may share an id, so ranks are compared within each of their texts.
    assert sorted(((r.item_id, r.rank, r.doc_id, r.score) for r in got), key=str) == brute_force(docs, items, 10)


def test_no_documents_or_items(tables):
    _, rows, _, asked = tables
    assert lexical.search(lexical.build(rows.limit(0)), asked).count() == 0
    assert lexical.search(lexical.build(rows), asked.limit(0)).count() == 0


def test_bounds_exclude_documents_but_never_a_result(tables):
    """Upper bounds hold for every document, and are tight enough to be of use."""
    docs, rows, items, _ = tables
    import numpy as np

    own = np.unique(lexical.hash_words([items[0][1].encode()]).hashes)
    query = lexical._Query([own], own, np.full(len(own), 1000), 1000, 100000)
    close = total = 0
    for row in lexical.build(rows).collect():
        block = row.asDict()
        norm = 50 + np.frombuffer(block["lengths"], "<i8") // 2
        bound = query.bounds(block, norm)
        exact = query.scores(block, norm, np.ones(bound.shape, bool))
        assert (bound >= exact).all()
        close, total = close + (bound <= 1.5 * exact + 1).sum(), total + bound.size
    assert close > 0.8 * total
