"""Phrase mining against counting everything."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shelfwise.llm import phrases


def brute_force(docs, top, least):
    count = {}
    for text, lang in docs:
        own = count.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in count.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        frequent = {p: c for p, c in own.items() if len(p) > 1 and c >= least}
        absorbed = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * c >= 80 * own[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    """Made-up texts in which some phrases are set, some common and some nested."""
    rng = random.Random(0)
    fixed = ["new york", "as well as", "once upon a time", "é ß", "upon a time", "x\0y z"]
    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.2 else f"W{int(rng.paretovariate(0.8)) % 200}" for _ in range(60)]
        return "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " "]) for p in parts)
    rows = [(text(), rng.choice(["en", "en", "de", None])) for _ in range(300)]
    return rows + [rows[0]] * 40 + [(None, "en"), ("", "fr"), ("?!", None), ("one " * 5000, "de"), ("a" * 9000, None)]


def test_long_texts_are_cut_at_breaks(monkeypatch):
    monkeypatch.setattr(phrases, "GROUP", 10)
    text = b"one two three, four\nfive six seven eight nine ten. x" * 3
    parts = list(phrases._cut(text))
    assert b"".join(parts) == text and len(parts) > 5
    assert all(p[-1:] in b",.\n" for p in parts[:-1])


@pytest.mark.parametrize("sample", [0.25, 0.01, 1.0])
def test_phrases_equal_brute_force(spark, docs, sample):
    """Whatever the sample proposes or misses, the counts are complete."""
    table = spark.createDataFrame([(t, x, "x", 1) for t, x in docs], "text string, lang string, phrase string, n int")
    got = phrases.collocations(table, top=150, least=10, sample=sample)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, 150, 10)


def test_no_texts_no_phrases(spark, docs):
    table = spark.createDataFrame(docs[:1], "text string, lang string")
    assert phrases.collocations(table.limit(0)).count() == 0
    assert phrases.collocations(table).count() == 0
