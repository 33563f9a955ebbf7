"""Document operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfwise.llm import decontaminate, langid, pieces, pii, secret_scan, simhash
from shelfwise.llm.spans import running

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall((text or "").lower())


def prose(seed, n, size=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    passage = prose(2, 60)
    texts = [" ".join(base), " ".join(base), " ".join(near), None, "", " \n\t", "Two words", "é ß " * 40,
             " ".join(prose(3, 90) + passage + prose(4, 70)), " ".join(prose(5, 30) + passage + prose(6, 200)),
             "same line here\n" * 300, " ".join(prose(7, 9000)), "x" * 20000]
    rows = [(i, t, "en", "other") for i, t in enumerate(texts)] + [(6, "Two words", "en", "other")]
    return spark.createDataFrame(rows, "doc_id long, text string, print string, row string")


def as_pairs(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_simhash_groups_equal_brute_force(docs):
    def fingerprint(text):
        own = (text or "").lower().split()
        shingles = [" ".join(own[i:i + 3]) for i in range(len(own) - 2)] or ([" ".join(own)] if own else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in as_pairs(docs)}
    least = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    least[a] = min(least[a], least[b])
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{p:016x}", least[i]) for i, p in prints.items()}


def test_tiles_lose_no_near_pair():
    rng = np.random.default_rng(0)
    near = simhash._links(3)
    centre = rng.integers(0, 2 ** 63, 50, dtype=np.uint64)
    moved = centre ^ np.uint64(0b10010001)
    lists = lambda x: pa.array([x.view(np.int64).tolist()], pa.list_(pa.int64()))
    out = next(near([pa.RecordBatch.from_arrays([lists(centre), lists(moved)], ["a", "b"])]))
    assert out.num_rows == 50


def test_contamination_equals_brute_force(spark, docs):
    shared = as_pairs(docs)[8][1].split()
    items = [(1, " ".join(shared[100:130])), (2, "TWO, words"), (3, None), (4, "..."), (5, "unseen " * 20),
             (1, " ".join(shared[100:130])), (6, "same line here same line here same line here same line here x")]
    runs = {}
    for item, text in items:
        own = words(text)
        n = min(13, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            runs.setdefault(tuple(own[k:k + n]), set()).add(str(item))
    want = []
    for doc, text in as_pairs(docs):
        own, hit, found = words(text), set(), set()
        for n in {len(r) for r in runs}:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in runs:
                    hit.update(range(k, k + n))
                    found |= runs[tuple(own[k:k + n])]
        want.append((doc, len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, benchmark)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    clean = decontaminate.contamination(docs, benchmark.limit(0))
    assert clean.where("n_hit > 0 or contaminated").count() == 0


def test_benchmark_items_without_id_contaminate(spark):
    text = " ".join(prose(9, 40))
    docs = spark.createDataFrame([(1, text), (2, " ".join(prose(10, 40)))], "doc_id long, text string")
    items = spark.createDataFrame([(None, text), (None, None), (5, " ".join(text.split()[:20]))],
                                  "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"], r.contaminated) for r in decontaminate.contamination(docs, items).collect()}
    assert got == {1: (40, ["5"], True), 2: (0, [], False)}


def sharing(cases):
    """Documents that hold ``cases``, lists of words, amid words of their own."""
    return [(i, " ".join([*prose(f"before {i}", 30, 10 ** 6), *case, *prose(f"after {i}", 30, 10 ** 6)]))
            for i, case in enumerate(cases)]


def test_personal_data_equals_brute_force(spark):
    # Made-up addresses and numbers.
    texts = ["é a@b.co x c@d.e.f, a@b.c_d@e.f", None, "", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.0255",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (988) 555-2485. +++12 34 56 78 (", "9" * 40,
             "😀 +123456789 a@a.a@a.a.a", "x@" * 500, "mail me: a@b.co " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def luhn(digits):
        total = sum(int(c) for c in digits[-1::-2])
        return (total + sum(sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])) % 10 == 0

    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda f: True),
             "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda f: all(int(p) <= 255 for p in f.split("."))),
             "card": (r"[0-9](?:[ -]?[0-9])+", lambda f: 16 <= len(digits(f)) <= 19 and luhn(digits(f))),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda f: 8 <= len(digits(f)) <= 15)}
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in rules]
           for r in pii.personal_data(docs, keep=["doc_id"]).collect()}
    assert got == {i: [(k, m.start(), m.end()) for k, (p, ok) in rules.items()
                       for m in re.finditer(p, t or "") if ok(m[0])] for i, t in enumerate(texts)}
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked[1] is None and masked[2] == "" and masked[5] == "[PHONE]. ++[PHONE] ("


def test_running_totals(spark):
    rng = random.Random(5)
    lists = [[rng.randrange(100) for _ in range(n)] for n in (0, 1, 2, 3, 8, 9, 1000)]
    rows = spark.createDataFrame([(x,) for x in lists], "x array<int>").selectExpr(
        "x", f"{running('x', 'a + b')} as total", f"{running('x', 'greatest(a, b)')} as most").collect()
    for row in rows:
        assert row.total == list(itertools.accumulate(row.x)) and row.most == list(itertools.accumulate(row.x, max))


def test_long_texts_are_masked_everywhere(spark):
    # Made-up addresses; the text is many times longer than a block.
    text = " ".join(f"é😀 a{i}@x.org 12-{i}" for i in range(4000)) + " end"
    docs = spark.createDataFrame([(text, "kept")], "`a.text` string, spans string")
    (row,) = pii.mask(docs, "a.text").collect()
    assert row == (re.sub(r"a[0-9]+@x.org", "[EMAIL]", text), "kept")


def test_secrets_equal_brute_force(spark):
    # Made-up credentials.
    texts = [None, "", "Password: 'abcdefghijkl' token=short secret = abcdefghijklmnop", "é AKIA" + "Z9" * 9,
             "0123456789abcdef" * 40 + "G" + "a" * 15, "api_key=api-key=aaaaaaaaaaaa apikey:token=bbbbbbbbbbbb",
             "AKIAAKIA" + "A" * 14 + " AKIA" + "B" * 13, "token=" * 300 + "cccccccccccc"]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[3])], "doc_id long, text string")
    rules = {"assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
                        lambda m: len(m[1]) >= 12),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
             "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    for row in secret_scan.scan_all(docs, keep=["text"]).collect():
        wanted = [(m.start(), n, k, m.end()) for n, (k, (p, ok)) in enumerate(rules.items())
                  for m in re.finditer(p, row.text or "") if ok(m)]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in rules] == [
            (k, a, b) for a, _, k, b in sorted(wanted)]
    assert secret_scan.scan_all(docs.limit(0)).count() == pii.personal_data(docs.limit(0)).count() == 0


def test_estimates_trust_labelers_that_agree():
    votes = [(("card", 1, 1, None), 90), (("card", 0, 0, None), 40), (("card", 1, 0, 1), 5), (("card", 0, 1, 0), 5)]
    chance = pii.estimate(votes)
    assert chance["card", 1, 1, None] > 0.9 and chance["card", 0, 0, None] < 0.1


def test_ledger_scans_only_what_is_new(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    first = spark.createDataFrame([("a", f"x {key}"), ("b", f"x {key}"), ("c", None)], "path string, text string")
    later = first.union(spark.createDataFrame([("d", "token = 'abcdefghijklmnop'")], first.schema))
    ledger = secret_scan.scan(first)
    assert ledger.count() == 2
    more = secret_scan.scan(later, ledger)
    assert more.count() == 1
    found = {r.path: [(s.kind, s.start, s.end) for s in r.spans]
             for r in secret_scan.findings(later, ledger.union(more)).collect()}
    assert found == {"a": [("access", 2, 22)], "b": [("access", 2, 22)], "c": [], "d": [("assign", 0, 25)]}
    newer = (secret_scan.Rule("access", secret_scan.RULES[1].pattern, version=2),)
    assert secret_scan.scan(later, ledger.union(more), rules=newer).select("rules").distinct().count() == 1


def test_languages_are_told_apart(spark):
    # Made-up languages: each has letters of its own.
    rng = random.Random(0)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text(s), lang) for i in range(60) for lang, s in (("aa", "abcde"), ("bb", "cdefé"))]
    docs = spark.createDataFrame([(i, t, lang) for i, (_, t, lang) in enumerate(rows)],
                                 "doc_id long, text string, lang string")
    model = langid.train(docs.where("doc_id % 4 < 2"))
    got = langid.identify(docs, model).join(docs, "doc_id").where("lang = lang_pred").count()
    assert got == len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "zzz")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in langid.identify(odd, model).orderBy("doc_id").collect()] == [
        True, True, True, False]
    nothing = langid.train(docs.limit(0))
    assert langid.identify(odd, nothing).where("lang_pred != 'und'").count() == 0


def test_pieces_decode_to_the_text(spark, docs):
    vocabulary = pieces.load_vocabulary()
    texts = [r.text for r in docs.collect()] + ["  a  b ", "▁x ▁▁", "日本語" * 9, "a\n\n\tb\x00", "😀", " lead"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode(rows, vocabulary)
    back = {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()}
    assert back == dict(enumerate(texts))
