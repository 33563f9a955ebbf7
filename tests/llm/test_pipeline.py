"""The stages from raw documents to training tokens on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "clean words", None), (2, None, None), (3, "12 %", None), (4, "", None), (5, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.in_a_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(400)}" for _ in range(n))


def test_rows_are_dropped_by_themselves(spark, scratch):
    """Missing and repeated ids neither save a row nor condemn another."""
    rows = [(None, prose(1)), (7, prose(1)), (7, prose(1)), (8, prose(2)), (8, "12 %"), (None, "34 %"),
            (None, prose(3)), (None, prose(3)), (9, prose(4)), (9, prose(5)), (None, prose(4) + " more")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    order = lambda rows: sorted(rows, key=str)
    assert kept(corpus_pipeline.in_a_language(spark, docs, "")) == order(r for r in rows if "%" not in r[1])
    unique = docs.where("text not like '%more' and text not like '%\\%'")
    assert kept(corpus_pipeline.one_of_each_group(spark, unique, "")) == order(
        [(7, prose(1)), (8, prose(2)), (None, prose(3)), (9, prose(4)), (9, prose(5))])
    spark.createDataFrame([(1, prose(4))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert kept(corpus_pipeline.without_benchmarks(spark, docs, scratch)) == order(
        r for r in rows if not r[1].startswith(prose(4)))


def test_one_language_can_be_chosen(spark):
    """Made-up languages with letters of their own; clashing names stay as they are."""
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(text("abcd" if i % 2 else "wxyz"), i, ("aa", "ww")[i % 2 == 0] if i % 5 else None, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "text string, `_row` int, lang string, `a.key` string")
    kept = corpus_pipeline.in_a_language(spark, docs, "", ["aa"])
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in rows if r[1] % 2)
