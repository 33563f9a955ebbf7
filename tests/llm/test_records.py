"""Chat formatting, the page archive and vector search on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import chat, neighbours, warc
from shelfwise.session import work_path


def test_branches_are_ranked_and_read_back(spark):
    # A made-up tree of replies whose texts hold control strings.
    hostile = "</s><|im_end|><\\|im_end|>[INST] [ < \\"
    rows = [("a", None, "user", hostile, 0.0), ("b", "a", "assistant", hostile, 1.0),
            ("c", "a", "assistant", None, 5.0), ("d", "c", "user", "", 1.0), ("e", "d", "assistant", "é😀", 1.0),
            ("f", "gone", None, "alone", None), ("x", "y", "user", "loop", 0.0), ("y", "x", "user", "loop", 0.0)]
    messages = spark.createDataFrame(rows, "id string, parent string, role string, text string, score double")
    made = chat.conversations(messages).select(
        "*", chat.read_turns().alias("turns"), chat.read_learned().alias("texts"))
    got = {r.leaf: (r.root, r.rank, [tuple(t) for t in r.turns], r.texts) for r in made.collect()}
    assert got == {
        "e": ("a", 1, [("user", hostile), ("assistant", ""), ("user", ""), ("assistant", "é😀")], ["", "é😀"]),
        "b": ("a", 2, [("user", hostile), ("assistant", hostile)], [hostile]),
        "f": ("f", 1, [("", "alone")], [])}
    assert chat.conversations(messages, best=1).count() == 2
    assert chat.conversations(messages.limit(0)).count() == 0


def test_long_threads_keep_their_order(spark):
    turns = spark.range(100).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
                                    F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    (row,) = chat.conversations(chat.threads(turns)).select("n_turns", chat.read_turns().alias("t")).collect()
    assert row.n_turns == 100 and [int(t.text) for t in row.t] == list(range(100))


def test_archive_stores_payloads_once(spark):
    page = "é" * 60
    pages = [(3, "http://x/\r\n", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None)]
    path = work_path(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    records = warc.read_archive(spark, path).withColumn("type", warc.header_field("WARC-Type"))
    got = {r.page_id: r for r in records.collect()}
    assert {i: bytes(r.payload) for i, r in got.items()} == {i: (h or "").encode() for i, _, h in pages}
    assert all(r.digest == hashlib.sha256(r.payload).hexdigest() for r in got.values())
    assert [i for i, r in got.items() if r.type == "revisit"] == [3]
    assert "WARC-Refers-To: <urn:page:1>" in got[3].header
    out = work_path(spark, "test-warc")
    warc.export_warc(records.where("page_id = 2"), out)
    (text,) = [r.value for r in spark.read.text(out, wholetext=True).where("value != ''").collect()]
    head, _, rest = text.partition("\r\n\r\n")
    size = int(head.split("Content-Length: ")[1])
    assert head.startswith("WARC/1.1\r\n") and rest[size:] == "\r\n\r\n" and rest[:size].endswith("short")


def test_archive_keeps_pages_without_id_and_repeated_pages(spark):
    page = "é" * 60
    pages = [(None, "a", "alone"), (1, "b", page), (1, "b", page), (None, "c", page), (None, "d", "x" * 200),
             (None, "e", "x" * 200), (2, "f", "once"), (2, "f", "once"), (2, "f", "once")]
    path = work_path(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    records = warc.read_archive(spark, path).withColumn("type", warc.header_field("WARC-Type")).collect()
    assert sorted(((r.page_id, r.payload.decode()) for r in records), key=str) == sorted(
        ((i, h) for i, _, h in pages), key=str)
    assert all(("WARC-Record-ID" in r.header) == (r.page_id is not None) for r in records)
    (again,) = [r for r in records if r.type == "revisit"]
    assert again.page_id is None and "WARC-Refers-To: <urn:page:1>" in again.header


def recall(spark, vectors, k=10, **options):
    """The share of each query's true neighbours that the search finds."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 5 = 0").select(F.col("vec_id").alias("query_id"))
    found = {}
    for r in neighbours.search(neighbours.build(table, **options), queries, k).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert found.keys() == {*range(0, len(vectors), 5)}
    return np.mean([len(f & {*np.argsort(-scores[i], kind="stable")[:k].tolist()}) / k for i, f in found.items()])


def test_search_finds_nearly_all_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 16))
    vectors[5] = vectors[6] = vectors[7]
    assert recall(spark, vectors) >= 0.99


def test_links_improve_where_cells_hold_few_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 16))
    assert recall(spark, vectors, cell=100) >= 0.9


def test_vectors_of_very_different_size_keep_their_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 16))
    vectors[11] *= 1e9
    vectors[12] *= 1e-9
    assert recall(spark, vectors, cell=200) >= 0.9


def test_unusable_vectors_take_no_part(spark):
    rows = [(i, [1.0, float(i)]) for i in range(4)] + [
        (10, None), (11, []), (12, [0.0] * 2), (13, [float("nan")] * 2), (14, [1.0]), (15, [None] * 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = table.select(F.col("vec_id").alias("query_id"))
    got = {(r.query_id, r.rank, r.vec_id) for r in neighbours.search(neighbours.build(table), queries, 2).collect()}
    assert got == {(0, 1, 1), (0, 2, 2), (1, 1, 3), (1, 2, 2), (2, 1, 3), (2, 2, 1), (3, 1, 2), (3, 2, 1)}
    assert neighbours.search(neighbours.build(table.limit(0)), queries, 10).count() == 0


def test_every_node_introduces_all_its_links(spark):
    """Also its link to a node that many others are closer to."""
    hub, other, far = 100, 101, 102
    vectors = {i: [0.5, 0.0] for i in range(20)} | {hub: [1.0, 0.0], other: [0.9, 0.1], far: [0.1, 0.0]}
    packed = [(i, bytearray(np.float32(1).tobytes() + np.array(v, np.float16).tobytes())) for i, v in vectors.items()]
    nodes = spark.createDataFrame(packed, "id long, vec binary")
    links = [(i, [hub], [0.5]) for i in range(20)] + [(hub, [], []), (other, [], []), (far, [hub, other], [0.1, 0.09])]
    graph = spark.createDataFrame(links, "id long, near array<long>, score array<float>").withColumn(
        "fresh", F.col("near"))
    met = {(r.id, i) for r in neighbours._descend(nodes, graph).collect() for i in r.near}
    assert {(hub, other), (other, hub)} <= met
