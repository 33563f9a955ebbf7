"""Approximate nearest neighbours on a graph built by NN-descent.

A node of the graph is a distinct vector and links to the nodes with the
largest inner products found so far.  The first links come from comparing
vectors within random cells; then every node introduces its neighbours to each
other when one of them is new to it, so links improve through neighbours of
neighbours, until hardly any link changes.  A query walks the graph greedily: the best nodes met so far show
their neighbours, and the best of all are kept, until all of these have been
asked.  For the graph, vectors are packed as their direction in half precision
and their size beside it, so very large and very small ones keep their digits;
results are scored on the originals in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

LINKS = 32       # links of a node
REVERSE = 16     # nodes linking to it that a node introduces besides its own links
CELLS = 10       # ways of dividing the vectors into cells
CELL = 4096      # vectors compared with each other in one cell
ANCHORS = 4096   # vectors that cells form around, at most
SETTLED = 0.001  # share of links that still change when introductions end
BEAM = 64        # nodes a query keeps

_LISTS = "id bigint, near array<bigint>, score array<float>"


@dataclass
class Index:
    """``nodes``: id, vec, original; ``graph``: id, near, score; ``copies``:
    id, vec_id of every indexed vector."""

    nodes: DataFrame
    graph: DataFrame
    copies: DataFrame


def _unpacked(packed) -> tuple[np.ndarray, np.ndarray]:
    """Directions of packed vectors as the rows of a matrix, and their sizes.

    What ``a`` gains from ``b`` is their product over the size of ``a``, which
    orders the neighbours of ``a`` as the product does.
    """
    values = packed.to_pylist() if hasattr(packed, "to_pylist") else packed
    raw = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), -1)
    return (np.ascontiguousarray(raw[:, 4:]).view(np.float16).astype(np.float32),
            np.ascontiguousarray(raw[:, :4]).view(np.float32)[:, 0])


def _lists(ids, near, score) -> pa.RecordBatch:
    bounds = pa.array(np.cumsum([0] + [len(n) for n in near]), pa.int32())
    flat = lambda x, kind: np.concatenate(x).astype(kind) if len(x) else np.zeros(0, kind)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(flat(near, np.int64))),
        pa.ListArray.from_arrays(bounds, pa.array(flat(score, np.float32)))], ["id", "near", "score"])


def _pack(largest: float):
    def run(batches):
        for batch in batches:
            rows = []
            for v in batch.column(1).to_numpy(zero_copy_only=False):
                size = np.abs(v).max()
                rows.append(np.float32(size / largest).tobytes() + (v / size).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.binary()), batch.column(1)], ["id", "vec", "original"])
    return run


def _assign(anchors: list[np.ndarray]):
    """The nearest anchor of each vector, for every set of anchors."""
    def run(batches):
        for batch in batches:
            vectors = _unpacked(batch.column(1))[0]
            for i, own in enumerate(anchors):
                cell = np.concatenate([(vectors[k:k + 1024] @ own.T).argmax(1)
                                       for k in range(0, len(vectors), 1024)] or [np.zeros(0, int)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell * len(anchors) + i, pa.int64()), batch.column(0), batch.column(1)],
                    ["cell", "id", "vec"])
    return run


def _compare(table: pa.Table) -> pa.Table:
    """The best links within one cell."""
    ids, (vectors, sizes) = table["id"].to_numpy(), _unpacked(table["vec"])
    near, score = [], []
    top = min(LINKS, len(ids) - 1)
    for k in range(0, len(ids), 512):
        s = vectors[k:k + 512] @ vectors.T * sizes
        s[np.arange(len(s)), np.arange(k, k + len(s))] = -np.inf
        best = np.argpartition(-s, max(top - 1, 0), axis=1)[:, :top]
        near += list(ids[best])
        score += list(np.take_along_axis(s, best, 1))
    return pa.Table.from_batches([_lists(ids, near, score)])


def _introduce(batches):
    """(members of a node with their worst links) to better links for them.
    Members that the node has long known have met each other before."""
    for batch in batches:
        out = ([], [], [])
        for members in batch.column(0).to_pylist():
            ids = np.array([m["id"] for m in members])
            fresh = np.array([m["fresh"] for m in members])
            vectors, sizes = _unpacked([m["vec"] for m in members])
            s = vectors @ vectors.T * sizes
            better = ((s > np.array([m["worst"] for m in members])[:, None]) & (ids[:, None] != ids)
                      & (fresh[:, None] | fresh))
            for i in np.flatnonzero(better.any(1)):
                for part, x in zip(out, (ids[i], ids[better[i]], s[i, better[i]])):
                    part.append(x)
        yield _lists(*out)


def _merge(batches):
    """Several link lists per node to its best links."""
    for batch in batches:
        out = ([], [], [])
        for i, near, score in zip(*(batch.column(c) for c in range(3))):
            near, score = (x.values.flatten().to_numpy(zero_copy_only=False) for x in (near, score))
            near, first = np.unique(near, return_index=True)
            best = np.argsort(-score[first], kind="stable")[:LINKS]
            for part, x in zip(out, (i.as_py(), near[best], score[first][best])):
                part.append(x)
        yield _lists(*out)


def _merged(lists: DataFrame) -> DataFrame:
    both = lists.groupBy("id").agg(F.collect_list(F.struct("near", "score")).alias("both"))
    return stored(both.select("id", "both.near", "both.score").mapInArrow(_merge, _LISTS), "graph")


def build(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cell: int = CELL) -> Index:
    """Index every usable row of ``vectors``; ``cell`` of them are compared at once.

    Null and zero vectors, those holding nulls or non-finite numbers, and
    those of another length than most are left out.  Equal vectors share a
    node, named by their smallest id.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("original"))
    rows = rows.where(F.expr("size(original) > 0 and forall(original, x -> x is not null and not isnan(x) and "
                             "abs(x) < double('infinity')) and exists(original, x -> x != 0)"))
    length = rows.groupBy(F.size("original").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("original") == (length.n if length else 0))
    classes = stored(rows.groupBy("original").agg(F.min("vec_id").alias("id")), "classes")
    copies = stored(rows.join(classes, "original").select("id", "vec_id"), "copies")
    n, largest = classes.agg(F.count("*"), F.max(F.expr(
        "array_max(transform(original, x -> abs(x)))"))).first()
    nodes = stored(classes.select("id", "original").mapInArrow(
        _pack(largest or 1.0), "id bigint, vec binary, original array<double>"), "nodes")

    # A bounded sample, drawn by a hash of the ids.
    each = max(1, min(ANCHORS, 2 * n // cell))
    drawn = nodes.orderBy(F.xxhash64("id"), "id").limit(each * CELLS).select("vec").collect()
    sample = _unpacked([bytes(r.vec) for r in drawn])[0] if drawn else np.ones((1, 1), np.float32)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    anchors = [sample[i::CELLS] if len(sample) > i else sample[:1] for i in range(CELLS if each > 1 else 1)]
    cells = nodes.select("id", "vec").mapInArrow(_assign(anchors), "cell bigint, id bigint, vec binary")
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / cell).alias("parts"))
    cells = cells.join(F.broadcast(parts), "cell")  # at most ANCHORS times CELLS rows
    lists = (cells.groupBy("cell", F.pmod(F.xxhash64("id", "cell"), "parts").alias("part"))
             .applyInArrow(_compare, _LISTS))
    graph = _merged(lists).withColumn("fresh", F.col("near"))
    changed = n * LINKS
    while changed > SETTLED * n * LINKS:
        better = _merged(_descend(nodes, graph).unionByName(graph.drop("fresh")))
        graph = stored(better.join(graph.select("id", F.col("near").alias("old")), "id").select(
            "id", "near", "score", F.array_except("near", "old").alias("fresh")), "links")
        changed = graph.agg(F.sum(F.size("fresh"))).first()[0]
    return Index(nodes, graph.drop("fresh"), copies)


def _descend(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Better links found by introducing neighbours to each other, where one
    of the two is ``fresh``."""
    links = graph.select("id", "fresh", F.explode(F.arrays_zip("near", "score")).alias("to")).select(
        "id", F.col("to.near").alias("near"), F.col("to.score").alias("score"),
        F.expr("array_contains(fresh, to.near)").alias("fresh"))
    order = Window.partitionBy("near").orderBy(F.desc("score"), "id")
    back = links.withColumn("n", F.row_number().over(order)).where(F.col("n") <= REVERSE)
    # A node has at most LINKS + REVERSE members.
    known = links.select(F.col("id").alias("centre"), F.col("near").alias("id"), "fresh").union(
        back.select("near", "id", "fresh")).groupBy("centre").agg(
        F.collect_set("id").alias("ids"), F.collect_set(F.when(F.col("fresh"), F.col("id"))).alias("new"))
    pairs = known.where("size(new) > 0").select("centre", "new", F.explode("ids").alias("id")).select(
        "centre", "id", F.expr("array_contains(new, id)").alias("fresh"))
    worst = graph.select("id", F.when(F.size("near") < LINKS, float("-inf")).otherwise(
        F.array_min("score")).alias("worst"))
    members = pairs.join(nodes.select("id", "vec").join(worst, "id"), "id").groupBy("centre").agg(
        F.collect_list(F.struct("id", "vec", "worst", "fresh")).alias("members"))
    return members.select("members").mapInArrow(_introduce, _LISTS)


def _advance(batches):
    """One hop of every query: keep the best of its nodes and those just met."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            met = {m["id"]: m["vec"] for m in row["met"] or []}
            for i in row["near"]:
                met.pop(i, None)
            ids, gained = np.array([*row["near"], *met], np.int64), []
            if met:
                vectors, sizes = _unpacked([*met.values()])
                gained = vectors @ _unpacked([row["vec"]])[0][0] * sizes
            score = np.array([*row["score"], *gained])
            best = np.argsort(-score, kind="stable")[:BEAM]
            asked = {*row["asked"], *row["ask"]}
            near = ids[best].tolist()
            out.append({"query": row["query"], "vec": row["vec"], "near": near, "score": score[best].tolist(),
                        "asked": [*asked], "ask": [i for i in near if i not in asked]})
        yield pa.RecordBatch.from_pylist(out, _WALK)


_WALK = pa.schema([("query", pa.int64()), ("vec", pa.binary()), ("near", pa.list_(pa.int64())),
                   ("score", pa.list_(pa.float32())), ("asked", pa.list_(pa.int64())),
                   ("ask", pa.list_(pa.int64()))])
_WALK_SQL = ("query bigint, vec binary, near array<bigint>, score array<float>, asked array<bigint>, "
             "ask array<bigint>")


def search(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query: ``query_id, rank, vec_id, score``.

    ``queries`` has ``query_id``, ids of indexed vectors; each walk starts at
    the query's own node, and the query itself is no result.  Ids that are not
    indexed are left out.  Nearest first, ties to the smaller ``vec_id``.
    """
    asked = queries.select("query_id").distinct().join(
        index.copies.withColumnRenamed("vec_id", "query_id"), "query_id")
    starts = asked.select("id").distinct()
    walk = stored(starts.join(index.nodes.select("id", "vec"), "id").join(index.graph, "id").select(
        F.col("id").alias("query"), "vec", "near", "score", F.expr("array(id)").alias("asked"),
        F.col("near").alias("ask")), "walk")
    while not walk.where("size(ask) > 0").isEmpty():
        met = (walk.select("query", F.explode("ask").alias("id")).join(index.graph.select("id", "near"), "id")
               .select("query", F.explode("near").alias("id")).where("id != query").distinct()
               .join(index.nodes.select("id", "vec"), "id")
               .groupBy("query").agg(F.collect_list(F.struct("id", "vec")).alias("met")))
        walk = stored(walk.join(met, "query", "left").mapInArrow(_advance, _WALK_SQL), "walk")
    original = lambda name, key: index.nodes.select(F.col("id").alias(key), F.col("original").alias(name))
    found = (walk.select("query", F.explode(F.array_append("near", F.col("query"))).alias("id"))
             .join(original("a", "query"), "query").join(original("b", "id"), "id")
             .select("query", "id", F.expr("aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (s, x) -> s + x)")
                     .alias("score")))
    # Of equal vectors only the first k + 1 can be results of any query.
    first = Window.partitionBy("id").orderBy("vec_id")
    copies = (index.copies.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
              .select("id", "vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.withColumnRenamed("id", "query").join(found, "query").join(copies, "id")
            .where("vec_id != query_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
