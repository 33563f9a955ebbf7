"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has a bit set when most shingle hashes of the text have it.
Distinct fingerprints are sorted into tiles by the population counts of their
four 16-bit words.  Two fingerprints within the radius differ by at most the
radius in those counts together, so a pair of tiles further apart than that is
skipped; every other pair is compared in full with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import components
from shelfwise.llm.storage import stored

SHINGLE = 3
RADIUS = 3
SEED = 42
# Fingerprints in a tile.  Beyond TILES tiles they grow instead, so the list
# of tile pairs stays within TILES squared.
TILE = 8192
TILES = 1024
# Words of a text that are hashed at a time.
_STEP = 200_000
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words."""
    rest, tail, total = (text or "").encode("utf-8", "replace").lower(), [], 0
    counts = np.zeros((8, 256), np.int64)
    while rest:
        words = rest.split(None, _STEP)
        rest = words.pop() if len(words) > _STEP else b""
        words = tail + words
        tail = words[len(words) - shingle + 1:] if len(words) >= shingle else words
        if len(words) < shingle and (rest or total or not words):
            continue
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) \
            if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in pieces), np.uint64)
        total += len(hashes)
        slots = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        counts += np.bincount(slots.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BITS).ravel()
    return int(((2 * bits > total) * (1 << np.arange(64, dtype=np.uint64))).sum(dtype=np.uint64))


def _fingerprints(shingle: int):
    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["key", "print"])
    return run


def _tiles(cells: list, radius: int) -> tuple[list, list]:
    """Cut the cells, in order of their counts, into tiles, and pair tiles.

    Returns (cell, first tile, number of tiles) rows and (left, right) tile
    pairs.  A cell larger than a tile is spread over several.
    """
    size = max(TILE, sum(c.n for c in cells) // TILES)
    places, low, high, room = [], [], [], 0
    for cell in sorted(cells, key=lambda c: c.counts):
        counts, parts = np.array(cell.counts), -(-cell.n // size)
        if parts > 1 or cell.n > room:
            places.append((list(cell.counts), len(low), parts))
            low += [counts] * parts
            high += [counts] * parts
            room = size - cell.n if parts == 1 else 0
        else:
            places.append((list(cell.counts), len(low) - 1, 1))
            low[-1], high[-1] = np.minimum(low[-1], counts), np.maximum(high[-1], counts)
            room -= cell.n
    low, high = np.array(low).reshape(-1, 4), np.array(high).reshape(-1, 4)
    pairs = []
    for i in range(len(low)):
        apart = np.maximum(0, np.maximum(low[i:] - high[i], low[i] - high[i:])).sum(1)
        pairs += [(i, int(j) + i) for j in np.flatnonzero(apart <= radius)]
    return places, pairs


def _links(radius: int):
    """Arrow batches of two tiles to links that connect what is near in them.

    A link leads from a fingerprint to another of its group, so the links of
    a tile pair are never more than its fingerprints.
    """
    def near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        nodes = np.unique(np.concatenate([left, right]))
        root, here, there = np.arange(len(nodes)), *(np.searchsorted(nodes, x) for x in (left, right))

        def top(x):
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for k in range(0, len(left), 256):
            differ = np.bitwise_count(left[k:k + 256, None] ^ right[None])
            i, j = np.nonzero(differ <= radius)
            a, b = root[here[k + i]], root[there[j]]
            for x, y in np.unique(np.stack([a, b])[:, a != b], axis=1).T:
                x, y = top(x), top(y)
                root[max(x, y)] = min(x, y)
            while (root[root] != root).any():
                root = root[root]
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return np.stack([nodes[linked], nodes[root[linked]]])

    def run(batches):
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                found = near(*(x.values.to_numpy().view(np.uint64) for x in (left, right)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in found], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits.

    Returns ``doc_id, fingerprint, component_id`` with one row per row of
    ``docs``: 16 hex digits, and the smallest id that links of near
    fingerprints reach.  Null, empty and blank texts have fingerprint zero
    and are linked like any other.  Letters A-Z are lower-cased and words
    end at ASCII white space.  Repeated rows share a component.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    prints = stored(docs.select(F.col(doc_id).alias("key"), F.col(text).cast("string").alias("text"))
                    .mapInArrow(_fingerprints(shingle), f"key {id_type}, print bigint"), "prints")
    counts = F.array(*[F.bit_count(F.shiftrightunsigned("print", s).bitwiseAND(F.lit(0xFFFF)))
                       for s in (0, 16, 32, 48)])
    distinct = stored(prints.groupBy("print").agg(F.min("key").alias("least"))
                      .withColumn("counts", counts), "distinct")
    spark = docs.sparkSession
    # At most 17 ** 4 rows, however many documents there are.
    cells = distinct.groupBy("counts").agg(F.count("*").alias("n")).collect()
    places, pairs = _tiles(cells, radius)
    places = spark.createDataFrame(places, "counts array<int>, first int, parts int")
    tile = F.col("first") + F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    tiles = stored(distinct.join(F.broadcast(places), "counts").groupBy(tile.alias("tile"))
                   .agg(F.collect_list("print").alias("prints")), "tiles")
    pairs = spark.createDataFrame(pairs, "a int, b int").repartition(
        max(1, min(len(pairs), 4 * spark.sparkContext.defaultParallelism)))
    side = lambda name: tiles.select(F.col("tile").alias(name), F.col("prints").alias(f"{name}_prints"))
    links = (pairs.join(side("a"), "a").join(side("b"), "b").select("a_prints", "b_prints")
             .mapInArrow(_links(radius), "a bigint, b bigint"))
    roots = components(links)
    groups = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(groups.join(least, "root").select("print", "component_id"), "named")
    return prints.join(named, "print").select(
        F.col("key").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
