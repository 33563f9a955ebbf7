"""Ranked lexical search with bit-sliced signatures.

The index holds documents in blocks.  Every document has a Bloom signature of
its terms, entered once more each time a term's frequency doubles; a block
stores the signatures as slices, one bitmap of its documents per bit.  The
slices of a query's terms say which documents may hold a term and how often at
most, and the weighted sum of these is an upper bound of a document's score.
Documents whose bound is below the best scores found so far are left out, and
all others are scored exactly from the stored term counts.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.wordhash import groups, hash_words, mix

GROUP = 1 << 20      # bytes of text indexed at a time
BLOCK = 512          # documents in a block, at most
DOUBLINGS = 16       # levels of term frequency in a signature
PROBES = 3           # bits of each entry
BITS_PER_ENTRY = 16
# Signatures of very long documents stop growing here; their bounds get looser.
WIDEST = 1 << 20
# Query terms that a task looks up at a time, and those of one pass over the index.
TERMS = 1024
PASS_TERMS = 16_384
SATURATION = 1000    # score = weight * 10^9 tf / (SATURATION tf + 20 m)


def _places(terms: np.ndarray, level: int, probe: int) -> np.ndarray:
    salt = (level * PROBES + probe + 1) * 0xD6E8FEB86659FD93 & (1 << 64) - 1
    return mix(terms ^ np.uint64(salt))


def _vectors(texts: list[bytes | None]):
    """Distinct terms of texts end to end, their counts, and each text's first."""
    words = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    order = np.lexsort((words.hashes, owner))
    terms, owner = words.hashes[order], owner[order]
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])]) if len(terms) \
        else np.zeros(0, np.int64)
    counts = np.diff(np.append(new, len(terms)))
    return terms[new], counts, np.searchsorted(owner[new], np.arange(len(texts) + 1)), np.diff(words.first)


def _slices(terms: np.ndarray, counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps of the documents that have each signature bit, and their number."""
    docs = len(first) - 1
    owner = np.repeat(np.arange(docs), np.diff(first))
    level = np.minimum(np.frexp(counts.astype(float))[1], DOUBLINGS)
    entries = np.bincount(owner, weights=level, minlength=docs).max(initial=1)
    bits = min(WIDEST, 1 << int(BITS_PER_ENTRY * entries).bit_length())
    on = np.zeros((bits, docs), bool)
    for j in range(int(level.max(initial=0))):
        own = np.flatnonzero(level > j)
        for i in range(PROBES):
            on[_places(terms[own], j, i) & np.uint64(bits - 1), owner[own]] = True
    return np.packbits(on, axis=1), bits


def _index(batches):
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        # Documents of like length share a block, and so a width of signature.
        order = np.argsort(sizes, kind="stable")
        for part in groups(sizes[order].tolist(), GROUP):
            for k in range(part.start, part.stop, BLOCK):
                own = order[k:min(k + BLOCK, part.stop)]
                terms, counts, first, lengths = _vectors(texts.take(pa.array(own)).to_pylist())
                slices, bits = _slices(terms, counts, first)
                ids = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), batch.column(0).take(pa.array(own)))
                packed = [x.tobytes() for x in (lengths.astype("<i8"), first.astype("<i8"), terms.astype("<u8"),
                                                counts.astype("<i4"), slices)]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([x], pa.binary()) for x in packed), pa.array([bits], pa.int32())],
                    ["ids", "lengths", "first", "terms", "counts", "slices", "bits"])


def build(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index the documents: one row per block, written to the work folder.

    Terms are runs of ASCII letters and digits and of all non-ASCII characters,
    A-Z lower-cased.  A null or empty text has no terms; repeated rows and ids
    are indexed as they are, and other columns ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    return stored(rows.mapInArrow(_index, f"ids array<{kind}>, lengths binary, first binary, terms binary, "
                                          "counts binary, slices binary, bits int"), "lexical-index")


def _totals(batches):
    for batch in batches:
        lengths = np.concatenate([np.frombuffer(x, "<i8") for x in batch.column(0).to_pylist()] or [np.zeros(0)])
        yield pa.RecordBatch.from_pydict({"docs": [int((lengths > 0).sum())], "terms": [int(lengths.sum())]})


def _holders(shared):
    """Blocks to the number of their documents with each query term."""
    def run(batches):
        wanted = shared.value
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms in batch.column(0):
                terms = np.frombuffer(terms.as_buffer(), "<u8")
                at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == terms], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["term", "n"])
    return run


class _Query:
    """Some items' terms with their weights, scored against one block at a time."""

    def __init__(self, items: list[np.ndarray], terms: np.ndarray, weights: np.ndarray, docs: int, words: int):
        self.terms, self.weights, self.docs, self.words = terms, weights, docs, words
        self.items = [np.searchsorted(terms, own) for own in items]
        self.parts = [(k, [(i, own[(own >= k) & (own < k + TERMS)] - k) for i, own in enumerate(self.items)])
                      for k in range(0, len(terms), TERMS)]

    def _sum(self, table, wanted: np.ndarray) -> np.ndarray:
        """Add up, for each wanted item and document, what ``table`` gives its terms."""
        total = np.zeros(wanted.shape, np.int64)
        for k, part in self.parts:
            worth = table(slice(k, k + TERMS))
            for i, own in part:
                if len(own) and wanted[i].any():
                    at = np.flatnonzero(wanted[i])
                    total[i, at] += worth[np.ix_(own, at)].sum(0) if len(at) < worth.shape[1] else worth[own].sum(0)
        return total

    def bounds(self, block: dict, norm: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores of all items and documents."""
        bits, docs = block["bits"], len(norm)
        slices = np.frombuffer(block["slices"], np.uint8).reshape(bits, -1)
        # What a term adds at most when its frequency is below 2, 4, 8, ...
        longest = np.maximum(1, np.frombuffer(block["lengths"], "<i8"))
        most = np.minimum((2 << np.arange(DOUBLINGS, dtype=np.int64)[:, None]) - 1, longest)
        most[-1] = longest
        steps = np.concatenate([np.zeros((1, docs), np.int64), 10 ** 9 * most // (SATURATION * most + 20 * norm)])

        def table(part: slice) -> np.ndarray:
            terms = self.terms[part]
            depth, alive = np.zeros((len(terms), docs), np.int8), np.arange(len(terms))
            have = np.full((len(terms), slices.shape[1]), 255, np.uint8)
            for j in range(DOUBLINGS):
                for i in range(PROBES):
                    have &= slices[(_places(terms[alive], j, i) & np.uint64(bits - 1)).astype(np.int64)]
                some = have.any(1)
                alive, have = alive[some], have[some]
                if not len(alive):
                    break
                depth[alive] += np.unpackbits(have, axis=1, count=docs).view(np.int8)
            return steps[depth, np.arange(docs)] * self.weights[part, None]

        return self._sum(table, np.ones((len(self.items), docs), bool))

    def scores(self, block: dict, norm: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of the wanted items and documents."""
        first = np.frombuffer(block["first"], "<i8")
        rows = np.repeat(wanted.any(0), np.diff(first))
        doc = np.repeat(np.arange(len(norm)), np.diff(first))[rows]
        terms, counts = np.frombuffer(block["terms"], "<u8")[rows], np.frombuffer(block["counts"], "<i4")[rows]
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = self.terms[at] == terms
        at, doc, tf = at[hit], doc[hit], counts[hit].astype(np.int64)
        worth = self.weights[at] * (10 ** 9 * tf // (SATURATION * tf + 20 * norm[doc]))

        def table(part: slice) -> np.ndarray:
            own = (at >= part.start) & (at < part.stop)
            out = np.zeros((min(part.stop, len(self.terms)) - part.start, len(norm)), np.int64)
            out[at[own] - part.start, doc[own]] = worth[own]
            return out

        return self._sum(table, wanted)


def _rank(shared, k: int, keys: pa.Array, numbers: list[int]):
    """Blocks to the ``k`` best documents of every item among them."""
    def run(batches):
        query, kind = shared.value, None
        best: list[list] = [[] for _ in query.items]
        floor = np.ones(len(best), np.int64)   # a document must reach this to matter
        for batch in batches:
            kind = batch.column(0).type.value_type
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                lengths = np.frombuffer(row["lengths"], "<i8")
                norm = 50 + 50 * lengths * query.docs // max(1, query.words)
                bound = query.bounds(row, norm)
                # The highest bounds first, as they raise the bar for the rest.
                done = bound >= np.maximum(floor, np.sort(bound, axis=1)[:, -min(k, len(norm))])[:, None]
                for wanted in (done, None):
                    if wanted is None:
                        wanted = (bound >= floor[:, None]) & ~done
                        if not wanted.any():
                            break
                    score = query.scores(row, norm, wanted)
                    for i in np.flatnonzero((score >= floor[:, None]).any(1)):
                        found = np.flatnonzero(score[i] >= floor[i])
                        best[i] += [(-int(score[i, d]), row["ids"][d] is not None, row["ids"][d]) for d in found]
                        best[i] = sorted(best[i])[:k]
                        if len(best[i]) == k:
                            floor[i] = -best[i][-1][0]
        rows = [(i, -s, d) for i, own in enumerate(best) for s, _, d in own]
        if rows:
            item, score, doc = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([numbers[i] for i in item], pa.int64()), keys.take(pa.array(item)),
                 pa.array(doc, kind), pa.array(score, pa.int64())], ["row", "item", "doc", "score"])
    return run


def _item_blocks(rows):
    """Items in blocks with few enough terms for one pass over the index."""
    block, size = [], 0
    for row in rows:
        terms = np.unique(hash_words([(row.text or "").encode("utf-8", "replace")]).hashes)
        if block and size + len(terms) > PASS_TERMS:
            yield block
            block, size = [], 0
        block.append((row.item, terms))
        size += len(terms)
    if block:
        yield block


def search(index: DataFrame, items: DataFrame, k: int = 50, item_id: str = "item_id",
           text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for the text of every item.

    Returns ``item_id, rank, doc_id, score``, best first, ties to the smaller
    ``doc_id``; only documents that share a term are listed.  A term adds its
    weight, the thousandfold logarithm of its rarity, times its frequency in the
    document, which counts less the more often it comes and the longer the
    document is.  Items are searched in blocks against all documents.  Equal
    rows of ``items`` count once; an item without terms has no results.
    """
    spark = index.sparkSession
    docs, words = index.select("lengths").mapInArrow(_totals, "docs bigint, terms bigint").agg(
        F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    rows = items.select(F.col(item_id).alias("item"), F.col(text).cast("string").alias("text")).distinct()
    item_kind, doc_kind = rows.schema["item"].dataType.simpleString(), index.schema["ids"].dataType.elementType
    schema = f"row bigint, item {item_kind}, doc {doc_kind.simpleString()}, score bigint"
    found, number = spark.createDataFrame([], schema), 0
    for block in _item_blocks(rows.toLocalIterator()):
        terms = np.unique(np.concatenate([own for _, own in block]))
        if not len(terms):
            continue
        held = np.zeros(len(terms), np.int64)
        shared = spark.sparkContext.broadcast(terms)
        for r in index.select("terms").mapInArrow(_holders(shared), "term bigint, n bigint").groupBy("term").agg(
                F.sum("n").alias("n")).collect():
            held[r.term] = r.n
        weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
        query = spark.sparkContext.broadcast(_Query([own for _, own in block], terms, weights, docs, words))
        keys = pa.array([key for key, _ in block])
        best = index.mapInArrow(_rank(query, k, keys, list(range(number, number + len(block)))), schema)
        found = found.unionByName(stored(best, "ranked"))
        number += len(block)
        shared.destroy()
        query.destroy()
    order = Window.partitionBy("row").orderBy(F.desc("score"), "doc")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_id), "rank", F.col("doc").alias("doc_id"), "score"))
