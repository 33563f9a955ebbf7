"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split by the vocabulary's pattern.  A fragment that is a token
itself is done; the other distinct fragments of a group of texts become the
rows of padded matrices, one matrix per length bucket, with a token id per
byte.  In each round, every row merges its leftmost pair of lowest rank and
closes the gap, until no row has a pair left that makes a token.
"""

from __future__ import annotations

import base64
import heapq
import os
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.wordhash import groups

# How texts are split for the vocabularies that ``load_ranks`` reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = 1 << 20
# Bytes in the rows of a length bucket.  A longer fragment is merged by itself,
# since closing the gaps of a row takes time with the square of its length.
BUCKETS = (4, 8, 12, 16, 24, 32, 64, 128, 512)
# Fragments remembered between groups of texts.
KNOWN = 200_000
_NONE = np.int32(2 ** 31 - 1)
_BETWEEN = regex.compile(r"(?<=\p{L}) (?=\p{L})")


@dataclass
class Vocabulary:
    """Tokens, and the pairs of tokens that make another, in a hash table."""

    tokens: list[bytes]
    single: np.ndarray   # token of each byte value
    keys: np.ndarray     # left << 32 | right of the pair in each slot, or -1
    made: np.ndarray     # token that the pair makes; its number is its rank
    probes: int          # slots that a search has to look at, at most


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (spread >> np.uint64(65 - size.bit_length())).astype(np.int64)


def load_ranks(path: str | None = None) -> Vocabulary:
    """Read a file of base64 tokens and their ranks.

    Without a path, the file is ``byte_bpe_multi_50k.tiktoken`` in
    TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
             for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
    size = 1 << (4 * len(pairs)).bit_length()
    keys, made = np.full(size, -1, np.int64), np.full(size, _NONE, np.int32)
    left, value, probes = np.fromiter(pairs, np.int64), np.fromiter(pairs.values(), np.int32), 0
    while len(left):
        at = (_slot(left, size) + probes) % size
        free = np.flatnonzero(keys[at] < 0)
        free = free[np.unique(at[free], return_index=True)[1]]
        keys[at[free]], made[at[free]] = left[free], value[free]
        left, value, probes = np.delete(left, free), np.delete(value, free), probes + 1
    return Vocabulary(tokens, np.array([ranks[bytes([b])] for b in range(256)], np.int32), keys, made, probes)


def _ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The token each pair makes, or _NONE; an empty place (-1) makes none."""
    keys = left.astype(np.int64) << 32 | right
    keys = np.where((left < 0) | (right < 0), -2, keys)
    at, size = _slot(keys, len(vocabulary.keys)), len(vocabulary.keys)
    out = np.where(vocabulary.keys[at] == keys, vocabulary.made[at], _NONE)
    open_ = np.flatnonzero((out == _NONE) & (vocabulary.keys[at] >= 0) & (keys >= 0))
    for step in range(1, vocabulary.probes):
        if not len(open_):
            break
        at = (_slot(keys[open_], size) + step) % size
        hit = vocabulary.keys[at] == keys[open_]
        out[open_[hit]] = vocabulary.made[at[hit]]
        open_ = open_[~hit & (vocabulary.keys[at] >= 0)]
    return out


def _merge_rows(vocabulary: Vocabulary, rows: list[bytes], width: int) -> list[np.ndarray]:
    """Token ids of fragments of at most ``width`` bytes."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    ids = np.full((len(rows), width), -1, np.int32)
    ids[np.arange(width) < sizes[:, None]] = vocabulary.single[np.frombuffer(b"".join(rows), np.uint8)]
    rank = _ranks(vocabulary, ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width - 1)
    out, row = [None] * len(rows), np.arange(len(rows))
    while len(row):
        at = rank.argmin(1)
        here = np.arange(len(row))
        token = rank[here, at]
        done = token == _NONE
        if done.any():
            for i in np.flatnonzero(done):
                out[row[i]] = ids[i, :sizes[row[i]]]
            keep = ~done
            ids, rank, row, at, token = ids[keep], rank[keep], row[keep], at[keep], token[keep]
            here = here[:len(row)]
            if not len(row):
                break
        # Close the gap: what follows the pair moves one place to the left.
        after = np.arange(width - 1) > at[:, None]
        ids[:, :-1] = np.where(after, ids[:, 1:], ids[:, :-1])
        ids[:, -1] = -1
        ids[here, at] = token
        rank[:, :-1] = np.where(after[:, :-1], rank[:, 1:], rank[:, :-1])
        rank[:, -1] = _NONE
        sizes[row] -= 1
        right = np.where(at + 1 < width, ids[here, np.minimum(at + 1, width - 1)], -1)
        before = np.where(at > 0, ids[here, at - 1], -1)
        fresh = _ranks(vocabulary, np.concatenate([token, before]), np.concatenate([right, token]))
        inside = at < width - 1
        rank[here[inside], at[inside]] = fresh[:len(row)][inside]
        inside = at > 0
        rank[here[inside], at[inside] - 1] = fresh[len(row):][inside]
    return out


def _merge_long(vocabulary: Vocabulary, fragment: bytes) -> np.ndarray:
    """Token ids of one long fragment: the same merges, taken from a heap."""
    ids = vocabulary.single[np.frombuffer(fragment, np.uint8)]
    ranks = _ranks(vocabulary, ids[:-1], ids[1:])
    heap = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != _NONE)]
    heapq.heapify(heap)
    ids, best = ids.tolist(), ranks.tolist() + [int(_NONE)]
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    known: dict = {}

    def look(i: int) -> None:
        j = after[i]
        pair = (ids[i], ids[j]) if j < len(ids) else (-1, -1)
        if pair not in known:
            known[pair] = int(_ranks(vocabulary, *(np.array([x], np.int32) for x in pair))[0])
        best[i] = known[pair]
        if best[i] != _NONE:
            heapq.heappush(heap, (best[i], i))

    while heap:
        rank, i = heapq.heappop(heap)
        if ids[i] < 0 or best[i] != rank:
            continue
        gone = after[i]
        ids[i], ids[gone], after[i] = rank, -1, after[gone]
        if after[i] < len(ids):
            before[after[i]] = i
        look(i)
        if before[i] >= 0:
            look(before[i])
    return np.array([i for i in ids if i >= 0], np.int32)


class _Places(dict):
    """Numbers fragments as they are first met; ``fresh`` lists the new ones."""

    def __missing__(self, fragment: str) -> int:
        place = self[fragment] = len(self)
        self.fresh.append(fragment)
        return place


class Encoder:
    """Encodes texts, remembering the fragments it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        # Places of the ids of each fragment; the tokens come first.
        self.places = _Places((t.decode("utf-8", "surrogateescape") if t else i, i)
                              for i, t in enumerate(self.vocabulary.tokens))
        self.places.fresh = []
        self.ids = np.arange(len(self.vocabulary.tokens), dtype=np.int32)
        self.starts = np.arange(len(self.ids))
        self.sizes = np.ones(len(self.ids), np.int64)

    def _learn(self, fragments: list[str]) -> None:
        raw = [f.encode("utf-8", "surrogateescape") for f in fragments]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        found: list = [None] * len(raw)
        bucket = np.searchsorted(BUCKETS, length)
        for b, width in enumerate(BUCKETS):
            own = np.flatnonzero(bucket == b)
            step = max(1, GROUP // width)
            for k in range(0, len(own), step):
                part = own[k:k + step]
                for i, ids in zip(part, _merge_rows(self.vocabulary, [raw[i] for i in part], width)):
                    found[i] = ids
        for i in np.flatnonzero(bucket == len(BUCKETS)):
            found[i] = _merge_long(self.vocabulary, raw[i])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of each text's."""
        if len(self.places) > KNOWN + len(self.vocabulary.tokens):
            self._forget()
        split = [self.split(t.decode("utf-8", "surrogateescape")) for t in texts]
        count = np.fromiter(map(len, split), np.int64, len(split))
        place = np.fromiter(map(self.places.__getitem__, chain.from_iterable(split)), np.int64, count.sum())
        if self.places.fresh:
            self._learn(self.places.fresh)
            self.places.fresh = []
        sizes = self.sizes[place]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.starts[place] - ends + sizes, sizes)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(count)])]
        return ids, np.diff(bounds)


    def encode_long(self, text: bytes) -> np.ndarray:
        """Ids of one text of any length, worked out part by part.

        It is cut before spaces between letters, where a fragment always begins.
        """
        rest, ids = text.decode("utf-8", "surrogateescape"), []
        while rest:
            cut = _BETWEEN.search(rest, GROUP)
            part, rest = (rest[:cut.start()], rest[cut.start():]) if cut else (rest, "")
            ids.append(self.encode([part.encode("utf-8", "surrogateescape")])[0])
        return np.concatenate(ids)


def _encode(shared, pattern):
    def run(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(shared.value, pattern)
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            for part in groups([len(t or b"") for t in texts], GROUP):
                own = [t or b"" for t in texts[part]]
                if len(own) == 1 and len(own[0]) > GROUP:
                    ids = encoder.encode_long(own[0])
                    counts = np.array([len(ids)])
                else:
                    ids, counts = encoder.encode(own)
                bounds = np.append(0, np.cumsum(counts)) * 4
                packed = ids.astype("<u4").tobytes()
                column = [None if texts[part.start + i] is None else packed[bounds[i]:bounds[i + 1]]
                          for i in range(len(own))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.binary()), *(c[part.start:part.stop] for c in batch.columns[1:])],
                    batch.schema.names)
    return run


def _decode(shared, _):
    def text(ids: bytes | None) -> bytes | None:
        if ids is None:
            return None
        ids, token = np.frombuffer(ids, "<u4"), shared.value.tokens.__getitem__
        return b"".join(b"".join(map(token, ids[k:k + GROUP].tolist())) for k in range(0, len(ids), GROUP))

    def run(batches):
        for batch in batches:
            texts = list(map(text, batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), *batch.columns[1:]], batch.schema.names)
    return run


def _replace(rows: DataFrame, column: str, name: str, make, vocabulary: Vocabulary, pattern: str) -> DataFrame:
    """``rows`` with ``column`` worked on and renamed; other columns pass through."""
    others = [f for f in rows.schema.fields if f.name not in (column, name)]
    inner = rows.select(F.col(f"`{column}`").alias("value"),
                        *[F.col(f"`{f.name}`").alias(f"in{i}") for i, f in enumerate(others)])
    schema = ", ".join(["value binary", *(f"in{i} {f.dataType.simpleString()}" for i, f in enumerate(others))])
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    made = inner.mapInArrow(make(shared, pattern), schema)
    return made.select(*[F.col(f"in{i}").alias(f.name) for i, f in enumerate(others)], F.col("value").alias(name))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Replace the ``text`` column by ``tokens``: its ids as little-endian
    unsigned 32-bit integers, the way training shards hold them.

    A null text has null tokens, an empty one none.  Special tokens are ordinary
    text.  The other columns stay; one called ``tokens`` is replaced.
    """
    rows = docs.withColumn(text, F.col(f"`{text}`").cast("string"))
    return _replace(rows, text, "tokens", _encode, vocabulary, pattern)


def decode(encoded: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Replace the ``tokens`` column by the text it encodes; see ``encode``."""
    made = _replace(encoded, "tokens", text, _decode, vocabulary, PATTERN)
    return made.withColumn(text, F.col(f"`{text}`").cast("string"))
