"""SentencePiece encoding and decoding with a given vocabulary.

A text is cut into words that begin with their spaces.  For the distinct words
of a group of texts, every substring that starts a piece is looked up in the
piece table; the hits are the edges of a lattice over each word's bytes, and a
Viterbi pass takes the path with the fewest pieces, then the best score.  All
words of a group move through these steps together, as arrays.

Bytes that no piece covers become byte pieces, so decoding gives back every
text exactly.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.wordhash import groups, hash_stretches, mix, powers

SPACE = 0x20
_MARK = "▁"
GROUP = 1 << 20
_FILTER = 22
_LOW = np.uint64((1 << _FILTER) - 1)
WORDS = 16_000     # words in a lattice
KNOWN = 250_000    # words remembered between groups of texts


@dataclass
class Vocabulary:
    """Pieces by the hash of their bytes; ``▁`` is a space."""

    prints: np.ndarray   # sorted hashes
    ids: np.ndarray      # piece id of each hash
    cost: np.ndarray     # of each hash: one piece, less a little for its score
    longest: int
    starts: np.ndarray   # which hash bits some beginning of a piece has
    single: np.ndarray   # piece id of each byte value
    text: list[bytes]    # bytes of each piece id


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read the pieces of a SentencePiece model file with byte pieces.

    Without a path, the file is ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text, single, pieces = [], np.zeros(256, np.int32), {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            text.append(bytes([int(piece[3:5], 16)]))
            single[text[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            text.append(b"")
        else:
            text.append(piece.replace(_MARK, " ").encode())
            pieces[text[-1]] = i
    beginnings = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)})
    hashes = _hash_all(beginnings)
    starts = np.zeros(1 << _FILTER, bool)
    starts[hashes & _LOW] = True
    whole = np.array([p in pieces for p in beginnings])
    ids = np.array([pieces[p] for p, w in zip(beginnings, whole) if w], np.int32)
    score = np.array([model.get_score(int(i)) for i in ids])
    order = np.argsort(hashes[whole])
    return Vocabulary(hashes[whole][order], ids[order],
                      (1 - score / (1e3 * max(1.0, np.abs(score).max())))[order],
                      max(map(len, pieces)), starts, single, text)


def _sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers(1 << max(16, len(raw).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], out=total[1:])
    return total, down


def _hash_all(strings: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(s) for s in strings])
    return hash_stretches(np.frombuffer(b"".join(strings), np.uint8), ends - [len(s) for s in strings], ends)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every run, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _lattice(vocabulary: Vocabulary, raw: np.ndarray, first: np.ndarray, sizes: np.ndarray):
    """Best pieces of every word ``raw[first:first + sizes]``: flat ids, counts."""
    raw = raw[_ragged(first, sizes)]
    first = np.cumsum(sizes) - sizes
    total, down = _sums(raw)
    # A node is a place between bytes; every word has one more than bytes.
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(raw)) - first[word]
    left = sizes[word] - at
    edges = []
    active = np.arange(len(raw))
    for length in range(1, vocabulary.longest + 1):
        active = active[left[active] >= length]
        prints = mix((total[active + length] - total[active]) * down[active])
        begins = vocabulary.starts[prints & _LOW]
        active, prints = active[begins], prints[begins]
        if not len(active):
            break
        slot = np.minimum(np.searchsorted(vocabulary.prints, prints), len(vocabulary.prints) - 1)
        hit = vocabulary.prints[slot] == prints
        edges.append((active[hit], np.full(hit.sum(), length), slot[hit]))
    start, length, slot = (np.concatenate(x) for x in zip(*edges)) if edges else (np.zeros(0, int),) * 3

    node = np.arange(len(raw)) + word
    best = np.full(len(raw) + len(sizes), np.inf)
    best[first + np.arange(len(sizes))] = 0
    piece, back = np.zeros(len(best), np.int32), np.ones(len(best), np.int32)
    order = np.lexsort((length, at[start]))
    start, length, slot = start[order], length[order], slot[order]
    # Edges with one start and one length end at different nodes.
    step = at[start] * (vocabulary.longest + 1) + length
    bounds = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
    by_place = np.argsort(at, kind="stable")
    places = np.searchsorted(at[by_place], np.arange(sizes.max(initial=0) + 1))
    done = 0
    for place in range(len(places) - 1):
        own = by_place[places[place]:places[place + 1]]
        here = node[own]
        # Any byte can stand alone, at the price of many pieces.
        spare = best[here] + 100
        worse = spare < best[here + 1]
        best[here[worse] + 1], piece[here[worse] + 1] = spare[worse], vocabulary.single[raw[own[worse]]]
        back[here[worse] + 1] = 1
        while done < len(bounds) - 1 and at[start[bounds[done]]] == place:
            run = slice(bounds[done], bounds[done + 1])
            begin, size = node[start[run]], length[bounds[done]]
            cost = best[begin] + vocabulary.cost[slot[run]]
            good = cost < best[begin + size]
            end = begin[good] + size
            best[end], piece[end], back[end] = cost[good], vocabulary.ids[slot[run][good]], size
            done += 1

    words, now, stop = np.arange(len(sizes)), first + np.arange(len(sizes)) + sizes, first + np.arange(len(sizes))
    found = []
    while len(words):
        going = now > stop[words]
        words, now = words[going], now[going]
        found.append((words, piece[now]))
        now = now - back[now]
    owner, ids = (np.concatenate(x[::-1]) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    return ids[order], np.bincount(owner, minlength=len(sizes))


class Encoded:
    """Words encoded so far, by hash."""

    def __init__(self):
        self.prints, self.places, self.counts, self.ids = np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
        self._new: list[tuple] = []
        # The last word for each value of some hash bits, tried before a search.
        self._guess = np.zeros(1 << _FILTER, np.int32)

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is known, and its slot."""
        if self._new:
            fresh, ids, counts = (np.concatenate(x) for x in zip(*self._new))
            places = len(self.ids) + np.cumsum(counts) - counts
            every = np.concatenate([self.prints, fresh])
            order = np.argsort(every)
            self.prints, self.ids = every[order], np.concatenate([self.ids, ids])
            self.places = np.concatenate([self.places, places])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self._new = []
            self._guess[self.prints & _LOW] = np.arange(len(self.prints))
        if not len(self.prints):
            return np.zeros(len(prints), bool), np.zeros(len(prints), np.int64)
        slot = self._guess[prints & _LOW].astype(np.int64)
        known = self.prints[slot] == prints
        rest = np.flatnonzero(~known)
        slot[rest] = np.minimum(np.searchsorted(self.prints, prints[rest]), len(self.prints) - 1)
        known[rest] = self.prints[slot[rest]] == prints[rest]
        return known, slot

    def add(self, prints: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((prints, ids, counts))


def encode_texts(vocabulary: Vocabulary, texts: list[bytes],
                 cache: Encoded | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts end to end, and the number of each text's.

    ``cache`` remembers the words of earlier calls.
    """
    if cache is None:
        cache = Encoded()
    raw = np.frombuffer(b" " + b" ".join(texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    # Every text starts with a space of its own, and a word where spaces start.
    cut = raw == SPACE
    cut[1:] &= ~cut[:-1]
    cut[begins] = True
    cut = np.flatnonzero(cut)
    length = np.diff(np.append(cut, len(raw)))
    prints = hash_stretches(raw, cut, cut + length)
    known, which = cache.find(prints)
    fresh = np.flatnonzero(~known)
    _, example = np.unique(prints[fresh], return_index=True)
    example = fresh[example]
    # Words of like length go together, few enough to stay in the processor's cache.
    example = example[np.argsort(length[example], kind="stable")]
    for k in range(0, len(example), WORDS):
        own = example[k:k + WORDS]
        cache.add(prints[own], *_lattice(vocabulary, raw, cut[own], length[own]))
    if len(example):
        which = cache.find(prints)[1]
    counts = cache.counts[which]
    out = cache.ids[_ragged(cache.places[which], counts)]
    owner = np.searchsorted(begins, cut, side="right") - 1
    return out, np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64)


def _encode(shared):
    def run(batches):
        cache = Encoded()
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            for part in groups([len(t or b"") for t in texts], GROUP):
                if len(cache.prints) > KNOWN:
                    cache = Encoded()
                ids, counts = encode_texts(shared.value, [t or b"" for t in texts[part]], cache)
                bounds = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                missing = pa.array([t is None for t in texts[part]])
                lists = pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()), mask=missing)
                yield pa.RecordBatch.from_arrays(
                    [lists, *(c[part.start:part.stop] for c in batch.columns[1:])],
                    ["ids", *batch.schema.names[1:]])
    return run


def _decode(shared):
    def run(batches):
        pieces = shared.value.text
        for batch in batches:
            texts = [None if ids is None else b"".join(map(pieces.__getitem__, ids.tolist()))[1:]
                     for ids in batch.column(0).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), *batch.columns[1:]],
                                             ["text", *batch.schema.names[1:]])
    return run


def _apply(rows: DataFrame, column: str, make, vocabulary: Vocabulary, name: str, kind: str) -> DataFrame:
    others = [c for c in rows.columns if c not in (column, name)]
    inner = rows.select(F.col(f"`{column}`").alias("value"),
                        *[F.col(f"`{c}`").alias(f"in{i}") for i, c in enumerate(others)])
    schema = ", ".join([f"{'ids' if name == 'ids' else 'text'} {kind}", *(
        f"in{i} {inner.schema[f'in{i}'].dataType.simpleString()}" for i in range(len(others)))])
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    made = inner.mapInArrow(make(shared), schema)
    return made.select(*[F.col(f"in{i}").alias(c) for i, c in enumerate(others)],
                       F.col(made.columns[0]).alias(name))


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Replace the ``text`` column by ``ids``, the array of its piece ids.

    A null text has null ids; an empty one has the piece of the space that
    every text gets in front.  The other columns stay; one called ``ids`` is
    replaced.
    """
    rows = docs.withColumn(text, F.col(text).cast("string"))
    return _apply(rows, text, _encode, vocabulary, "ids", "array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Replace the ``ids`` column by the text it encodes; see ``encode``."""
    return _apply(encoded, "ids", _decode, vocabulary, text, "string")
