"""Phrases of a language: words that stand together more than their parts suggest.

Frequent phrases are mined as by Toivonen (1996).  Words are counted first; then
a sample of the texts proposes phrases.  A pass over all texts counts these exactly, together with
their negative border: every phrase whose beginning and end, one word shorter,
were proposed, while it was not.  A phrase of the border that proves frequent
shows that the sample missed something, so what it may be a part of is counted
in another pass, until a pass brings nothing new.

What was proposed is held as a bitmap of fixed size.  Where two phrases share a
bit, more is counted than need be, never less.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.wordhash import byte_table, groups, hash_words, mix

LONGEST = 4
LEAST = 30           # occurrences of a frequent phrase
SAMPLE = 0.25        # share of the texts that propose phrases
# Occurrences in the sample that propose a phrase, well below LEAST * SAMPLE.
PROPOSED = 3
ABSORBED = 80        # per cent of a phrase's occurrences inside a longer one
UNKNOWN = "und"
FILTER_BITS = 26
_TURN = 7            # bits
GROUP = 1 << 20

_BREAKS = b".,;:!?\n\v\f\r"
_END = re.compile(rb"[.,;:!?\n-\r]")
_WORDS = byte_table(lambda b: b not in b" \t" + _BREAKS)
_BREAK = byte_table(lambda b: b in _BREAKS)
# The bits of a bitmap row of Spark's bitmap functions.
_ROW_BITS = 8 * 4096


def _has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _cut(text: bytes):
    """A long text in parts that end at a break, which no phrase reaches across."""
    begin = 0
    while len(text) - begin > GROUP and (at := _END.search(text, begin + GROUP)):
        yield text[begin:at.end()]
        begin = at.end()
    yield text[begin:]


def _turned(keys: np.ndarray) -> np.ndarray:
    return keys << np.uint64(_TURN) | keys >> np.uint64(64 - _TURN)


def _scanned(batches):
    """Arrow batches of (lang, text) to texts, their languages and words, with
    the key of every word and the number of the piece it stands in."""
    for batch in batches:
        cut = [(x, part) for x, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())
               for part in _cut(t)]
        for part in groups([len(t) for _, t in cut], GROUP):
            words = hash_words([t for _, t in cut[part]], _WORDS, b"\n")
            if len(words.hashes):
                langs = [x for x, _ in cut[part]]
                salt = np.array([zlib.crc32(x.encode()) for x in langs], np.uint64) << np.uint64(20)
                piece = np.cumsum(_BREAK[np.frombuffer(words.data, np.uint8)], dtype=np.int32)[words.starts]
                yield langs, words, mix(words.hashes ^ np.repeat(salt, np.diff(words.first))), piece


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of every distinct key, and how often it comes."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order[new], np.diff(np.append(new, len(keys)))


def _count_words(batches):
    for langs, words, keys, _ in _scanned(batches):
        at, count = _distinct(keys)
        owner = np.searchsorted(words.first, at, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[at].view(np.int64)), pa.array([langs[i] for i in owner], pa.string()),
             pa.array([words.data[a:b] for a, b in zip(words.starts[at], words.ends[at])], pa.binary()),
             pa.array(count)], ["key", "lang", "word", "n"])


def _count_phrases(proposed, before, sizes: tuple[int, ...]):
    """Texts to counts of phrases of the given sizes.

    A phrase is counted when its beginning and end are both in the bitmap
    ``proposed`` but not both in ``before``.  Its key is that of its beginning,
    turned by some bits, exclusive-or that of its last word, so either follows
    from the other two.
    """
    def run(batches):
        new, old = (None if x is None else x.value for x in (proposed, before))
        for _, _, words, piece in _scanned(batches):
            shorter = words
            for n in range(2, max(sizes) + 1):
                keys = _turned(shorter[:-1]) ^ words[n - 1:]
                if n in sizes and len(keys):
                    wanted = piece[:len(keys)] == piece[n - 1:]
                    known = _has(new, shorter)
                    wanted &= known[:-1] & known[1:]
                    if old is not None:
                        known = _has(old, shorter)
                        wanted &= ~(known[:-1] & known[1:])
                    at = np.flatnonzero(wanted)
                    if len(at):
                        one, count = _distinct(keys[at])
                        at = at[one]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), n, np.int32)), pa.array(keys[at].view(np.int64)),
                             pa.array(words[at + n - 1].view(np.int64)), pa.array(count)], ["size", "key", "last", "n"])
                shorter = keys
    return run


def _counted(texts: DataFrame, least: int, sizes: tuple[int, ...], proposed: np.ndarray,
             before: np.ndarray | None = None) -> DataFrame:
    """Phrases of these sizes that come ``least`` times; see ``_count_phrases``."""
    shared = [None if x is None else texts.sparkSession.sparkContext.broadcast(x) for x in (proposed, before)]
    rows = texts.mapInArrow(_count_phrases(*shared, sizes), "size int, key bigint, last bigint, n bigint")
    found = stored(rows.groupBy("size", "key", "last").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")
    for x in filter(None, shared):
        x.destroy()
    return found


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of the phrases' keys; at most 2 ** FILTER_BITS, however many there are."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = phrases.groupBy((bit / _ROW_BITS).cast("int").alias("row")).agg(
        F.bitmap_construct_agg(bit % _ROW_BITS).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in rows.toLocalIterator():
        own = np.frombuffer(r.bits, np.uint8)
        out[r.row * _ROW_BITS // 8:][:len(own)] = own
    return out


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST,
                     sample: float = SAMPLE) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``least`` times in a language.

    Returns two tables: ``lang, phrase, size, a`` with exact counts, single words
    included, and ``lang, n`` with the number of all words.  Phrases are words
    joined by single spaces; they do not reach across punctuation or line ends.
    A-Z are lower-cased, null languages are ``und``, and null texts are empty.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    single = stored(texts.mapInArrow(_count_words, "key bigint, lang string, word binary, n bigint")
                    .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "words")
    words = single.groupBy("lang").agg(F.sum("n").alias("n"))
    single = single.where(F.col("n") >= least).select("key", "lang", F.col("word").cast("string").alias("phrase"), "n")

    # The sample's phrases, grown from the frequent words.
    sizes, proposed = tuple(range(2, LONGEST + 1)), _bitmap(single)
    enough = max(1, min(PROPOSED, int(least * sample)))
    for n in sizes[:-1]:
        proposed = proposed | _bitmap(_counted(texts.sample(sample, seed=1), enough, (n,), proposed))

    found, before = _counted(texts, least, sizes, proposed), None
    while True:
        before, proposed = proposed, proposed | _bitmap(found.where(F.col("size") < LONGEST))
        if (before == proposed).all():
            break
        found = found.unionByName(_counted(texts, least, sizes[1:], proposed, before))

    # Put the words of each phrase together, from its beginning and its last word.
    level, out = single, single.select("lang", "phrase", F.lit(1).alias("size"), F.col("n").alias("a"))
    ends = single.select(F.col("key").alias("last"), F.col("phrase").alias("end"))
    turned = F.col("key").bitwiseXOR(F.col("last"))
    head = F.shiftrightunsigned(turned, _TURN).bitwiseOR(F.shiftleft(turned, 64 - _TURN))
    for n in sizes:
        heads = level.select(F.col("key").alias("head"), "lang", "phrase")
        level = stored(found.where(F.col("size") == n).withColumn("head", head).join(heads, "head").join(ends, "last")
                       .select("key", "lang", F.concat_ws(" ", "phrase", "end").alias("phrase"), "n"), "level")
        out = out.unionByName(level.select("lang", "phrase", F.lit(n).alias("size"), F.col("n").alias("a")))
    return stored(out, "frequent"), words


def _joined(first, count):
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = 2000,
                 least: int = LEAST, sample: float = SAMPLE) -> DataFrame:
    """The phrases of two to four words that hold together best in each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  A phrase that occurs
    ``a`` times is cut where its parts, with ``l`` and ``r`` occurrences, explain
    it best; its score is the millionfold share of both that it makes up.  A
    phrase found mostly inside a longer one is left out.  Ranks go by score,
    then ``a``, then the phrase; ``n`` counts the language's words.  Repeated rows
    count as often as they come, and a table without texts has no phrases.
    """
    frequent, words = frequent_phrases(docs, text, lang, least, sample)
    phrases = frequent.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "a", "k", _joined(F.lit(1), F.col("k")).alias("left"),
        _joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as bigint)")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inside = phrases.where("size > 2").select("lang", "a", "words", "size", F.explode(
        F.sequence(F.lit(2), F.col("size") - 1)).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    inside = inside.groupBy("lang", _joined(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    hundredfold = lambda n, name: F.lit(n).cast("decimal(3, 0)") * F.col(name).cast("decimal(20, 0)")
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (hundredfold(100, "longer") < hundredfold(ABSORBED, "a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
