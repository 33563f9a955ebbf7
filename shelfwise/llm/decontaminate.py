"""Benchmark passages inside training documents, found by winnowing.

Every text is a sequence of words.  Among each ``WINDOW`` consecutive hashes
of ``GRAM`` words, the smallest becomes a fingerprint, in documents and
benchmark items alike, so any shared run of ``GRAM + WINDOW - 1`` words has a
shared fingerprint.  A join of the two sets of fingerprints gives alignments
of a document with an item, and each alignment is extended word by word to
all the words that the two share.

Items shorter than such a run are looked up whole: all document positions are
tried for the few lengths that short items have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.wordhash import grams, groups, hash_words

GRAM = 7
WINDOW = 7
RUN = GRAM + WINDOW - 1
# Size of the table of fingerprint bits that lets a document skip fingerprints
# no item has.  It has this size for any benchmark; collisions only let
# through rows that the join then drops.
FILTER_BITS = 20
# A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20

_PRINTS = "array<struct<print:bigint,at:int>>"


def winnow(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and their word positions, for texts laid end to end."""
    g = grams(hashes, GRAM)
    if not len(g):
        return g, np.zeros(0, np.int64)
    top = np.uint64(2 ** 64 - 1)
    owner = np.searchsorted(first, np.arange(len(hashes)), side="right")
    whole = owner[:len(g)] == owner[GRAM - 1:]
    g = np.where(whole, g, top)
    padded = np.concatenate([g, np.full(WINDOW - 1, top)])
    least = padded[:len(g)].copy()
    for j in range(1, WINDOW):
        np.minimum(least, padded[j:j + len(g)], out=least)
    most = least.copy()
    for j in range(1, min(WINDOW, len(g))):
        np.maximum(most[j:], least[:-j], out=most[j:])
    at = np.flatnonzero(whole & (g == most))
    return g[at], at


def _runs(words, lengths: list[int], whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of the given lengths, salted with the length; with
    ``whole`` only of runs that are a text's every word."""
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    owner = np.searchsorted(words.first, np.arange(len(words.hashes)), side="right") - 1
    for n in lengths:
        g = grams(words.hashes, n) ^ np.uint64(n)
        at = np.flatnonzero(owner[:len(g)] == owner[n - 1:]) if len(g) else places[0]
        if whole:
            at = at[np.diff(words.first)[owner[at]] == n]
        found.append(g[at])
        places.append(at)
    return np.concatenate(found), np.concatenate(places)


def _scan(lengths: list[int] | None, wanted: np.ndarray | None):
    """Arrow batches of (key, text) to (key, n_words, words, prints).

    With ``lengths`` None the texts are items: a short one gets the hash of
    itself.  Otherwise they are documents, and only prints whose bit is set in
    ``wanted`` are kept, with the words of the texts that have any.
    """
    def scan(batches):
        for batch in batches:
            keys = batch.column(0)
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for part in groups([len(t or b"") for t in texts]):
                words = hash_words(texts[part])
                prints, at = winnow(words.hashes, words.first)
                counts = np.diff(words.first)
                short = sorted({int(n) for n in counts if 0 < n < RUN}) \
                    if lengths is None else lengths
                more, places = _runs(words, short, whole=lengths is None)
                prints, at = np.concatenate([prints, more]), np.concatenate([at, places])
                if wanted is not None:
                    keep = wanted[prints & np.uint64(len(wanted) - 1)]
                    prints, at = prints[keep], at[keep]
                owner = np.searchsorted(words.first, at, side="right") - 1
                order = np.argsort(owner, kind="stable")
                prints, at, owner = prints[order], at[order], owner[order]
                bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
                hit = np.diff(bounds) > 0
                texts_out = [words.text_of(i) if wanted is None or hit[i] else None
                             for i in range(len(counts))]
                pairs = pa.StructArray.from_arrays(
                    [pa.array(prints.view(np.int64)),
                     pa.array((at - words.first[owner]).astype(np.int32))], ["print", "at"])
                yield pa.RecordBatch.from_arrays(
                    [keys[part.start:part.stop], pa.array(counts.astype(np.int64)),
                     pa.array(texts_out, pa.string()),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pairs)],
                    ["key", "n_words", "words", "prints"])
    return scan


def _extend(batches):
    """(row, words, items) to the hit words and the items of each document."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            doc = row["words"].split(" ")
            hit, found = np.zeros(len(doc), bool), set()
            for item in row["items"]:
                text = item["words"].split(" ")
                need = min(RUN, len(text))
                for shift in item["shifts"]:
                    run = 0
                    for j in range(max(0, -shift), min(len(text), len(doc) - shift) + 1):
                        if j < min(len(text), len(doc) - shift) and text[j] == doc[j + shift]:
                            run += 1
                            continue
                        if run >= need:
                            hit[j + shift - run:j + shift] = True
                            found.add(item["item"])
                        run = 0
            out.append({"row": row["row"], "n_hit": int(hit.sum()), "items": sorted(found - {None})})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("row", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """How much of each document comes from benchmark items.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words
    inside a run of 13 words that an item has too, or inside a whole shorter
    item), ``items`` (ids of those items as sorted strings) and
    ``contaminated`` (at least a twentieth of the words are hit).  A null or
    empty text has no words and is clean; an item without words matches nothing;
    one without an id hits words but is not listed; repeated rows each get their
    own result.  Other columns are ignored.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("key"),
                             F.col(item_text).cast("string").alias("text")).dropna(subset=["text"]).distinct()
    items = stored(items.mapInArrow(
        _scan(None, None), f"key string, n_words bigint, words string, prints {_PRINTS}")
        .where("n_words > 0").withColumn("item_row", F.monotonically_increasing_id()), "items")
    prints = items.select("item_row", F.inline("prints"))
    bits = prints.select(F.expr(f"print & {(1 << FILTER_BITS) - 1}").alias("bit")).distinct()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[[r.bit for r in bits.collect()]] = True
    lengths = [r.n_words for r in items.where(F.col("n_words") < RUN)
               .select("n_words").distinct().collect()]

    id_type = docs.schema[doc_id].dataType.simpleString()
    scanned = stored(docs.select(F.col(doc_id).alias("key"), F.col(text).cast("string").alias("text"))
                     .mapInArrow(_scan(sorted(lengths), wanted),
                                 f"key {id_type}, n_words bigint, words string, prints {_PRINTS}")
                     .withColumn("row", F.monotonically_increasing_id()), "scanned")
    shifts = (scanned.select("row", F.inline("prints"))
              .join(prints.select("item_row", "print", F.col("at").alias("item_at")), "print")
              .groupBy("row", "item_row")
              .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")))
    matches = (shifts.join(items.select("item_row", F.col("key").alias("item"), "words"), "item_row")
               .groupBy("row").agg(F.collect_list(F.struct("item", "words", "shifts")).alias("items")))
    hits = (scanned.where("words is not null").select("row", "words").join(matches, "row")
            .mapInArrow(_extend, "row bigint, n_hit bigint, items array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return (scanned.select("row", "key", "n_words").join(hits, "row", "left")
            .select(F.col("key").alias(doc_id), "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated")))
