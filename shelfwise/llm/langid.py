"""Language identification by prediction by partial matching over bytes.

Every language has a tree of byte contexts up to ``ORDER`` long with the
counts of the bytes that followed.  A byte is coded in the longest context
that knows it; each context that does not adds the cost of an escape (method
C).  The language that codes a text in the fewest bits is the prediction.

The counts are frozen after training, so the cost of each byte in each context
is worked out once, in one table that all languages share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.wordhash import groups

ORDER = 3
# Labelled texts that a language is learned from, about; it is enough for the
# counts to settle, and it bounds the model's size together with CONTEXTS.
SAMPLE = 2000
# Contexts that each language's tree keeps, the most frequent first.
CONTEXTS = 8_000
# Bytes of text scored at a time; every byte takes a row of costs.
GROUP = 1 << 18
UNKNOWN = "und"


@dataclass
class Model:
    """Frozen context trees of all languages, as one automaton."""

    languages: list[str]
    symbol: np.ndarray  # byte -> column of the tables; 0 ends a text
    step: np.ndarray    # context, column -> context after that byte
    bits: np.ndarray    # context * columns + column -> bits in each language


def _count(batches):
    """(lang, text) to counts of byte runs, the first byte highest."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for lang in sorted(set(langs)):
            own = [t for t, x in zip(texts, langs) if x == lang]
            for part in groups([len(t) for t in own]):
                raw = np.frombuffer(b"\0" + b"\0".join(own[part]) + b"\0", np.uint8).astype(np.int64)
                for size in range(1, ORDER + 2):
                    run, clean = np.zeros(len(raw) - size + 1, np.int64), True
                    for j in range(size):
                        piece = raw[j:len(raw) - size + 1 + j]
                        run, clean = run * 256 + piece, clean & (piece > 0)
                    run, n = np.unique(run[clean], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(run), pa.string()),
                         pa.array(np.full(len(run), size, np.int32)), pa.array(run), pa.array(n)],
                        ["lang", "size", "run", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Learn the languages of ``labelled`` from about SAMPLE texts of each.

    Rows without text or language are ignored.  The sample is drawn by a hash
    of the text, so the same rows always give the same model.
    """
    rows = labelled.select(F.col(lang).cast("string").alias("lang"),
                           F.col(text).cast("string").alias("text")).dropna().where("text != ''")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, SAMPLE / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)
    counts = (rows.where(drawn).mapInArrow(_count, "lang string, size int, run bigint, n bigint")
              .groupBy("lang", "size", "run").agg(F.sum("n").alias("n")).toArrow())
    return _freeze(sorted(sizes), *(counts.column(c).to_numpy() for c in ("lang", "size", "run", "n")))


def _freeze(languages: list[str], lang, size, run, n) -> Model:
    language = np.searchsorted(np.array(languages, object), lang) if languages else lang
    seen = np.unique(run[size == 1]).astype(np.int64)
    symbol = np.full(256, len(seen) + 1, np.int64)
    symbol[seen], symbol[0] = np.arange(1, len(seen) + 1), 0
    columns = len(seen) + 2
    # The contexts, shorter ones first; a context's tail is always kept with it.
    keys, where = np.unique(np.stack([size - 1, run >> 8], 1), axis=0, return_inverse=True) \
        if len(run) else (np.zeros((1, 2), np.int64), run)
    kept = [np.zeros(1, np.int64)]
    for own in range(len(languages)):
        total = np.bincount(where.ravel(), weights=n * (language == own), minlength=len(keys))
        kept.append(np.lexsort((keys[:, 0], -total))[:min(CONTEXTS, np.count_nonzero(total))])
    kept = np.unique(np.concatenate(kept))
    index = {(int(a), int(b)): i for i, (a, b) in enumerate(keys[kept])}
    place = np.full(len(keys), -1)
    place[kept] = np.arange(len(kept))
    context = place[where.ravel()] if len(run) else run
    use = context >= 0
    counts = np.zeros((len(kept), columns, len(languages)), np.float32)
    counts[context[use], symbol[run[use] & 255], language[use].astype(int)] = n[use]

    step = np.zeros((len(kept), columns), np.int32)
    chance = np.full((len(kept), columns, len(languages)), 1 / 256, np.float32)
    for (length, key), i in index.items():
        tail = index[length - 1, key & ((1 << 8 * (length - 1)) - 1)] if length else 0
        if length:
            step[i], chance[i] = step[tail], chance[tail]
        if length < ORDER:
            for byte in seen:
                step[i, symbol[byte]] = index.get((length + 1, (key << 8) + int(byte)), step[i, symbol[byte]])
        sums, kinds = counts[i].sum(0), (counts[i] > 0).sum(0)
        whole = np.maximum(sums + kinds, 1)
        escape = np.where(sums > 0, kinds / whole, 1)
        chance[i] = np.where(counts[i] > 0, counts[i] / whole, escape * chance[i])
    bits = -np.log2(chance)
    bits[:, 0] = 0
    return Model(languages, symbol, step, bits.reshape(-1, bits.shape[2]) if languages else bits)


def code_lengths(model: Model, texts: list[bytes]) -> np.ndarray:
    """Bits that each language needs for each text."""
    column = model.symbol[np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)]
    width = model.step.shape[1]
    state = np.zeros(len(column), np.int64)
    flat = model.step.ravel()
    for back in range(ORDER, 0, -1):
        state[back:] = flat[state[back:] * width + column[:-back]]
    cost = model.bits[state * width + column]
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return np.add.reduceat(cost, starts, axis=0, dtype=np.float64)


def _predict(shared, kept: slice):
    def run(batches):
        model = shared.value
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for part in groups([len(t or b"") for t in texts], GROUP):
                # A text without letters is scored as an empty one and renamed later.
                own = [t if t and known else b"" for t, known in zip(
                    texts[part], batch.column(2)[part.start:part.stop].to_pylist())]
                bits = code_lengths(model, own)
                yield pa.RecordBatch.from_arrays(
                    [*(c[part.start:part.stop] for c in batch.columns[kept]),
                     pa.array([model.languages[i] for i in bits.argmin(1)], pa.string()),
                     pa.array(1 / np.exp2(bits.min(1)[:, None] - bits).sum(1)),
                     pa.array(bits.min(1) / np.maximum(1, list(map(len, own))))],
                    [*batch.schema.names[kept], "lang_pred", "score", "bits_per_byte"])
    return run


def has_letter(text: str):
    """Whether a text has any letter; null for a null text."""
    return F.col(text).cast("string").rlike(r"\p{L}")


def _identified(docs: DataFrame, model: Model, key, text: str, keep_text: bool) -> DataFrame:
    """``key``, the text if wanted, and the prediction with its score and rate."""
    rows = docs.select(key.alias("key"), F.col(text).cast("string").alias("text"),
                       F.coalesce(has_letter(text), F.lit(False)).alias("known"))
    kept = rows.columns[:1 + keep_text]
    if not model.languages:
        return rows.selectExpr(*kept, f"'{UNKNOWN}' lang_pred", "0D score", "cast(null as double) bits_per_byte")
    schema = T.StructType(rows.schema.fields[:1 + keep_text] + [
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("bits_per_byte", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = F.col("bits_per_byte") > 0
    return rows.mapInArrow(_predict(shared, slice(1 + keep_text)), schema).select(
        *kept, F.when(found, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(found, F.col("score")).otherwise(0.0).alias("score"),
        F.when(found, F.col("bits_per_byte")).alias("bits_per_byte"))


def identify(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every text from its text alone.

    Returns ``doc_id, lang_pred, score, bits_per_byte`` for each row of
    ``docs``.  ``score`` is the posterior probability of the prediction when
    all languages are equally likely; equal code lengths go to the first
    language by name.  A text that is null, has no letter, or meets a model
    without languages is ``und`` with score 0 and no bits.
    """
    return _identified(docs, model, F.col(doc_id), text, False).withColumnRenamed("key", doc_id)


def in_languages(docs: DataFrame, model: Model, languages: list[str] | None = None, least: float = 0.0,
                 text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages`` (any, if None),
    predicted with a score of ``least`` or more.  All columns stay as they are."""
    others = [c for c in docs.columns if c != text]
    # The other columns travel under names of their own, so none can clash.
    packed = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    found = _identified(docs, model, packed, text, True).where(F.col("score") >= least)
    found = found.where(F.col("lang_pred") != UNKNOWN if languages is None else F.col("lang_pred").isin(languages))
    return found.select(*[F.col("text").alias(c) if c == text else F.col(f"key.c{others.index(c)}").alias(c)
                          for c in docs.columns])
