"""Frequent itemset mining.

Support of an itemset is the number of baskets holding all of its items.
Four methods give the same exact answer:

``levelwise`` (default)
    Apriori as one DataFrame job per level.  Level 1 counts baskets per
    item.  Every frequent k-set found in a basket carries the basket's larger
    items that may extend it, so level k+1 explodes them without a join on
    the basket, counts the extensions with a partial aggregate and keeps those
    at or above the threshold.  Only sets that can still grow are carried on,
    and each level is written to the shared work folder to cut lineage.  Group keys
    (``by``: a file, a store) ride along in every join and grouping key, so
    many independent minings run as one job without a driver loop, each
    with its own threshold.
``depthfirst``
    For low thresholds, where the sets far outnumber the purchases.  Baskets
    are dealt out by the pairs of items in them, and every task grows its pairs
    to all larger sets, which leave it as they are found.  No level is stored,
    and group keys (``by``) ride along.  A task holds the baskets of a batch of
    pairs, so this suits groups like landing files.
``fpgrowth``
    Spark ML's parallel FP-growth (no group keys).
``son``
    The two-pass partitioned method: mine chunks of baskets in memory at a
    proportionally lowered threshold (a superset of the answer), merge the
    candidates, then count each candidate exactly over all baskets.

Inputs are basket-item rows ``(by..., basket_id, item)``, distinct; see
:func:`shelfwise.operators.baskets.basket_items`.  Outputs are
``by..., itemset ARRAY<T>, size INT, support BIGINT`` with sorted itemsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.baskets import basket_items, support_count, support_count_col
from shelfwise.session import materialize

METHODS = ("levelwise", "depthfirst", "fpgrowth", "son")
# Levels between writes of the per-basket occurrence table.
OCC_CHECKPOINT_EVERY = 2


# ---------------------------------------------------------------- thresholds
def with_min_count(bi: DataFrame, by: Sequence[str], min_count: int | None = None,
                   min_support: float | None = None) -> tuple[DataFrame, int | None]:
    """Attach the support threshold.

    Without groups the threshold is a scalar (one count of baskets); with
    groups every basket-item row carries its group's ``min_count`` so later
    levels filter without another join.
    """
    if (min_count is None) == (min_support is None):
        raise ValueError("give exactly one of min_count and min_support")
    if not by:
        if min_count is None:
            min_count = support_count(basket_total(bi), min_support)
        return bi, int(min_count)
    if min_count is not None:
        return bi.withColumn("min_count", F.lit(int(min_count)).cast("bigint")), None
    sizes = bi.groupBy(*by).agg(support_count_col(F.count_distinct("basket_id"),
                                                  min_support).alias("min_count"))
    return bi.join(sizes, list(by)), None


def basket_total(bi: DataFrame) -> int:
    """Number of distinct baskets.  Written as a distinct over the basket key
    so the optimizer folds it into one aggregate over the source rows."""
    return bi.select("basket_id").distinct().count()


def _frequent(counts: DataFrame, scalar: int | None) -> DataFrame:
    bar = F.lit(scalar) if scalar is not None else F.col("min_count")
    return counts.where(F.col("support") >= bar)


def _empty_result(bi: DataFrame, by: Sequence[str]) -> DataFrame:
    item_type = bi.schema["item"].dataType
    spark = bi.sparkSession
    fields = [bi.schema[c] for c in by] + [
        T.StructField("itemset", T.ArrayType(item_type, False), False),
        T.StructField("size", T.IntegerType(), False),
        T.StructField("support", T.LongType(), False)]
    return spark.createDataFrame([], T.StructType(fields))


# ---------------------------------------------------------------- levelwise
def _extended(occ: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each basket's sets, grown by each item of ``rest``; the larger ones stay."""
    return (occ.select(*keep, "itemset", "rest", F.posexplode("rest").alias("at", "item"))
            .select(*keep, F.concat("itemset", F.array("item")).alias("itemset"),
                    F.expr("slice(rest, at + 2, size(rest))").alias("rest")))


def levelwise(bi: DataFrame, by: Sequence[str] = (), min_count: int | None = None,
              min_support: float | None = None, min_size: int = 1,
              max_size: int | None = None) -> DataFrame:
    """All itemsets with ``min_size <= size <= max_size`` (no cap when None)
    and support at or above the threshold, found level by level."""
    by = list(by)
    # Written once: thresholds, item counts and frequent items all read it.
    bi, scalar = with_min_count(materialize(bi), by, min_count, min_support)
    carry = [] if scalar is not None else ["min_count"]
    if scalar is not None and scalar < 1:
        scalar = 1

    level = materialize(_frequent(
        bi.groupBy(*by, "item", *carry).agg(F.count(F.lit(1)).cast("bigint").alias("support")),
        scalar).select(*by, F.array("item").alias("itemset"), "support"))
    levels = [level]
    if max_size is None or max_size > 1:
        items = bi.join(level.select(*by, F.get("itemset", 0).alias("item")), by + ["item"], "left_semi")
        occ = (items.groupBy(*by, "basket_id", *carry).agg(F.sort_array(F.collect_list("item")).alias("rest"))
               .select(*by, *carry, F.array().cast(level.schema["itemset"].dataType).alias("itemset"), "rest"))
        # Spread out, as the sets of a wide basket multiply from here on.
        occ = materialize(_extended(occ, by + carry).where(F.size("rest") > 0).hint("rebalance"))
    k = 1
    while (max_size is None or k < max_size) and not level.isEmpty():
        ext = _extended(occ, by + carry)
        counted = ext.groupBy(*by, "itemset", *carry).agg(
            F.count(F.lit(1)).cast("bigint").alias("support"))
        level = materialize(_frequent(counted, scalar).select(*by, "itemset", "support"))
        k += 1
        levels.append(level)
        # A set can grow only by items that were frequent with its first k - 1.
        last = F.element_at("itemset", -1)
        growth = (level.groupBy(*by, F.slice("itemset", 1, k - 1).alias("head"))
                  .agg(F.sort_array(F.collect_list(last)).alias("tails"))
                  .select(*by, "head", "tails", F.posexplode("tails").alias("at", "tail"))
                  .where(F.col("at") + 1 < F.size("tails"))
                  .select(*by, F.concat("head", F.array("tail")).alias("itemset"),
                          F.expr("slice(tails, at + 2, size(tails))").alias("next")))
        occ = (ext.join(growth, by + ["itemset"])
               .select(*by, *carry, "itemset", F.array_intersect("rest", "next").alias("rest"))
               .where(F.size("rest") > 0))
        if k % OCC_CHECKPOINT_EVERY == 0:
            # Written every other level: between writes the occurrences are
            # rebuilt from the last written ones, so lineage stays short.
            occ = materialize(occ)
    result = levels[0]
    for more in levels[1:]:
        result = result.unionByName(more)
    result = result.select(*by, "itemset", F.size("itemset").alias("size"),
                           F.col("support").cast("bigint").alias("support"))
    if min_size > 1:
        result = result.where(F.col("size") >= min_size)
    if max_size is not None:
        result = result.where(F.col("size") <= max_size)
    return result


# ---------------------------------------------------------------- depthfirst
# Items of baskets that are looked at together: bounds one step's memory.
GROWN_TOGETHER = 250_000
# Optional items whose choices are listed together, so 4,096 sets at a time.
LISTED_TOGETHER = 12


def _places(at: np.ndarray, stop: np.ndarray):
    """All places from ``at[r]`` to ``stop[r]``, and the ``r`` of each."""
    width = stop - at
    row = np.repeat(np.arange(len(at)), width)
    return row, np.arange(len(row)) + np.repeat(at - np.cumsum(width) + width, width)


def _blocks(sets: np.ndarray, head: np.ndarray, owner: np.ndarray, at: np.ndarray, stop: np.ndarray):
    """Cut sets into blocks.  A set stays with all of its baskets."""
    longer = at < stop
    owner, at, stop = owner[longer], at[longer], stop[longer]
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    block = np.cumsum(stop - at)[begins] // GROWN_TOGETHER
    cuts = [*begins[np.flatnonzero(np.diff(block, prepend=-1))], len(owner)]
    for a, b in zip(cuts, cuts[1:]):
        low, high = owner[a], owner[b - 1] + 1
        yield sets[low:high], head[low:high], owner[a:b] - low, at[a:b], stop[a:b]


def _grow(heads: np.ndarray, need: np.ndarray, owner: np.ndarray, items: np.ndarray,
          at: np.ndarray, stop: np.ndarray, max_size: int | None):
    """Yield (sets, their heads' numbers, supports) for all sets that ``heads`` grow to.

    Row ``r`` is a basket of head ``owner[r]``, which may add the items from
    place ``at[r]`` to ``stop[r]``.  Sets are grown in blocks, the newest first,
    so few wait at a time.
    """
    kinds = int(items.max(initial=0)) + 1
    stack = list(_blocks(heads, np.arange(len(heads)), owner, at, stop))
    while stack:
        sets, head, owner, at, stop = stack.pop()
        if sets.shape[1] == max_size:
            continue
        row, place = _places(at, stop)
        grown = owner[row] * kinds + items[place]
        order = np.argsort(grown)
        first = np.flatnonzero(np.diff(grown[order], prepend=-1))
        support = np.diff(first, append=len(order))
        parent, item = np.divmod(grown[order[first]], kinds)
        frequent = support >= need[head[parent]]
        kept = order[np.repeat(frequent, support)]
        parent, item, support = parent[frequent], item[frequent], support[frequent]
        if len(parent):
            sets, head = np.column_stack([sets[parent], item]), head[parent]
            yield sets, head, support
            stack.extend(_blocks(sets, head, np.repeat(np.arange(len(sets)), support),
                                 place[kept] + 1, stop[row[kept]]))


def _shared_blocks(sets: np.ndarray, head: np.ndarray, support: np.ndarray, having: np.ndarray,
                   optional: np.ndarray, owner: np.ndarray, items: np.ndarray, at: np.ndarray, stop: np.ndarray):
    """Like :func:`_blocks`, with all that :func:`_grow_shared` knows of a set."""
    work = np.cumsum(np.bincount(owner, stop - at, len(sets)) + 1)
    cuts = [*np.flatnonzero(np.diff(work // GROWN_TOGETHER, prepend=-1)), len(sets)]
    for a, b in zip(cuts, cuts[1:]):
        more, rows = (slice(*np.searchsorted(of, (a, b))) for of in (having, owner))
        yield (sets[a:b], head[a:b], support[a:b], having[more] - a, optional[more],
               owner[rows] - a, items, at[rows], stop[rows])


def _grow_shared(heads: np.ndarray, support: np.ndarray, need: np.ndarray, owner: np.ndarray, items: np.ndarray,
                 at: np.ndarray, stop: np.ndarray):
    """Yield (sets, their heads' numbers, supports, having, optional) for ``heads`` and all they grow to.

    Baskets are given as in :func:`_grow`.  Items that all baskets of a set hold
    do not grow it: set ``having[i]`` may also take ``optional[i]``, at the same
    support.
    """
    kinds = int(items.max(initial=0)) + 1
    none = np.empty(0, np.int64)
    stack = list(_shared_blocks(heads, np.arange(len(heads)), support, none, none, owner, items, at, stop))
    while stack:
        sets, head, support, having, optional, owner, items, at, stop = stack.pop()
        row, place = _places(at, stop)
        grown, which, count = np.unique(owner[row] * kinds + items[place], return_inverse=True, return_counts=True)
        parent, item = np.divmod(grown, kinds)
        always = count == support[parent]
        having, optional = np.append(having, parent[always]), np.append(optional, item[always])
        order = np.argsort(having, kind="stable")
        having, optional = having[order], optional[order]
        yield sets, head, support, having, optional

        grows = (count >= need[head[parent]]) & ~always
        parent = parent[grows]
        if len(parent):
            kept = grows[which]
            row, child = row[kept], (np.cumsum(grows) - 1)[which[kept]]
            order = np.argsort(child, kind="stable")
            order = order[order + 1 < np.searchsorted(row, row[order], "right")]
            begins = np.searchsorted(having, np.arange(len(sets) + 1))
            heirs, inherited = _places(begins[parent], begins[parent + 1])
            stack.extend(_shared_blocks(
                np.column_stack([sets[parent], item[grows]]), head[parent], count[grows], heirs, optional[inherited],
                child[order], items[place[kept]], order + 1, np.searchsorted(row, row[order], "right")))


def depthfirst(bi: DataFrame, by: Sequence[str] = (), min_count: int | None = None,
               min_support: float | None = None, min_size: int = 1,
               max_size: int | None = None, listed: bool = True) -> DataFrame:
    """The sets of :func:`levelwise`, grown inside tasks and never stored.

    With ``listed=False``, sets of the same baskets share a row, which has one
    more column, ``optional``: ``itemset`` with any choice of these items is a
    frequent set of this support.  Every set is in exactly one row, and
    :func:`list_itemsets` gives each its own.  A few baskets that have 25 items in
    common hold 33 million sets, which are a handful of such rows.
    """
    if not listed and (min_size > 2 or max_size is not None):
        raise ValueError("rows of several sets have no largest size, and begin at one or two items")
    by = list(by)
    bi, scalar = with_min_count(materialize(bi), by, min_count, min_support)
    if scalar is not None:
        bi = bi.withColumn("min_count", F.lit(scalar).cast("bigint"))
    bi = bi.withColumn("min_count", F.greatest("min_count", F.lit(1).cast("bigint")))
    single = (bi.groupBy(*by, "item", "min_count").agg(F.count(F.lit(1)).alias("support"))
              .where("support >= min_count"))
    itemset, size, support = _empty_result(bi, ()).schema.fields
    found = T.StructType([*(bi.schema[c] for c in by), itemset,
                          T.StructField("optional", itemset.dataType, False), size, support])
    none = F.array().cast(itemset.dataType)
    result = single.select(*by, F.array("item").alias("itemset"), none.alias("optional"), F.lit(1).alias("size"),
                           "support")
    if max_size is not None and max_size < 2:
        return result.drop("optional").where(F.lit(min_size <= 1 <= max_size))

    # Rare items first: the common ones, which are in most sets, then start few.
    baskets = (bi.join(single.select(*by, "item", "support"), by + ["item"])
               .groupBy(*by, "basket_id", "min_count")
               .agg(F.array_sort(F.collect_list(F.struct("support", "item"))).getField("item").alias("rest"))
               .withColumn("itemset", none))
    keep = [*by, "min_count"]
    # A fixed number of tasks, since the work is in the sets and not in the bytes read.
    pairs = (_extended(_extended(baskets, keep), keep).repartition(_tasks(bi), *by, "itemset")
             .groupBy(*keep, "itemset")
             .agg(F.count(F.lit(1)).alias("support"), F.collect_list("rest").alias("rests"))
             .where("support >= min_count"))

    def grow(batches):
        for batch in batches:
            rests = batch.column("rests")
            baskets = rests.flatten()
            items = pa.concat_arrays([batch.column("itemset").flatten(), baskets.flatten()])
            names = items.unique()
            names = names.take(pc.sort_indices(names))
            codes = pc.index_in(items, names).to_numpy().astype(np.int64)
            heads, codes = codes[:2 * len(batch)].reshape(-1, 2), codes[2 * len(batch):]
            width = pc.list_value_length(baskets).to_numpy().astype(np.int64)
            stop, owner = np.cumsum(width), pc.list_parent_indices(rests).to_numpy()
            support, need = batch.column("support").to_numpy(), batch.column("min_count").to_numpy()
            if max_size is None:
                grown = _grow_shared(heads, support, need, owner, codes, stop - width, stop)
            else:
                # Not every choice of optional items would be small enough.
                alone = np.empty(0, np.int64)
                grown = ((*sets, alone, alone) for sets in chain(
                    [(heads, np.arange(len(heads)), support)],
                    _grow(heads, need, owner, codes, stop - width, stop, max_size)))
            for sets, head, support, having, optional in grown:
                size = sets.shape[1]
                ends = pa.array(np.arange(len(sets) + 1) * size, pa.int32())
                more = pa.array(np.searchsorted(having, np.arange(len(sets) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(head)) for c in by),
                     pa.ListArray.from_arrays(ends, names.take(pa.array(np.sort(sets).ravel()))),
                     pa.ListArray.from_arrays(more, names.take(pa.array(optional))),
                     pa.array(np.full(len(sets), size, np.int32)), pa.array(support, pa.int64())],
                    names=found.names)

    larger = pairs.mapInArrow(grow, found)
    result = larger if min_size > 1 else result.unionByName(larger)
    if not listed:
        return result
    result = list_itemsets(result) if max_size is None else result.drop("optional")
    return result.where(F.col("size") >= min_size) if min_size > 2 else result


def _tasks(df: DataFrame) -> int:
    """Tasks for work that the bytes read say little about."""
    return max(df.sparkSession.sparkContext.defaultParallelism,
               int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _choices(fixed: str, free: str) -> Column:
    """Every choice of the ``free`` items, with the ``fixed`` ones, in order.  Bits of a number choose."""
    return F.expr(f"""transform(sequence(0, shiftleft(1, size({free})) - 1), choice ->
        sort_array(concat({fixed}, filter({free}, (item, i) -> getbit(choice, i) = 1))))""")


def list_itemsets(found: DataFrame) -> DataFrame:
    """A row for each set of rows that hold several (see :func:`depthfirst`).

    Sets are listed as they are read.  Rows of many sets are cut first, and their
    parts shared out among tasks.
    """
    # Rows that were stored without the column hold one set.
    found = found.withColumn("optional", F.coalesce("optional", F.array().cast(found.schema["optional"].dataType)))
    parts = (found.withColumns({"free": F.expr(f"sort_array(slice(optional, 1, {LISTED_TOGETHER}))"),
                                "beyond": F.expr(f"slice(optional, {LISTED_TOGETHER + 1}, size(optional))")})
             .withColumn("itemset", F.explode(_choices("itemset", "beyond")))
             .repartition(_tasks(found)))
    # A set is a choice of its lower items followed by one of its upper items, so
    # that few choices are made and many joined.
    halves = (parts.withColumn("upper", F.expr("filter(itemset, item -> item >= get(free, size(free) div 2))"))
              .withColumns({"lower": F.array_except("itemset", "upper"),
                            "free_lower": F.expr("slice(free, 1, size(free) div 2)"),
                            "free_upper": F.expr("slice(free, size(free) div 2 + 1, size(free))")}))
    rest = [c for c in found.columns if c not in ("itemset", "optional", "size", "support")]
    listed = (halves.select(*rest, "support", _choices("lower", "free_lower").alias("lower"),
                            _choices("upper", "free_upper").alias("upper"))
              .select(*rest, "support", F.explode("lower").alias("lower"), "upper")
              .select(*rest, "support", "lower", F.explode("upper").alias("upper"))
              .select(*rest, "support", F.concat("lower", "upper").alias("itemset")))
    return listed.select(*[F.size("itemset").alias("size") if c == "size" else c
                           for c in found.columns if c != "optional"])


# ---------------------------------------------------------------- fpgrowth
def fpgrowth(bi: DataFrame, min_count: int | None = None, min_support: float | None = None,
             min_size: int = 2, max_size: int | None = None,
             partitions: int | None = None) -> DataFrame:
    """Frequent itemsets with Spark ML's parallel FP-growth.

    FP-growth takes a support fraction and rounds ``fraction * n`` up, so
    the count threshold is passed as ``(min_count - 0.5) / n`` to land
    between two integers.
    """
    from pyspark.ml.fpm import FPGrowth

    bi, scalar = with_min_count(bi, (), min_count, min_support)
    n = basket_total(bi)
    if n == 0 or scalar > n:
        return _empty_result(bi, ())
    scalar = max(scalar, 1)
    baskets = bi.groupBy("basket_id").agg(F.collect_set("item").alias("items"))
    params = {"numPartitions": partitions} if partitions else {}
    model = FPGrowth(itemsCol="items", minSupport=(scalar - 0.5) / n, minConfidence=1.0,
                     **params).fit(baskets)
    result = model.freqItemsets.select(F.sort_array("items").alias("itemset"),
                                       F.size("items").alias("size"),
                                       F.col("freq").cast("bigint").alias("support"))
    result = result.where(F.col("size") >= min_size)
    if max_size is not None:
        result = result.where(F.col("size") <= max_size)
    return result


# ---------------------------------------------------------------- SON
def _local_itemsets(baskets: Sequence[Sequence], threshold: int, max_size: int | None):
    """Every itemset held by ``threshold`` or more baskets of one chunk
    (singletons included).

    The baskets of a set are the bits of one number.  A set grows by the larger
    items that its siblings added, so only the sets on the way to it are kept.
    """
    holding: dict = {}
    for i, basket in enumerate(baskets):
        for item in basket:
            holding.setdefault(item, bytearray(len(baskets) // 8 + 1))[i >> 3] |= 1 << (i & 7)
    bits = ((item, int.from_bytes(holding[item], "little")) for item in sorted(holding))
    stack = [((), [(item, held) for item, held in bits if held.bit_count() >= threshold])]
    while stack:
        head, tails = stack.pop()
        for i, (item, held) in enumerate(tails):
            itemset = (*head, item)
            yield itemset
            if max_size is None or len(itemset) < max_size:
                longer = [(other, both) for other, more in tails[i + 1:]
                          if (both := held & more).bit_count() >= threshold]
                if longer:
                    stack.append((itemset, longer))


# Baskets per chunk of the first pass: bounds one task's memory.
CHUNK_BASKETS = 50000
# Lowest chunk threshold worth mining in memory; below it nearly every subset
# of a basket is a candidate.
MIN_LOCAL_THRESHOLD = 2


def chunk_count(n: int, min_count: int, target_baskets: int = CHUNK_BASKETS,
                parallelism: int = 8) -> int:
    """Chunks for the first pass: never more than ``target_baskets`` baskets
    in one chunk, and spread over ``parallelism`` tasks while the lowered
    threshold stays at eight baskets or more."""
    by_size = max(1, math.ceil(n / target_baskets))
    spread = min(parallelism, max(1, min_count // 8))
    return max(by_size, spread)


def local_candidates(bi: DataFrame, min_count: int, chunks: int,
                     max_size: int | None = None) -> DataFrame:
    """First pass of SON: ``chunk, itemset`` frequent within a chunk of
    baskets at threshold ``ceil(min_count * chunk_baskets / all_baskets)``."""
    item_type = bi.schema["item"].dataType
    n = basket_total(bi)
    grouped = (bi.withColumn("chunk", F.pmod(F.xxhash64("basket_id"), F.lit(chunks)).cast("int"))
               .groupBy("chunk", "basket_id").agg(F.collect_list("item").alias("items")))

    def mine(pdf: pd.DataFrame) -> pd.DataFrame:
        chunk = int(pdf["chunk"].iloc[0])
        threshold = max(1, math.ceil(min_count * len(pdf) / n))
        sets = list(_local_itemsets(pdf["items"], threshold, max_size))
        return pd.DataFrame({"chunk": pd.Series([chunk] * len(sets), dtype="int32"),
                             "itemset": pd.Series(sets, dtype=object)})

    schema = T.StructType([T.StructField("chunk", T.IntegerType()),
                           T.StructField("itemset", T.ArrayType(item_type))])
    return grouped.groupBy("chunk").applyInPandas(mine, schema)


def merge_candidates(*frames: DataFrame) -> DataFrame:
    """Distinct union of candidate itemsets (sorted arrays) from all chunks."""
    merged = frames[0].select("itemset")
    for f in frames[1:]:
        merged = merged.unionByName(f.select("itemset"))
    return merged.where(F.size("itemset") > 0).distinct()


def item_bitmaps(bi: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The baskets of every item as bitmaps: ``by..., chunk, item, baskets``.

    Baskets are numbered, and a chunk is a run of 32,768 numbers, so an item has
    4 KB per chunk however many of its baskets hold it.  The numbers are written
    with the baskets, since a lost task must not number them anew.
    """
    numbered = materialize(bi.groupBy(*by, "basket_id").agg(F.collect_set("item").alias("items"))
                           .select(*by, F.monotonically_increasing_id().alias("number"), "items"))
    return (numbered.select(*by, "number", F.explode("items").alias("item"))
            .groupBy(*by, F.bitmap_bucket_number("number").alias("chunk"), "item")
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("baskets")))


# Chunks of baskets, and candidates, that are counted together: 32 MB of
# bitmaps for 250 items, and few partial sums.
CHUNKS_TOGETHER = 32
CANDIDATES_TOGETHER = 50000


def _held_by(itemsets: Sequence, items: pd.Index, bitmaps: np.ndarray) -> np.ndarray:
    """How many baskets of one chunk hold each itemset.  ``bitmaps`` has a row per
    item and an empty last one, for items that no basket of the chunk holds."""
    sizes = np.array([len(s) for s in itemsets])
    places = items.get_indexer(np.concatenate(itemsets))
    first, counts = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        for rows in np.array_split(alike, len(alike) // 256 + 1):
            both = bitmaps[places[first[rows]]]
            for k in range(1, size):
                both &= bitmaps[places[first[rows] + k]]
            counts[rows] = np.bitwise_count(both).sum(axis=1)
    return counts


def count_support(bi: DataFrame, candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact support of each candidate: baskets holding all its items.

    The bitmaps of a candidate's items are intersected chunk by chunk and the
    bits left over counted.  Blocks of candidates meet groups of chunks, so what
    moves is a copy of the bitmaps per block, which are small, and one partial
    sum per candidate and group.  Candidates in no basket give no row.
    """
    by = list(by)
    cands = materialize(candidates.select(*by, F.sort_array(F.array_distinct("itemset")).alias("itemset"))
                        .where(F.size("itemset") > 0).distinct())
    chunks = materialize(item_bitmaps(bi, by))
    blocks = max(bi.sparkSession.sparkContext.defaultParallelism, math.ceil(cands.count() / CANDIDATES_TOGETHER))
    parts = math.ceil(chunks.select("chunk").distinct().count() / CHUNKS_TOGETHER) or 1

    def count(cands: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(cands), np.int64)
        if len(cands):
            for _, chunk in chunks.groupby("chunk"):
                bitmaps = np.frombuffer(b"".join([*chunk["baskets"], bytes(len(chunk["baskets"].iloc[0]))]), np.uint64)
                total += _held_by(cands["itemset"], pd.Index(chunk["item"]), bitmaps.reshape(len(chunk) + 1, -1))
        return cands[[*by, "itemset"]].assign(support=total)[total > 0]

    keys = [*by, "block", "part"]
    left = cands.select("*", F.pmod(F.xxhash64("itemset"), F.lit(blocks)).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = chunks.select("*", F.pmod(F.xxhash64("chunk"), F.lit(parts)).cast("int").alias("part"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    schema = T.StructType([*cands.schema.fields, T.StructField("support", T.LongType())])
    together = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(count, schema)
    return (together.groupBy(*by, "itemset").agg(F.sum("support").cast("bigint").alias("support"))
            .select(*by, "itemset", F.size("itemset").alias("size"), "support"))


def son(bi: DataFrame, min_count: int | None = None, min_support: float | None = None,
        min_size: int = 2, max_size: int | None = None, chunks: int | None = None) -> DataFrame:
    """Two-pass partitioned mining (local candidates, then an exact recount)."""
    bi = materialize(bi)
    bi, scalar = with_min_count(bi, (), min_count, min_support)
    n = basket_total(bi)
    if n == 0 or scalar > n:
        return _empty_result(bi, ())
    scalar = max(scalar, 1)
    chunks = chunks or chunk_count(n, scalar)
    if chunks > 1 and math.ceil(scalar / chunks) < MIN_LOCAL_THRESHOLD:
        raise ValueError(f"{scalar} of {n} baskets is too low a support for {chunks} chunks: nearly every "
                         "subset of a basket would be a candidate; use fewer chunks or another method")
    cands = materialize(merge_candidates(local_candidates(bi, scalar, chunks, max_size))
                        .where(F.size("itemset") >= min_size))
    result = count_support(bi, cands).where(F.col("support") >= scalar)
    result = result.where(F.col("size") >= min_size)
    if max_size is not None:
        result = result.where(F.col("size") <= max_size)
    return result


# ---------------------------------------------------------------- candidates
def grow_candidates(level: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every distinct set of size k+1 that is the union of two frequent
    k-sets (``level``: ``by..., itemset``), without subset pruning.

    Two k-sets unite into k+1 items exactly when they share k-1 items, so
    each set is keyed by each of its (k-1)-subsets and joined on that key.
    """
    by = list(by)
    keyed = level.select(*by, "itemset", F.posexplode("itemset").alias("pos", "drop"))
    keyed = keyed.select(*by, F.col("drop"), F.filter("itemset", lambda x, i: i != F.col("pos"))
                         .alias("core"))
    a, b = keyed.alias("a"), keyed.alias("b")
    cond = [F.col("a.core") == F.col("b.core"), F.col("a.drop") < F.col("b.drop")]
    cond += [F.col(f"a.{c}") == F.col(f"b.{c}") for c in by]
    return (a.join(b, cond)
            .select(*[F.col(f"a.{c}").alias(c) for c in by],
                    F.array_sort(F.concat(F.col("a.core"),
                                          F.array(F.col("a.drop"), F.col("b.drop")))).alias("itemset"))
            .distinct())


# ---------------------------------------------------------------- front door
def frequent_itemsets(bi: DataFrame, by: Sequence[str] = (), min_count: int | None = None,
                      min_support: float | None = None, min_size: int = 2,
                      max_size: int | None = None, method: str = "levelwise") -> DataFrame:
    """Every itemset of ``min_size`` or more items with exact support at or
    above the threshold (``min_count`` baskets, or ``ceil(min_support * n)``
    of the ``n`` non-empty baskets of each group)."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    if by and method not in ("levelwise", "depthfirst"):
        raise ValueError("grouped mining (by=...) runs level by level or depth first")
    if method == "fpgrowth":
        return fpgrowth(bi, min_count, min_support, min_size, max_size)
    if method == "son":
        return son(bi, min_count, min_support, min_size, max_size)
    grow = depthfirst if method == "depthfirst" else levelwise
    return grow(bi, by, min_count, min_support, min_size, max_size)


def frequent_itemsets_by(df: DataFrame, by: Sequence[str], basket_col: str, item_col: str,
                         min_count: int | None = None, min_support: float | None = None,
                         min_size: int = 2, max_size: int | None = None) -> DataFrame:
    """Frequent itemsets mined separately within each group of ``by`` (a
    landing file, a store): baskets and supports never span groups, and each
    group gets its own threshold.  One job for all groups, no driver loop."""
    bi = basket_items(df, basket_col, item_col, by)
    return levelwise(bi, by, min_count, min_support, min_size, max_size)
