"""Supports of itemsets that follow a growing history without mining it anew.

Besides the frequent sets, the supports of those somewhat below the threshold
are kept.  When some baskets change, the listed sets gain and lose only what
these baskets hold.  A set that was not listed can only have become frequent if
many of the changed baskets hold it, so these alone are mined for new sets.
Each update uses up a little of the room below the threshold; when none is left,
all baskets are mined again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.baskets import support_count
from shelfwise.operators.itemsets import basket_total, count_support, levelwise
from shelfwise.session import materialize

# Share of the threshold from which supports are kept.
KEPT = 0.8


@dataclass
class Supports:
    """``sets`` (``itemset, size, support``) has every set of two or more items
    that ``complete_from`` baskets hold, and may have others; the support is
    exact.  Sets held by ``min_count`` baskets are frequent."""

    sets: DataFrame
    complete_from: int
    min_count: int

    def frequent(self) -> DataFrame:
        return self.sets.where(F.col("support") >= self.min_count)


def _threshold(bi: DataFrame, fraction: float) -> int:
    return max(1, support_count(basket_total(bi), fraction))


def mined_supports(bi: DataFrame, fraction: float) -> Supports:
    """Mine all baskets (``basket_id, item``, distinct)."""
    min_count = _threshold(bi, fraction)
    start = max(1, int(KEPT * min_count))
    return Supports(levelwise(bi, min_count=start, min_size=2), start, min_count)


def updated_supports(old: Supports, before: DataFrame, after: DataFrame, changed: DataFrame,
                     fraction: float) -> Supports:
    """The supports over ``after``, from those over ``before``.

    ``changed`` has the ``basket_id`` of every basket that differs between the
    two, and may have others.
    """
    changed = materialize(changed.select("basket_id").distinct())
    lost, gained = (materialize(bi.join(changed, "basket_id", "left_semi")) for bi in (before, after))
    # An unlisted set was in fewer than complete_from baskets.  Unless ``enough``
    # changed ones hold it now, it is still in fewer than the new bound.
    enough = _threshold(gained, fraction)
    complete_from, min_count = old.complete_from - 1 + enough, _threshold(after, fraction)
    if complete_from > min_count:
        return mined_supports(after, fraction)
    risen = materialize(levelwise(gained, min_count=enough, min_size=2).join(old.sets, "itemset", "left_anti"))
    minus, plus = (count_support(bi, old.sets).select("itemset", F.col("support").alias(name))
                   for bi, name in ((lost, "minus"), (gained, "plus")))
    sets = old.sets.join(minus, "itemset", "left").join(plus, "itemset", "left").select(
        "itemset", "size", (F.col("support") - F.coalesce("minus", F.lit(0)) + F.coalesce("plus", F.lit(0)))
        .alias("support"))
    if not risen.isEmpty():
        sets = sets.unionByName(count_support(after, risen))
    return Supports(sets, complete_from, min_count)


def _exact(listed: DataFrame, sets: DataFrame, bi: DataFrame, name: str) -> DataFrame:
    """``itemset, <name>``: the support of each listed set, counted where ``sets`` lacks it."""
    known = listed.join(sets.select("itemset", F.col("support").alias(name)), "itemset", "left")
    unknown = materialize(known.where(F.col(name).isNull()).select("itemset"))
    if unknown.isEmpty():
        return known
    counted = count_support(bi, unknown).select("itemset", F.col("support").alias("counted"))
    return known.join(counted, "itemset", "left").select("itemset", F.coalesce(name, "counted", F.lit(0)).alias(name))


def itemset_changes(old: Supports, new: Supports, before: DataFrame, after: DataFrame) -> DataFrame:
    """Every set that was frequent, is frequent or both: ``itemset, size,
    support_before, support_after, change`` ('new', 'gone' or 'kept')."""
    listed = materialize(old.frequent().select("itemset").union(new.frequent().select("itemset")).distinct())
    was = F.col("support_before") >= old.min_count
    now = F.col("support_after") >= new.min_count
    return (_exact(listed, old.sets, before, "support_before")
            .join(_exact(listed, new.sets, after, "support_after"), "itemset")
            .select("itemset", F.size("itemset").alias("size"), "support_before", "support_after",
                    F.when(was & now, "kept").when(now, "new").otherwise("gone").alias("change")))
