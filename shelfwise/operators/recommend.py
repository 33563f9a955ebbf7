"""Recommendations from frequent pairs.

``also_bought`` lists, for each item, the partners of its frequent pairs by
support.  ``recommend`` scores every item outside a cart (or a live visit)
by the strongest frequent pair linking it to something in the cart and keeps
the top k.  How many pairs are frequent depends on the width of baskets, not on
their number, so the pair table is broadcast to the carts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pair_partners(pairs: DataFrame) -> DataFrame:
    """Both directions of each frequent pair: ``item, other, support``."""
    a = pairs.select(F.col("product_a").alias("item"), F.col("product_b").alias("other"), "support")
    b = pairs.select(F.col("product_b").alias("item"), F.col("product_a").alias("other"), "support")
    return a.unionByName(b)


def pairs_from_itemsets(itemsets: DataFrame) -> DataFrame:
    """``product_a < product_b, support`` from size-2 itemsets."""
    two = itemsets.where(F.col("size") == 2)
    return two.select(F.get("itemset", 0).alias("product_a"),
                      F.get("itemset", 1).alias("product_b"), "support")


def also_bought(pairs: DataFrame, item_out: str = "product_id", k: int | None = None,
                items: DataFrame | None = None) -> DataFrame:
    """``item_out, rank, other, support``: partners ranked by support
    descending, then partner ascending; the first ``k`` when given, and only
    for the items of ``items`` (a one-column frame ``item``) when given."""
    partners = pair_partners(pairs)
    if items is not None:
        partners = partners.join(items.select("item"), "item", "left_semi")
    w = Window.partitionBy("item").orderBy(F.col("support").desc(), F.col("other").asc())
    ranked = partners.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_out), "rank", "other", "support")


def recommend(holdings: DataFrame, key_col: str, pairs: DataFrame, k: int) -> DataFrame:
    """Top ``k`` suggestions per holder (a cart, a visit).

    ``holdings`` has one row per holder and held item (``key_col, item``,
    distinct).  A candidate is an item not held that forms a frequent pair
    with a held item; its score is the highest such support.  Ranked by
    score descending, then item ascending.  Holders without candidates give
    no rows.
    """
    # Whatever precedes a partner in an item's list precedes it among all
    # candidates, so the first k partners not held are all that an item can add.
    partners = pair_partners(pairs).groupBy("item").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("support")).alias("order"), "other"))).alias("partners"))
    held = holdings.groupBy(key_col).agg(F.collect_set("item").alias("items"))
    # Rows without a key do not belong together: nothing else is known to be held.
    known = F.when(F.col(key_col).isNotNull(), F.col("items")).otherwise(F.slice("items", 1, 0))
    cands = (held.select(key_col, known.alias("held"), F.explode("items").alias("item"))
             .join(F.broadcast(partners), "item")
             .select(key_col, F.explode(F.slice(F.filter(
                 "partners", lambda p: ~F.array_contains("held", p["other"])), 1, k)).alias("best"))
             .groupBy(key_col, F.col("best.other").alias("item")).agg((-F.min("best.order")).alias("score")))
    w = Window.partitionBy(key_col).orderBy(F.col("score").desc(), F.col("item").asc())
    return (cands.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(key_col, F.col("rank").cast("int").alias("rank"),
                    F.col("item").alias("product_id"), F.col("score").cast("bigint").alias("score")))


def cart_holdings(carts: DataFrame, key_col: str = "cart_id", items_col: str = "items") -> DataFrame:
    """Distinct non-null items of each cart (``key_col, item``)."""
    return (carts.select(key_col, F.explode_outer(items_col).alias("item"))
            .where(F.col("item").isNotNull()).distinct())


def association_rules(itemsets: DataFrame, baskets: int) -> DataFrame:
    """``antecedent, consequent, support, confidence, lift``: for each itemset
    of two or more, one rule per item, which the others suggest.

    ``itemsets`` holds all frequent sets, single items included, and
    ``baskets`` is the number they were counted over.
    """
    rules = itemsets.where(F.col("size") > 1).select(
        "itemset", "support", F.explode("itemset").alias("consequent"))
    rules = rules.select(F.filter("itemset", lambda x: x != F.col("consequent")).alias("antecedent"),
                         "consequent", "support")
    given = itemsets.select(F.col("itemset").alias("antecedent"), F.col("support").alias("given"))
    alone = itemsets.where(F.col("size") == 1).select(
        F.get("itemset", 0).alias("consequent"), F.col("support").alias("alone"))
    # Products of whole numbers, so both rules of a pair get exactly one lift.
    lift = F.col("support") * F.lit(baskets) / (F.col("given") * F.col("alone"))
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "support",
        (F.col("support") / F.col("given")).alias("confidence"), lift.alias("lift"))
