"""Would suggestions have foreseen what shoppers bought next?

Suggestions are made from purchases before a day and judged by the products
that the same shoppers bought for the first time from that day on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.baskets import basket_items
from shelfwise.operators.itemsets import frequent_itemsets
from shelfwise.operators.recommend import pairs_from_itemsets, recommend
from shelfwise.operators.sequence import dense_positions
from shelfwise.session import materialize


def best_sellers(held: DataFrame, sales: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-selling items that each holder lacks: ``basket_id, product_id``.

    ``sales`` has ``item, sold``; ties go to the smaller item.  Of the first
    ``h + k`` items a holder of ``h`` lacks at least ``k``, so no more are
    looked at.
    """
    ranked = dense_positions(sales, [F.desc("sold"), F.asc("item")], out="place").select("item", "place")
    sizes = held.groupBy("basket_id").agg(F.count("*").alias("h"))
    near = sizes.select("basket_id", F.explode(F.sequence(F.lit(0), F.col("h") + (k - 1))).alias("place"))
    lacking = near.join(ranked, "place").join(held, ["basket_id", "item"], "left_anti")
    order = Window.partitionBy("basket_id").orderBy("place")
    return (lacking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("basket_id", F.col("item").alias("product_id")))


def backtest(purchases: DataFrame, day: float, k: int, min_support: float) -> DataFrame:
    """Compare frequent pairs with best-sellers as suggestions, one row each.

    ``purchases`` has ``customer_id, product_id, day_offset``.  Judged are the
    shoppers with products from before ``day`` and new ones since.  Rates are
    null where there is nothing to divide by.
    """
    past = purchases.where(F.col("day_offset") < day)
    bought = materialize(basket_items(past, "customer_id", "product_id"))
    later = basket_items(purchases.where(F.col("day_offset") >= day), "customer_id", "product_id")
    new = materialize(later.join(bought, ["basket_id", "item"], "left_anti")
                      .join(bought, "basket_id", "left_semi"))
    held = bought.join(new, "basket_id", "left_semi")
    pairs = pairs_from_itemsets(frequent_itemsets(bought, min_support=min_support, max_size=2))
    sales = past.where("product_id is not null").groupBy(F.col("product_id").alias("item")).agg(
        F.count("*").alias("sold"))
    suggested = recommend(held, "basket_id", pairs, k).select(
        F.lit("bought_together").alias("method"), "basket_id", "product_id").unionByName(
        best_sellers(held, sales, k).withColumn("method", F.lit("popular")))
    per_shopper = (suggested.join(new.select("basket_id", F.col("item").alias("product_id"),
                                             F.lit(1).alias("hit")), ["basket_id", "product_id"], "left")
                   .groupBy("method", "basket_id").agg(F.count("*").alias("n"), F.count("hit").alias("hits")))
    totals = per_shopper.groupBy("method").agg(F.sum("n").alias("suggestions"), F.sum("hits").alias("hits"),
                                               F.count_if(F.col("hits") > 0).alias("shoppers_hit"))
    methods = purchases.sparkSession.createDataFrame([("bought_together",), ("popular",)], "method string")
    shoppers = F.lit(new.select("basket_id").distinct().count()).cast("bigint").alias("shoppers")
    counts = methods.join(totals, "method", "left").fillna(0).select(
        "method", shoppers, "suggestions", "hits", "shoppers_hit")
    return counts.select("*", F.try_divide("hits", "suggestions").alias("precision"),
                         F.try_divide("shoppers_hit", "shoppers").alias("hit_rate"))
