"""What is popular: per-product counts against a percentile bar.

Counts are purchase lines per product (repeats included), or distinct
buyers.  The bar is the nearest-rank percentile of the counts in scope
(whole history, a store, a day, a store-day); a product is popular when
strictly above it.  Day ``d`` is ``floor(day_offset)``, days since
2026-01-01, so late-filed lines count on the day they were bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.baskets import item_buyers, item_counts
from shelfwise.operators.popularity import count_threshold, popular_after_previous, popular_items
from shelfwise.operators.sequence import dense_positions
from shelfwise.plans.inputs import purchases
from shelfwise.sources.tables import read_table

# The popularity percentile of the streaming job, and the "top 10%" of the prose.
POPULAR_PERCENTILE = 0.75
TOP_DECILE_PERCENTILE = 0.9
# Rows shown by a result preview.
PREVIEW_ROWS = 10


def _day(col: str = "day_offset"):
    return F.floor(F.col(col)).cast("bigint").alias("day")


def product_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per product, repeats included."""
    return item_counts(purchases(spark, data_dir), "product_id")


PRODUCT_LINE_COUNTS_SQL = """
SELECT product_id, count(*) AS purchases FROM purchases
WHERE product_id IS NOT NULL GROUP BY product_id
"""


def product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per product."""
    return item_buyers(purchases(spark, data_dir), "customer_id", "product_id")


PRODUCT_BUYERS_SQL = """
SELECT product_id, count(DISTINCT customer_id) AS buyers FROM purchases
WHERE product_id IS NOT NULL GROUP BY product_id
"""


def popularity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank 75th percentile of per-product line counts."""
    return count_threshold(product_line_counts(spark, data_dir), "purchases",
                           percentile=POPULAR_PERCENTILE)


POPULARITY_THRESHOLD_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM purchases
           WHERE product_id IS NOT NULL GROUP BY 1)
SELECT CAST(quantile_disc(n, 0.75) AS DOUBLE) AS threshold, count(*) AS items FROM c
HAVING count(*) > 0
"""


def popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a line count strictly above the 75th-percentile count."""
    return popular_items(product_line_counts(spark, data_dir), "purchases",
                         percentile=POPULAR_PERCENTILE)


POPULAR_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS purchases FROM purchases
           WHERE product_id IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(quantile_disc(purchases, 0.75) AS DOUBLE) AS threshold FROM c)
SELECT product_id, purchases, threshold FROM c, t WHERE purchases > threshold
"""


def top_decile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products above the 90th-percentile line count: the top ten percent."""
    return popular_items(product_line_counts(spark, data_dir), "purchases",
                         percentile=TOP_DECILE_PERCENTILE)


TOP_DECILE_PRODUCTS_SQL = POPULAR_PRODUCTS_SQL.replace("0.75", "0.9")


def popular_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, products above that store's own 75th-percentile count."""
    counts = item_counts(purchases(spark, data_dir), "product_id", by=["store_id"])
    return popular_items(counts, "purchases", by=["store_id"], percentile=POPULAR_PERCENTILE
                         ).select("store_id", "product_id", "purchases", "threshold")


POPULAR_PRODUCTS_BY_STORE_SQL = """
WITH c AS (SELECT store_id, product_id, count(*) AS purchases FROM purchases
           WHERE product_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT store_id, CAST(quantile_disc(purchases, 0.75) AS DOUBLE) AS threshold
      FROM c GROUP BY 1)
SELECT c.store_id, product_id, purchases, threshold FROM c JOIN t USING (store_id)
WHERE purchases > threshold
"""


def popular_products_by_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought by more customers than the 75th-percentile buyer count."""
    return popular_items(product_buyers(spark, data_dir), "buyers",
                         percentile=POPULAR_PERCENTILE)


POPULAR_PRODUCTS_BY_BUYERS_SQL = """
WITH c AS (SELECT product_id, count(DISTINCT customer_id) AS buyers FROM purchases
           WHERE product_id IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(quantile_disc(buyers, 0.75) AS DOUBLE) AS threshold FROM c)
SELECT product_id, buyers, threshold FROM c, t WHERE buyers > threshold
"""


def approx_popularity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """75th-percentile line count from merged quantile sketches."""
    return count_threshold(product_line_counts(spark, data_dir), "purchases",
                           percentile=POPULAR_PERCENTILE, method="approx")


def approx_thresholds_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, the 75th-percentile product count from merged sketches."""
    counts = item_counts(purchases(spark, data_dir), "product_id", by=["store_id"])
    return count_threshold(counts, "purchases", by=["store_id"], percentile=POPULAR_PERCENTILE,
                           method="approx", n_col="products")


def popular_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular products with catalog attributes and buyers, ranked by purchases."""
    popular = popular_products(spark, data_dir).select("product_id", "purchases")
    catalog = read_table(spark, data_dir, "products").select(
        "product_id", "category", "brand", "flavor")
    rows = (popular.join(product_buyers(spark, data_dir), "product_id")
            .join(catalog, "product_id", "left"))
    ranked = dense_positions(rows, [F.desc("purchases"), F.asc("product_id")], out="rank")
    return ranked.select((F.col("rank") + 1).cast("int").alias("rank"), "product_id",
                         "category", "brand", "flavor", "purchases", "buyers")


POPULAR_PRODUCT_DETAILS_SQL = """
WITH c AS (SELECT product_id, count(*) AS purchases, count(DISTINCT customer_id) AS buyers
           FROM purchases WHERE product_id IS NOT NULL GROUP BY 1),
t AS (SELECT quantile_disc(purchases, 0.75) AS threshold FROM c),
p AS (SELECT c.* FROM c, t WHERE purchases > threshold)
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, p.product_id) AS INTEGER) AS rank,
       p.product_id, category, brand, flavor, purchases, buyers
FROM p LEFT JOIN products USING (product_id)
"""


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the popular products, as the jobs print them."""
    return popular_products(spark, data_dir).limit(PREVIEW_ROWS)


def daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per product per purchase day."""
    p = purchases(spark, data_dir).select(_day(), "product_id")
    return item_counts(p, "product_id", by=["day"])


DAILY_PRODUCT_COUNTS_SQL = """
SELECT CAST(floor(day_offset) AS BIGINT) AS day, product_id, count(*) AS purchases
FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2
"""


def daily_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 75th-percentile bar per day from that day's product counts."""
    return count_threshold(daily_product_counts(spark, data_dir), "purchases", by=["day"],
                           percentile=POPULAR_PERCENTILE, n_col="products")


DAILY_THRESHOLDS_SQL = f"""
SELECT day, CAST(quantile_disc(purchases, 0.75) AS DOUBLE) AS threshold, count(*) AS products
FROM ({DAILY_PRODUCT_COUNTS_SQL}) GROUP BY day
"""


def daily_popular_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's products above that day's own bar."""
    return popular_items(daily_product_counts(spark, data_dir), "purchases", by=["day"],
                         percentile=POPULAR_PERCENTILE).select(
        "day", "product_id", "purchases", "threshold")


DAILY_POPULAR_SAME_DAY_SQL = f"""
SELECT c.day, product_id, purchases, threshold FROM ({DAILY_PRODUCT_COUNTS_SQL}) c
JOIN ({DAILY_THRESHOLDS_SQL}) t USING (day) WHERE purchases > threshold
"""


def daily_popular_lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's products above the previous purchase day's bar."""
    return popular_after_previous(daily_product_counts(spark, data_dir), "purchases", "day",
                                  percentile=POPULAR_PERCENTILE).select(
        "day", "product_id", "purchases", "threshold")


DAILY_POPULAR_LAGGED_SQL = f"""
WITH t AS (SELECT day, lag(threshold) OVER (ORDER BY day) AS threshold
           FROM ({DAILY_THRESHOLDS_SQL}))
SELECT c.day, product_id, purchases, t.threshold FROM ({DAILY_PRODUCT_COUNTS_SQL}) c
JOIN t USING (day) WHERE purchases > t.threshold
"""


def daily_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per product per day."""
    p = purchases(spark, data_dir).select(_day(), "product_id", "customer_id")
    return item_buyers(p, "customer_id", "product_id", by=["day"])


DAILY_PRODUCT_BUYERS_SQL = """
SELECT CAST(floor(day_offset) AS BIGINT) AS day, product_id, count(DISTINCT customer_id) AS buyers
FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2
"""


def store_daily_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day, products above that store-day's bar."""
    p = purchases(spark, data_dir).select("store_id", _day(), "product_id")
    counts = item_counts(p, "product_id", by=["store_id", "day"])
    return popular_items(counts, "purchases", by=["store_id", "day"],
                         percentile=POPULAR_PERCENTILE).select(
        "store_id", "day", "product_id", "purchases", "threshold")


STORE_DAILY_POPULAR_SQL = """
WITH c AS (SELECT store_id, CAST(floor(day_offset) AS BIGINT) AS day, product_id,
                  count(*) AS purchases
           FROM purchases WHERE product_id IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT store_id, day, CAST(quantile_disc(purchases, 0.75) AS DOUBLE) AS threshold
      FROM c GROUP BY 1, 2)
SELECT store_id, day, product_id, purchases, threshold FROM c JOIN t USING (store_id, day)
WHERE purchases > threshold
"""
