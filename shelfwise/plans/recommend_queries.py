"""Item index documents, "also bought" lists and cart suggestions.

All of them read the frequent product itemsets of the whole purchase
history (customer baskets, 5% support); suggestions use frequent pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import product_index
from shelfwise.operators.backtest import backtest
from shelfwise.operators.recommend import also_bought as rank_partners
from shelfwise.operators.recommend import cart_holdings, recommend
from shelfwise.operators.shelf import visit_contents
from shelfwise.plans.inputs import CART_SUGGESTIONS, PRODUCT_SUPPORT, VISIT_SUGGESTIONS, purchases
from shelfwise.plans.itemset_queries import frequent_product_pairs
from shelfwise.session import work_path
from shelfwise.sources.tables import read_table


def _published_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item index as the job writes it to its output folder."""
    output = work_path(spark, "product-index")
    product_index.publish(purchases(spark, data_dir), output, "latest", PRODUCT_SUPPORT)
    return spark.read.parquet(output)


def product_itemset_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, every frequent itemset holding it, ordered by size then itemset."""
    return _published_index(spark, data_dir).select("product_id", "entries")


def item_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item index as one JSON document ``{id, entries}`` per product."""
    return _published_index(spark, data_dir).select("product_id", "document")


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's frequent-pair partners ranked by support, then partner."""
    return rank_partners(frequent_product_pairs(spark, data_dir))


ALSO_BOUGHT_SQL = """
WITH bi AS (SELECT DISTINCT customer_id AS b, product_id AS p FROM purchases
            WHERE product_id IS NOT NULL),
t AS (SELECT ceil(0.05 * count(DISTINCT b)) AS m FROM bi),
fp AS (SELECT x.p AS a, y.p AS c, count(*) AS support FROM bi x JOIN bi y
       ON x.b = y.b AND x.p < y.p GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM t)),
both_ways AS (SELECT a AS product_id, c AS other, support FROM fp
              UNION ALL SELECT c, a, support FROM fp)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY support DESC, other) AS INTEGER) AS rank,
       other, support
FROM both_ways
"""


def also_bought_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best "also bought" partners of every product."""
    return rank_partners(frequent_product_pairs(spark, data_dir), k=10)


ALSO_BOUGHT_TOP10_SQL = f"SELECT * FROM ({ALSO_BOUGHT_SQL}) WHERE rank <= 10"


def cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five suggestions per open cart from frequent pairs."""
    carts = read_table(spark, data_dir, "carts")
    return recommend(cart_holdings(carts), "cart_id", frequent_product_pairs(spark, data_dir),
                     CART_SUGGESTIONS)


CART_RECOMMENDATIONS_SQL = """
WITH bi AS (SELECT DISTINCT customer_id AS b, product_id AS p FROM purchases
            WHERE product_id IS NOT NULL),
t AS (SELECT ceil(0.05 * count(DISTINCT b)) AS m FROM bi),
fp AS (SELECT x.p AS a, y.p AS c, count(*) AS support FROM bi x JOIN bi y
       ON x.b = y.b AND x.p < y.p GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM t)),
partners AS (SELECT a AS item, c AS other, support FROM fp UNION ALL SELECT c, a, support FROM fp),
held AS (SELECT DISTINCT cart_id, unnest(items) AS item FROM carts),
cand AS (SELECT h.cart_id, p.other AS product_id, max(p.support) AS score
         FROM held h JOIN partners p ON h.item = p.item
         WHERE NOT EXISTS (SELECT 1 FROM held h2 WHERE h2.cart_id = h.cart_id AND h2.item = p.other)
         GROUP BY 1, 2)
SELECT cart_id, rank, product_id, score FROM (
  SELECT cart_id, CAST(row_number() OVER (PARTITION BY cart_id ORDER BY score DESC, product_id)
         AS INTEGER) AS rank, product_id, score FROM cand) WHERE rank <= 5
"""


def visit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three suggestions for what each live visit currently holds."""
    events = read_table(spark, data_dir, "shelf_events")
    held = visit_contents(events).select("visit_id", F.col("product_id").alias("item"))
    return recommend(held, "visit_id", frequent_product_pairs(spark, data_dir),
                     VISIT_SUGGESTIONS)


VISIT_RECOMMENDATIONS_SQL = """
WITH bi AS (SELECT DISTINCT customer_id AS b, product_id AS p FROM purchases
            WHERE product_id IS NOT NULL),
t AS (SELECT ceil(0.05 * count(DISTINCT b)) AS m FROM bi),
fp AS (SELECT x.p AS a, y.p AS c, count(*) AS support FROM bi x JOIN bi y
       ON x.b = y.b AND x.p < y.p GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM t)),
partners AS (SELECT a AS item, c AS other, support FROM fp UNION ALL SELECT c, a, support FROM fp),
ev AS (SELECT DISTINCT ON (event_id) * FROM shelf_events),
held AS (SELECT visit_id, product_id AS item FROM ev
         WHERE product_id IS NOT NULL AND lower(trim(action)) IN ('take', 'return')
         GROUP BY 1, 2
         HAVING sum(CASE WHEN lower(trim(action)) = 'take' THEN 1 ELSE -1 END) > 0),
cand AS (SELECT h.visit_id, p.other AS product_id, max(p.support) AS score
         FROM held h JOIN partners p ON h.item = p.item
         WHERE NOT EXISTS (SELECT 1 FROM held h2 WHERE h2.visit_id = h.visit_id AND h2.item = p.other)
         GROUP BY 1, 2)
SELECT visit_id, rank, product_id, score FROM (
  SELECT visit_id, CAST(row_number() OVER (PARTITION BY visit_id ORDER BY score DESC, product_id)
         AS INTEGER) AS rank, product_id, score FROM cand) WHERE rank <= 3
"""


# First day of the purchases that suggestions are judged by: the last quarter.
BACKTEST_DAY = 273


def recommendation_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often suggestions and best-sellers foresee a shopper's next products."""
    return backtest(purchases(spark, data_dir), BACKTEST_DAY, CART_SUGGESTIONS, PRODUCT_SUPPORT)


RECOMMENDATION_BACKTEST_JOB_SQL = """
WITH r AS (SELECT customer_id AS b, product_id AS p, day_offset < 273 AS past FROM purchases
           WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND day_offset IS NOT NULL),
bi AS (SELECT DISTINCT b, p FROM r WHERE past),
fresh AS (SELECT DISTINCT b, p FROM r WHERE NOT past AND b IN (SELECT b FROM bi)
          AND NOT EXISTS (SELECT 1 FROM bi WHERE bi.b = r.b AND bi.p = r.p)),
judged AS (SELECT DISTINCT b FROM fresh),
fp AS (SELECT x.p AS a, y.p AS c, count(*) AS support FROM bi x JOIN bi y ON x.b = y.b AND x.p <> y.p
       GROUP BY 1, 2 HAVING count(*) >= (SELECT ceil(0.05 * count(DISTINCT b)) FROM bi)),
scored AS (
  SELECT 'bought_together' AS method, b, c AS p, max(support) AS score
  FROM judged JOIN bi USING (b) JOIN fp ON fp.a = bi.p GROUP BY b, c
  UNION ALL
  SELECT 'popular', b, p, n FROM judged, (SELECT p, count(*) AS n FROM r WHERE past GROUP BY p)),
best AS (SELECT * FROM scored s WHERE NOT EXISTS (SELECT 1 FROM bi WHERE bi.b = s.b AND bi.p = s.p)
         QUALIFY row_number() OVER (PARTITION BY method, b ORDER BY score DESC, p) <= 5),
t AS (SELECT method, count(*) AS suggestions, count(f.p) AS hits,
             count(DISTINCT CASE WHEN f.p IS NOT NULL THEN best.b END) AS shoppers_hit
      FROM best LEFT JOIN fresh f ON f.b = best.b AND f.p = best.p GROUP BY method),
n AS (SELECT count(*) AS shoppers FROM judged)
SELECT m.method, shoppers, coalesce(suggestions, 0), coalesce(hits, 0), coalesce(shoppers_hit, 0),
       hits / nullif(suggestions, 0), coalesce(shoppers_hit, 0) / nullif(shoppers, 0)
FROM (VALUES ('bought_together'), ('popular')) m(method) LEFT JOIN t USING (method), n
"""
