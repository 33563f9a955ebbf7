"""Which products do the same shoppers buy?

A basket is one customer's distinct products over the whole purchase
history (or within one landing file).  Frequent itemsets are the sets of
products held by at least ``ceil(fraction * n)`` of the ``n`` non-empty
baskets; they feed the item index, "also bought" lists and cart
suggestions (see :mod:`shelfwise.plans.recommend_queries`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.attributes import category_key, parse_distinct_texts
from shelfwise.jobs import product_index
from shelfwise.operators.baskets import baskets, basket_items, support_count_table
from shelfwise.operators.index import index_rows
from shelfwise.operators.itemsets import (
    basket_total, chunk_count, count_support, depthfirst, frequent_itemsets, grow_candidates, levelwise,
    local_candidates, merge_candidates, with_min_count)
from shelfwise.operators.recommend import association_rules, pairs_from_itemsets
from shelfwise.plans import sql_text
from shelfwise.plans.inputs import (
    CATEGORY_SUPPORT, FILE_MIN_COUNT, PRODUCT_SUPPORT, product_baskets, purchases)
from shelfwise.session import materialize, work_path
from shelfwise.sources.tables import read_table

# Mining method of the whole-history product queries.
DEFAULT_METHOD = "levelwise"


def customer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per customer: the sorted distinct products ever bought."""
    return baskets(purchases(spark, data_dir), "customer_id", "product_id").select(
        "customer_id", "items")


CUSTOMER_BASKETS_SQL = """
SELECT customer_id, list_sort(list(DISTINCT product_id)) AS items
FROM purchases WHERE product_id IS NOT NULL GROUP BY customer_id
"""


def basket_support_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The support fraction as a minimum number of baskets."""
    return support_count_table(purchases(spark, data_dir), "customer_id", "product_id",
                               PRODUCT_SUPPORT)


BASKET_SUPPORT_COUNT_SQL = """
SELECT CAST(0.05 AS DOUBLE) AS fraction, count(DISTINCT customer_id) AS baskets,
       CAST(ceil(0.05 * count(DISTINCT customer_id)) AS BIGINT) AS min_count
FROM purchases WHERE product_id IS NOT NULL
"""


def product_itemsets(spark: SparkSession, data_dir: str, max_size: int | None = None,
                     method: str = DEFAULT_METHOD) -> DataFrame:
    """Frequent product sets of two or more items over customer baskets."""
    return frequent_itemsets(product_baskets(spark, data_dir), min_support=PRODUCT_SUPPORT,
                             min_size=2, max_size=max_size, method=method)


def frequent_product_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of 2+ products in at least ceil(0.05 n) baskets, exact support."""
    return product_itemsets(spark, data_dir)


# Extends each basket's sets by its larger items, level by level; a set is
# kept while its support reaches the threshold.
FREQUENT_PRODUCT_ITEMSETS_SQL = """
WITH RECURSIVE bi AS (
  SELECT DISTINCT customer_id AS basket_id, product_id AS item
  FROM purchases WHERE product_id IS NOT NULL
), t AS (SELECT CAST(ceil(0.05 * count(DISTINCT basket_id)) AS BIGINT) AS min_count FROM bi),
occ(basket_id, itemset, last_item, n, support) AS (
  SELECT basket_id, [item], item, 1, count(*) OVER (PARTITION BY item) FROM bi
  UNION ALL
  SELECT o.basket_id, list_append(o.itemset, b.item), b.item, o.n + 1,
         count(*) OVER (PARTITION BY list_append(o.itemset, b.item))
  FROM occ o JOIN bi b ON b.basket_id = o.basket_id AND b.item > o.last_item
  WHERE o.support >= (SELECT min_count FROM t)
)
SELECT DISTINCT itemset, CAST(n AS INTEGER) AS size, CAST(support AS BIGINT) AS support
FROM occ, t WHERE n > 1 AND support >= min_count
"""


def son_product_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same itemsets found the two-pass partitioned way: mine chunks of
    baskets at a lowered threshold, then recount every candidate exactly."""
    return product_itemsets(spark, data_dir, method="son")


SON_PRODUCT_ITEMSETS_SQL = FREQUENT_PRODUCT_ITEMSETS_SQL


def frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets capped at two products: ``product_a < product_b``."""
    return pairs_from_itemsets(product_itemsets(spark, data_dir, max_size=2))


FREQUENT_PRODUCT_PAIRS_SQL = """
WITH bi AS (SELECT DISTINCT customer_id AS b, product_id AS p FROM purchases
            WHERE product_id IS NOT NULL),
t AS (SELECT ceil(0.05 * count(DISTINCT b)) AS m FROM bi)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS support
FROM bi x JOIN bi y ON x.b = y.b AND x.p < y.p
GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM t)
"""


def levelwise_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent sets of 1 to 3 products, mined level by level."""
    return levelwise(product_baskets(spark, data_dir), min_support=PRODUCT_SUPPORT,
                     min_size=1, max_size=3)


LEVELWISE_ITEMSETS_SQL = FREQUENT_PRODUCT_ITEMSETS_SQL.replace(
    "WHERE o.support >= (SELECT min_count FROM t)",
    "WHERE o.support >= (SELECT min_count FROM t) AND o.n < 3").replace(
    "WHERE n > 1 AND support >= min_count", "WHERE support >= min_count")


def frequent_itemsets_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing file mined on its own, at three baskets of that file."""
    bi = product_baskets(spark, data_dir, by=["source_file"])
    return depthfirst(bi, by=["source_file"], min_count=FILE_MIN_COUNT, min_size=2)


FREQUENT_ITEMSETS_BY_FILE_SQL = """
WITH RECURSIVE bi AS (
  SELECT DISTINCT source_file AS f, customer_id AS basket_id, product_id AS item
  FROM purchases WHERE product_id IS NOT NULL
), occ(f, basket_id, itemset, last_item, n, support) AS (
  SELECT f, basket_id, [item], item, 1, count(*) OVER (PARTITION BY f, item) FROM bi
  UNION ALL
  SELECT o.f, o.basket_id, list_append(o.itemset, b.item), b.item, o.n + 1,
         count(*) OVER (PARTITION BY o.f, list_append(o.itemset, b.item))
  FROM occ o JOIN bi b ON b.f = o.f AND b.basket_id = o.basket_id AND b.item > o.last_item
  WHERE o.support >= 3
)
SELECT DISTINCT f AS source_file, itemset, CAST(n AS INTEGER) AS size,
       CAST(support AS BIGINT) AS support
FROM occ WHERE n > 1 AND support >= 3
"""


def frequent_itemsets_by_store(spark: SparkSession, data_dir: str,
                               max_size: int | None = None) -> DataFrame:
    """Each store mined on its own, at ceil(0.05 n_s) of the store's baskets.

    A store with 20 or fewer baskets gets a threshold of one basket, which
    makes every subset of every basket frequent; pass ``max_size`` to bound
    the output for such stores.
    """
    bi = product_baskets(spark, data_dir, by=["store_id"])
    return levelwise(bi, by=["store_id"], min_support=PRODUCT_SUPPORT, min_size=2,
                     max_size=max_size)


def son_local_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First pass of the two-pass method: ``chunk, itemset, size`` frequent
    within a chunk of baskets at the proportionally lowered threshold."""
    bi = materialize(product_baskets(spark, data_dir))
    bi, min_count = with_min_count(bi, (), min_support=PRODUCT_SUPPORT)
    n = bi.select(F.count_distinct("basket_id")).first()[0]
    chunks = chunk_count(n, min_count)
    return local_candidates(bi, min_count, chunks).withColumn("size", F.size("itemset"))


def merge_candidate_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of all chunks' candidates: the list the second pass recounts."""
    local = son_local_candidates(spark, data_dir)
    return merge_candidates(local).withColumn("size", F.size("itemset"))


def cart_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct product set in open carts, the baskets holding it all."""
    carts = read_table(spark, data_dir, "carts")
    sets = (carts.select(F.array_sort(F.array_distinct(F.filter(
        F.coalesce("items", F.array().cast("array<bigint>")), lambda x: x.isNotNull())))
        .alias("itemset"))
        .where(F.size("itemset") >= 2)
        .groupBy("itemset").agg(F.count(F.lit(1)).alias("carts")))
    support = count_support(product_baskets(spark, data_dir), sets.select("itemset"))
    return sets.join(support, "itemset").select("itemset", "carts", "support")


CART_ITEMSET_SUPPORT_SQL = """
WITH c AS (
  SELECT list_sort(list_distinct(list_filter(items, lambda x: x IS NOT NULL))) AS itemset FROM carts
), cs AS (SELECT itemset, count(*) AS carts FROM c WHERE len(itemset) >= 2 GROUP BY itemset),
b AS (SELECT customer_id, list(DISTINCT product_id) AS items FROM purchases
      WHERE product_id IS NOT NULL GROUP BY customer_id)
SELECT cs.itemset, cs.carts, count(*) AS support
FROM cs JOIN b ON list_has_all(b.items, cs.itemset)
GROUP BY cs.itemset, cs.carts
"""


def grow_candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every three-product set that is the union of two frequent pairs."""
    pairs = product_itemsets(spark, data_dir, max_size=2).select("itemset")
    return grow_candidates(pairs)


GROW_CANDIDATE_TRIPLES_SQL = """
WITH bi AS (SELECT DISTINCT customer_id AS b, product_id AS p FROM purchases
            WHERE product_id IS NOT NULL),
t AS (SELECT ceil(0.05 * count(DISTINCT b)) AS m FROM bi),
fp AS (SELECT x.p AS a, y.p AS c FROM bi x JOIN bi y ON x.b = y.b AND x.p < y.p
       GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM t))
SELECT DISTINCT list_sort(list_distinct([p.a, p.c, q.a, q.c])) AS itemset
FROM fp p JOIN fp q ON (p.a, p.c) < (q.a, q.c)
 AND len(list_distinct([p.a, p.c, q.a, q.c])) = 3
"""


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of product categories the same customers buy, at 20% support."""
    pairs = purchases(spark, data_dir).select("customer_id", "product").distinct()
    p = parse_distinct_texts(pairs).select("customer_id",
                                           category_key("attributes").alias("category"))
    bi = basket_items(p, "customer_id", "category")
    return frequent_itemsets(bi, min_support=CATEGORY_SUPPORT, min_size=2)


CATEGORY_ITEMSETS_SQL = sql_text.frequent_itemsets(
    f"""SELECT DISTINCT customer_id AS basket_id,
               lower(trim({sql_text.attribute('product', 'category')})) AS item
        FROM purchases WHERE {sql_text.attribute('product', 'category')} IS NOT NULL""",
    "(SELECT CAST(ceil(0.2 * count(DISTINCT basket_id)) AS BIGINT) FROM bi)")


def itemset_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text line per frequent itemset: ``11, 42\\t(310)``."""
    output = work_path(spark, "product-index")
    product_index.publish(purchases(spark, data_dir), output, "latest", PRODUCT_SUPPORT)
    return spark.read.text(f"{output}_report/run_id=latest").select(F.col("value").alias("line"))


ITEMSET_REPORT_LINES_SQL = f"""
SELECT array_to_string(itemset, ', ') || chr(9) || '(' || CAST(support AS VARCHAR) || ')' AS line
FROM ({FREQUENT_PRODUCT_ITEMSETS_SQL})
"""


def product_itemset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product and frequent itemset that contains it."""
    return index_rows(product_itemsets(spark, data_dir), "product_id")


PRODUCT_ITEMSET_INDEX_SQL = f"""
SELECT unnest(itemset) AS product_id, itemset, size, support
FROM ({FREQUENT_PRODUCT_ITEMSETS_SQL})
"""


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules "who bought these also buys that" with confidence and lift."""
    bi = materialize(product_baskets(spark, data_dir))
    itemsets = materialize(frequent_itemsets(bi, min_support=PRODUCT_SUPPORT, min_size=1))
    return association_rules(itemsets, basket_total(bi))


PRODUCT_ASSOCIATION_RULES_SQL = f"""
WITH s AS ({FREQUENT_PRODUCT_ITEMSETS_SQL.replace("WHERE n > 1 AND support", "WHERE support")}),
b AS (SELECT count(DISTINCT customer_id) AS n FROM purchases WHERE product_id IS NOT NULL),
r AS (SELECT itemset, support, unnest(itemset) AS consequent FROM s WHERE size > 1),
p AS (SELECT list_filter(itemset, lambda x: x <> consequent) AS antecedent, consequent, support FROM r)
SELECT p.antecedent, p.consequent, p.support, p.support / a.support AS confidence,
       p.support / a.support / (c.support / b.n) AS lift
FROM p JOIN s a ON a.itemset = p.antecedent JOIN s c ON c.itemset = [p.consequent], b
"""
