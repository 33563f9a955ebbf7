"""Validation reports: repeated rows, replayed messages, unknown product ids,
and the cleaned shelf-event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.quality import repeated_rows, replayed_messages as replays
from shelfwise.operators.quality import unknown_references
from shelfwise.operators.shelf import normalize_events
from shelfwise.plans.inputs import purchases
from shelfwise.sources.tables import read_table


def repeated_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows delivered more than once, with the number of copies."""
    return repeated_rows(purchases(spark, data_dir))


REPEATED_PURCHASE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM purchases GROUP BY ALL HAVING count(*) >= 2
"""


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages whose value repeats an earlier message's value."""
    return replays(read_table(spark, data_dir, "log_messages"))


REPLAYED_MESSAGES_SQL = """
SELECT message_id, first_message_id, copy_number FROM (
  SELECT message_id, min(message_id) OVER (PARTITION BY value) AS first_message_id,
         CAST(row_number() OVER (PARTITION BY value ORDER BY message_id) - 1 AS INTEGER)
           AS copy_number
  FROM log_messages) WHERE copy_number > 0
"""


def unknown_product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids used by purchases, shelf events or carts but missing from the catalog."""
    refs = {
        "purchases": purchases(spark, data_dir).select("product_id"),
        "shelf_events": read_table(spark, data_dir, "shelf_events").select("product_id"),
        "carts": read_table(spark, data_dir, "carts").select(
            F.explode("items").alias("product_id")),
    }
    return unknown_references(refs, read_table(spark, data_dir, "products"))


UNKNOWN_PRODUCT_REFS_SQL = """
WITH r AS (
  SELECT 'purchases' AS source, product_id FROM purchases
  UNION ALL SELECT 'shelf_events', product_id FROM shelf_events
  UNION ALL SELECT 'carts', unnest(items) FROM carts)
SELECT source, product_id, count(*) AS "references" FROM r
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
GROUP BY 1, 2
"""


def normalize_shelf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per shelf event: canonical action, arrival delay and late flag."""
    return normalize_events(read_table(spark, data_dir, "shelf_events"))


NORMALIZE_SHELF_EVENTS_SQL = """
SELECT event_id, visit_id, customer_id, store_id, product_id,
       CASE WHEN lower(trim(action)) IN ('take', 'return') THEN lower(trim(action)) END AS action,
       event_time,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT)
         AS delay_seconds,
       floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) >= 3600 AS is_late
FROM (SELECT DISTINCT ON (event_id) * FROM shelf_events)
"""
