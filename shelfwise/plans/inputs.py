"""Shared inputs of the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.baskets import basket_items
from shelfwise.operators.ingest import parse_lines, valid_records
from shelfwise.sources.tables import read_table

# Share of a customer's baskets an itemset must reach to be frequent.
PRODUCT_SUPPORT = 0.05
# Support fraction for category sets (categories are few and broad).
CATEGORY_SUPPORT = 0.2
# Absolute support threshold of the per-file mining.
FILE_MIN_COUNT = 3
# Suggestions per cart and per live visit.
CART_SUGGESTIONS = 5
VISIT_SUGGESTIONS = 3


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def product_baskets(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    """Distinct ``(by..., basket_id, item)``: customers and the products they bought."""
    return basket_items(purchases(spark, data_dir), "customer_id", "product_id", by)


def valid_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid eight-field records of the landing-file lines."""
    lines = read_table(spark, data_dir, "log_lines")
    return valid_records(parse_lines(lines), ["file_name", "line_no"])
