"""Baskets and simple per-item measures.

A basket is everything one shopper ever bought (or bought within one file
or store when grouped): the sorted distinct items.  Duplicates are removed
by a partial aggregate before the shuffle, so a shopper's repeated lines
never travel more than once per map task.
"""

from __future__ import annotations

from decimal import Decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def basket_items(df: DataFrame, basket_col: str, item_col: str,
                 by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(by..., basket_id, item)`` rows with both keys non-null."""
    return (df.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
            .select(*by, F.col(basket_col).alias("basket_id"), F.col(item_col).alias("item"))
            .distinct())


def baskets(df: DataFrame, basket_col: str, item_col: str,
            by: Sequence[str] = ()) -> DataFrame:
    """One row per basket: ``by..., <basket_col>, items`` sorted and distinct."""
    return (df.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
            .groupBy(*by, basket_col)
            .agg(F.sort_array(F.collect_set(item_col)).alias("items")))


def item_counts(df: DataFrame, item_col: str, by: Sequence[str] = (),
                out: str = "purchases") -> DataFrame:
    """Lines per item, repeats included; null items are ignored."""
    return (df.where(F.col(item_col).isNotNull())
            .groupBy(*by, item_col).agg(F.count(F.lit(1)).alias(out)))


def item_buyers(df: DataFrame, basket_col: str, item_col: str,
                by: Sequence[str] = (), out: str = "buyers") -> DataFrame:
    """Distinct baskets (shoppers) per item: the support of a single item."""
    return (df.where(F.col(item_col).isNotNull() & F.col(basket_col).isNotNull())
            .groupBy(*by, item_col).agg(F.count_distinct(basket_col).alias(out)))


def support_count_col(baskets_col, fraction: float) -> Column:
    """``ceil(fraction * baskets)`` in decimal arithmetic (0.05 x 200 is 10)."""
    n = F.col(baskets_col) if isinstance(baskets_col, str) else baskets_col
    return F.ceil(F.lit(Decimal(repr(float(fraction)))) * n).cast("bigint")


def support_count(n: int, fraction: float) -> int:
    """Python form of :func:`support_count_col` for a scalar basket count."""
    value = Decimal(repr(float(fraction))) * n
    whole = int(value)
    return whole + (1 if value > whole else 0)


def support_count_table(df: DataFrame, basket_col: str, item_col: str,
                        fraction: float) -> DataFrame:
    """One row: ``fraction, baskets, min_count`` over non-empty baskets."""
    n = (df.where(F.col(item_col).isNotNull() & F.col(basket_col).isNotNull())
         .agg(F.count_distinct(basket_col).alias("baskets")))
    return n.select(F.lit(float(fraction)).alias("fraction"),
                    F.col("baskets").cast("bigint").alias("baskets"),
                    support_count_col("baskets", fraction).alias("min_count"))
