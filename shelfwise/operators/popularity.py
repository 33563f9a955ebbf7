"""Popular items: counts above a percentile threshold.

An item is popular when its count is strictly above the nearest-rank
percentile (default the 75th) of all items' counts in the same scope: the
whole table, one store, one day, one micro-batch.  Ties at the threshold
are all left out, so this is not a top-k.

A global threshold is a scalar subquery: Spark computes it once and
filters with it as a literal, with no cross join.  A threshold per scope is
an aggregate grouped by the scope keys and joined back on them; the
threshold table has one row per scope, so adaptive execution broadcasts it
when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.quantiles import DEFAULT_ACCURACY, DEFAULT_PERCENTILE, threshold
from shelfwise.operators.sequence import carry_previous


def count_threshold(counts: DataFrame, value_col: str, by: Sequence[str] = (),
                    percentile: float = DEFAULT_PERCENTILE, method: str = "exact",
                    accuracy: int = DEFAULT_ACCURACY, n_col: str = "items") -> DataFrame:
    """One row per scope: ``by..., threshold DOUBLE, <n_col> BIGINT``.

    Each row of ``counts`` is one unweighted observation.  With no scope
    and no rows there is no row.
    """
    agg = [threshold(value_col, percentile, method, accuracy).alias("threshold"),
           F.count(F.lit(1)).cast("bigint").alias(n_col)]
    if by:
        return counts.groupBy(*by).agg(*agg)
    return counts.agg(*agg).where(F.col(n_col) > 0)


def popular_items(counts: DataFrame, value_col: str, by: Sequence[str] = (),
                  percentile: float = DEFAULT_PERCENTILE, method: str = "exact",
                  accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Rows of ``counts`` whose ``value_col`` is strictly above their scope's
    threshold, with a ``threshold`` column."""
    if not by:
        bar = counts.select(threshold(value_col, percentile, method, accuracy)).scalar()
        return (counts.withColumn("threshold", bar)
                .where(F.col(value_col) > F.col("threshold")))
    bars = count_threshold(counts, value_col, by, percentile, method, accuracy).drop("items")
    return counts.join(bars, list(by)).where(F.col(value_col) > F.col("threshold"))


def popular_after_previous(counts: DataFrame, value_col: str, order_col: str,
                           percentile: float = DEFAULT_PERCENTILE,
                           method: str = "exact") -> DataFrame:
    """Rows whose count beats the threshold of the latest earlier interval.

    ``order_col`` numbers the intervals (micro-batches, days).  An interval
    without counts has no threshold, so the last one stays in force; the
    first interval emits nothing.
    """
    bars = count_threshold(counts, value_col, [order_col], percentile, method)
    applied = carry_previous(bars, order_col, "threshold", "applied").select(
        order_col, F.col("applied").alias("threshold"))
    return (counts.join(applied, order_col)
            .where(F.col("threshold").isNotNull() & (F.col(value_col) > F.col("threshold"))))
