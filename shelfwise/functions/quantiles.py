"""Percentile thresholds.

The popularity bar is the nearest-rank percentile: sort the values
ascending and take the one at 1-based position ``ceil(p * n)``.  Spark's
``percentile_disc`` computes exactly that from a mergeable per-value count
buffer, so the aggregate runs partially on every partition before one
small merge.  For inputs with too many distinct values, ``approx`` uses
``percentile_approx`` (a mergeable quantile summary) with rank error
``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PERCENTILE = 0.75
# Rank error 1/accuracy of the approximate form: 0.0001 of n.
DEFAULT_ACCURACY = 10000


def nearest_rank(col: str, percentile: float = DEFAULT_PERCENTILE) -> Column:
    """Exact nearest-rank percentile of ``col`` as DOUBLE (aggregate)."""
    p = float(percentile)
    if not 0.0 < p <= 1.0:
        raise ValueError(f"percentile must be in (0, 1], got {percentile}")
    return F.expr(f"percentile_disc({p!r}) WITHIN GROUP (ORDER BY `{col}`)").cast("double")


def approx_rank(col: str, percentile: float = DEFAULT_PERCENTILE,
                accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Approximate percentile of ``col`` from merged sketches (aggregate).

    Always returns one of the observed values.
    """
    return F.percentile_approx(F.col(col), float(percentile), int(accuracy)).cast("double")


# KLL sketch size parameter; rank error falls as k grows (about 1.3% at 200).
DEFAULT_KLL_K = 200


def kll_rank(col: str, percentile: float = DEFAULT_PERCENTILE, k: int = DEFAULT_KLL_K) -> Column:
    """Percentile of an integer ``col`` from a KLL sketch (aggregate).

    The sketch is a binary value built per partition and merged, so sketches
    can also be stored (see :func:`kll_sketch`) and merged later across
    batches with ``kll_merge_agg_bigint``.  Answers are approximate and may
    vary between runs.
    """
    sketch = F.kll_sketch_agg_bigint(F.col(col).cast("bigint"), F.lit(int(k)))
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(float(percentile))).cast("double")


def kll_sketch(col: str, k: int = DEFAULT_KLL_K) -> Column:
    """A mergeable KLL sketch of an integer ``col`` as BINARY (aggregate)."""
    return F.kll_sketch_agg_bigint(F.col(col).cast("bigint"), F.lit(int(k)))


def threshold(col: str, percentile: float = DEFAULT_PERCENTILE,
              method: str = "exact", accuracy: int = DEFAULT_ACCURACY) -> Column:
    """``exact`` nearest rank, ``approx`` quantile summary, or ``kll`` sketch."""
    if method == "exact":
        return nearest_rank(col, percentile)
    if method == "approx":
        return approx_rank(col, percentile, accuracy)
    if method == "kll":
        return kll_rank(col, percentile)
    raise ValueError(f"unknown threshold method {method!r}")
