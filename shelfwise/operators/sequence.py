"""Ordered helpers that stay distributed.

``dense_positions`` numbers rows 0, 1, 2, ... by an ordering column without
pulling them into one task: rows are range-partitioned, each partition is
numbered locally and shifted by the row counts of the partitions before it
(a table with one row per partition).

``carry_previous`` gives each row the value of the latest earlier row that
has one, the way a stream carries the last threshold forward.  Rows are
bucketed by the ordering column; the scan runs within buckets, and a small
table of per-bucket last values bridges bucket edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

# Rows per bucket of ``carry_previous``; the ordering column is expected to
# be dense integers (batch positions, day numbers).
CARRY_BUCKET_WIDTH = 1 << 16


def dense_positions(df: DataFrame, order, out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """``df`` with ``out`` = 0-based position of the row in ``order``.

    ``order`` is a column name or a list of sort columns (``F.desc(...)``
    and the like); give a total order for deterministic positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(order)] if isinstance(order, str) else list(order)
    ranged = materialize(df.repartitionByRange(n, *keys)
                         .withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range partition: its size is bounded by ``n``, so it is
    # safe to ship to every task.
    offsets = F.broadcast(sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset")))
    local = Window.partitionBy("_part").orderBy(*keys)
    return (ranged.join(offsets, "_part")
            .withColumn(out, (F.col("_offset") + F.row_number().over(local) - 1).cast("bigint"))
            .drop("_part", "_offset"))


def carry_previous(df: DataFrame, order_col: str, value_col: str, out: str,
                   bucket_width: int = CARRY_BUCKET_WIDTH) -> DataFrame:
    """``df`` with ``out`` = ``value_col`` of the latest row with a smaller
    ``order_col`` and a non-null value; null for the first such rows."""
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    tagged = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy("_bucket").orderBy(F.col(order_col)).rowsBetween(
        Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_prev", F.last(F.col(value_col), ignorenulls=True).over(inside))
    # One row per bucket (its last value, null when it has none): a table
    # of ``rows / bucket_width`` rows, scanned in order to bridge buckets.
    ends = tagged.groupBy("_bucket").agg(F.max_by(
        F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_end"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bridge = ends.select("_bucket", F.last("_end", ignorenulls=True).over(before).alias("_bridge"))
    return (tagged.join(bridge, "_bucket", "left")
            .withColumn(out, F.coalesce(F.col("_prev"), F.col("_bridge")))
            .drop("_bucket", "_prev", "_bridge"))
