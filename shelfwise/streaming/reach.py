"""How many different shoppers a product reaches, kept current from a stream.

Counts of different shoppers cannot be added up over days, so the job keeps a
mergeable distinct-count sketch (HyperLogLog) per day and product.  Any range
of days is answered by merging its sketches, without the purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import materialize
from shelfwise.sinks.tables import VersionedTable
from shelfwise.streaming.runner import start_foreach_batch

# 2^12 registers: a standard error of 1.6%, and at most about 4 KB a sketch.
SKETCH_BITS = 12
WEEK = 7
FOUR_WEEKS = 28

DAILY_BUYERS_SCHEMA = T.StructType([
    T.StructField("day", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("buyers", T.BinaryType())])


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """A sketch of the customers per purchase day and product.

    Rows without a product or with a ``day_offset`` that is no finite number
    are left out.
    """
    known = purchases.where("product_id is not null and abs(day_offset) < double('infinity')")
    return known.groupBy(F.floor("day_offset").cast("bigint").alias("day"), "product_id").agg(
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))


class ProductReach:
    """Distinct buyers per product for any days, from a stream of purchases.

    A micro-batch merges its sketches into those of the same days and products
    and leaves all others alone, so a late purchase counts in its own day.  A
    retried batch starts from the sketches before it, and counting a shopper
    again changes no sketch, so replays are harmless.
    """

    def __init__(self, target: str):
        self.days = VersionedTable(f"{target.rstrip('/')}/daily_buyers", DAILY_BUYERS_SCHEMA,
                                   ["day", "product_id"], bucket_by="day")

    def process(self, purchases: DataFrame, micro_batch: int) -> None:
        new = materialize(daily_buyer_sketches(purchases))
        keys = new.select("day", "product_id")
        old = self.days.current(purchases.sparkSession, before=micro_batch, touched=keys.select("day").distinct())
        old = old.join(keys, ["day", "product_id"], "left_semi").select(*DAILY_BUYERS_SCHEMA.names)
        self.days.write(new.unionByName(old).groupBy("day", "product_id").agg(
            F.hll_union_agg("buyers").alias("buyers")), micro_batch)

    def start(self, purchases: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        return start_foreach_batch(purchases, self.process, checkpoint, available_now=available_now,
                                   processing_time=processing_time)

    def between(self, spark: SparkSession, first_day: int, last_day: int) -> DataFrame:
        """``product_id, buyers``: different shoppers from ``first_day`` to ``last_day``."""
        days = self.days.current(spark).where(F.col("day").between(first_day, last_day))
        return days.groupBy("product_id").agg(
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))

    def current(self, spark: SparkSession) -> DataFrame:
        """``day, product_id, buyers_7, buyers_28`` for the week and the four
        weeks that end with each day on which anything was bought."""
        daily = self.days.current(spark).select(*DAILY_BUYERS_SCHEMA.names)
        # A product also has rows on days when only others were bought.  The
        # sketches join afterwards, so that none is copied.
        reached = daily.select(F.explode(F.sequence("day", F.col("day") + FOUR_WEEKS - 1)).alias("day"),
                               "product_id").distinct()
        rows = (reached.join(daily.select("day").distinct(), "day", "left_semi")
                .join(daily, ["day", "product_id"], "left"))

        def buyers(days: int):
            period = Window.partitionBy("product_id").orderBy("day").rangeBetween(1 - days, 0)
            return F.hll_sketch_estimate(F.hll_union_agg("buyers").over(period))

        return rows.select("day", "product_id", buyers(WEEK).alias("buyers_7"),
                           buyers(FOUR_WEEKS).alias("buyers_28"))
