"""Live cart suggestions: as carts arrive, the top products to add.

The frequent pairs come from the purchase history (a batch result written
once before the stream starts); each micro-batch joins its carts to them.
Suggestions are stored per cart, and a cart seen again replaces its
earlier suggestions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.recommend import cart_holdings, recommend
from shelfwise.sinks.tables import VersionedTable
from shelfwise.streaming.runner import start_foreach_batch

SUGGESTION_SCHEMA = T.StructType([
    T.StructField("cart_id", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("product_id", T.LongType()), T.StructField("score", T.LongType()),
    T.StructField("marker", T.BooleanType())])


class CartSuggestions:
    def __init__(self, target: str, pairs: DataFrame, k: int = 5):
        self.pairs = pairs
        self.k = k
        self.table = VersionedTable(target, SUGGESTION_SCHEMA, ["cart_id"], marker="marker")

    def process(self, carts: DataFrame, micro_batch: int) -> None:
        recs = recommend(cart_holdings(carts), "cart_id", self.pairs, self.k)
        markers = carts.select("cart_id").distinct().select(
            "cart_id", F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("bigint").alias("product_id"),
            F.lit(None).cast("bigint").alias("score"), F.lit(True).alias("marker"))
        self.table.write(recs.withColumn("marker", F.lit(False)).unionByName(markers), micro_batch)

    def start(self, carts: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        return start_foreach_batch(carts.select("cart_id", "items"), self.process, checkpoint,
                                   available_now=available_now, processing_time=processing_time)

    def current(self, spark) -> DataFrame:
        return self.table.current(spark).drop("batch")
