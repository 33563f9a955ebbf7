"""Bring the product sets bought together up to date after a nightly load.

The first run mines the whole purchase history and stores the supports.  Later
runs change them by the baskets of the customers that new or reloaded files
touch, and report which sets became frequent and which no longer are.  A run
without new loads changes nothing, and one that stops halfway leaves the last
result readable.

    spark-submit shelfwise/jobs/itemset_update.py --history <history> --output <results> \\
        [--input <landing> --catalog <products.parquet>]

With ``--input``, the landing files are loaded into the history first.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import history_load
from shelfwise.operators.baskets import basket_items
from shelfwise.operators.itemset_update import Supports, itemset_changes, mined_supports, updated_supports
from shelfwise.session import build_session, materialize
from shelfwise.sinks.history import PurchaseHistory
from shelfwise.sinks.manifest import Manifest

DEFAULT_SUPPORT = 0.05
SUPPORTS = "itemset array<bigint>, size int, support bigint"
CHANGES = "itemset array<bigint>, size int, support_before bigint, support_after bigint, change string"


class ItemsetResults:
    """Stored supports and changes below ``path``, one folder per run."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.manifest = Manifest(path)

    def _read(self, spark: SparkSession, run: dict, table: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.path}/{run['folder']}/{table}")

    def supports(self, spark: SparkSession, run: dict) -> Supports:
        return Supports(self._read(spark, run, "supports", SUPPORTS), run["complete_from"], run["min_count"])

    def frequent(self, spark: SparkSession) -> DataFrame:
        """The frequent sets as of the last run: ``itemset, size, support``."""
        return self.supports(spark, self.manifest.read(spark)).frequent()

    def changes(self, spark: SparkSession) -> DataFrame:
        """What the last run changed, sets that stayed frequent included."""
        return self._read(spark, self.manifest.read(spark), "changes", CHANGES)


def refresh(spark: SparkSession, history: PurchaseHistory, results: ItemsetResults,
            fraction: float = DEFAULT_SUPPORT) -> None:
    """Make ``results`` cover all loads of ``history``."""
    loads, last = history.loads(spark), results.manifest.read(spark)
    if last and last["loads"] == loads and last["fraction"] == fraction:
        return
    run = {"folder": f"run-{uuid.uuid4().hex[:12]}", "loads": loads, "fraction": fraction}
    folder = f"{results.path}/{run['folder']}"

    def baskets(covered: list[str]) -> DataFrame:
        return materialize(basket_items(history.purchases(spark, covered), "customer_id", "product_id"))

    after = baskets(loads)
    before = baskets(last["loads"]) if last else after.limit(0)
    old = results.supports(spark, last) if last else Supports(spark.createDataFrame([], SUPPORTS), 1, 1)
    if last and last["fraction"] == fraction:
        changed = history.changed_purchases(spark, last["loads"]).select(F.col("customer_id").alias("basket_id"))
        new = updated_supports(old, before, after, changed, fraction)
    else:
        new = mined_supports(after, fraction)
    new.sets.write.parquet(f"{folder}/supports")
    run |= {"complete_from": new.complete_from, "min_count": new.min_count}
    itemset_changes(old, results.supports(spark, run), before, after).write.parquet(f"{folder}/changes")
    results.manifest.publish(spark, run)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--history", required=True, help="folder of the history that the nightly load keeps")
    parser.add_argument("--output", required=True, help="folder of the stored results")
    parser.add_argument("--input", help="landing location to load first")
    parser.add_argument("--catalog", help="products table (Parquet), needed with --input")
    parser.add_argument("--support", type=float, default=DEFAULT_SUPPORT)
    args = parser.parse_args(argv)
    if args.input and not args.catalog:
        parser.error("--input needs --catalog")
    spark = build_session(app_name="itemset-update")
    if args.input:
        history_load.run(spark, args.input, args.catalog, args.history)
    refresh(spark, PurchaseHistory(args.history), ItemsetResults(args.output), args.support)


if __name__ == "__main__":
    main()
