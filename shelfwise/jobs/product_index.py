"""Product item index over the purchase history.

Builds one basket per customer (distinct product ids), mines every product
set of two or more held by at least ``ceil(support * baskets)`` baskets, and
writes one document per product listing every frequent set containing it,
tagged with the run id.  The output is partitioned by ``run_id`` and a
rerun replaces its own partition; reading all partitions gives each entry
once per run.  The itemsets are also written as a text report (one line
per itemset: items, a tab, the support in parentheses) under
``<output>_report/run_id=<id>``.

    spark-submit shelfwise/jobs/product_index.py --input <purchases.parquet> --output <out> \\
        --support 0.05 --run-id <id>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.baskets import basket_items
from shelfwise.operators.index import index_documents, item_index, report_lines
from shelfwise.operators.itemsets import frequent_itemsets
from shelfwise.session import build_session, materialize
from shelfwise.sinks.reports import write_text_report
from shelfwise.sinks.tables import replace_partitions

DEFAULT_SUPPORT = 0.05


def run(spark: SparkSession, input_path: str, output: str, run_id: str,
        support: float = DEFAULT_SUPPORT, method: str = "levelwise") -> None:
    publish(spark.read.parquet(input_path), output, run_id, support, method)


def publish(purchases: DataFrame, output: str, run_id: str, support: float = DEFAULT_SUPPORT,
            method: str = "levelwise") -> None:
    """Mine the purchases and write the index and report of this run."""
    bi = basket_items(purchases, "customer_id", "product_id")
    itemsets = materialize(frequent_itemsets(bi, min_support=support, min_size=2, method=method))
    index = materialize(item_index(itemsets, "product_id"))
    docs = index_documents(index, "product_id")
    this_run = purchases.sparkSession.createDataFrame([(run_id,)], "run_id string")
    replace_partitions(index.join(docs, "product_id").withColumn("run_id", F.lit(run_id)),
                       output, "run_id", this_run)
    write_text_report(report_lines(itemsets), f"{output.rstrip('/')}_report/run_id={run_id}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="purchases table (Parquet)")
    parser.add_argument("--output", required=True, help="index folder")
    parser.add_argument("--run-id", required=True)
    parser.add_argument("--support", type=float, default=DEFAULT_SUPPORT)
    parser.add_argument("--method", default="levelwise", choices=["levelwise", "fpgrowth", "son"])
    args = parser.parse_args(argv)
    run(build_session(app_name="product-index"), args.input, args.output, args.run_id,
        args.support, args.method)


if __name__ == "__main__":
    main()
