"""Nightly load of new landing files into the purchase history.

Valid lines join the history with the catalog product that their attribute text
names; invalid non-blank lines go to quarantine with file, line number and
reason.  A file that is loaded again replaces its earlier rows in both tables.
The first run takes over the purchases given with ``--history``.

    spark-submit shelfwise/jobs/history_load.py --input <landing> --catalog <products.parquet> \\
        --output <history> [--history <purchases.parquet>]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalog import match_catalog
from shelfwise.operators.ingest import parse_lines, quarantine, valid_records
from shelfwise.session import build_session, materialize
from shelfwise.sinks.history import FILES, QUARANTINE, PurchaseHistory
from shelfwise.sources.logs import read_lines


def take_over(history: PurchaseHistory, purchases: DataFrame) -> None:
    """Start an empty ``history`` with the ``purchases`` made so far."""
    spark = purchases.sparkSession
    history.add(purchases, spark.createDataFrame([], QUARANTINE), spark.createDataFrame([], FILES))


def publish(history: PurchaseHistory, purchases: DataFrame | None, lines: DataFrame, catalog: DataFrame) -> None:
    """Load landing-file ``lines``; an empty history first takes over ``purchases``."""
    spark = lines.sparkSession
    if purchases is not None and not history.loads(spark):
        take_over(history, purchases)
    parsed = materialize(parse_lines(lines))
    records = valid_records(parsed, ["file_name"])
    # One row per distinct text, written first so that a short list is broadcast.
    products = materialize(match_catalog(records, catalog).select("product", "product_id"))
    rows = records.join(products, "product", "left").withColumnRenamed("file_name", "source_file")
    history.add(rows, quarantine(parsed, [F.col("file_name").alias("source_file"), "line_no"]),
                lines.select(F.col("file_name").alias("source_file")).distinct())


def run(spark: SparkSession, input_path: str, catalog_path: str, output: str, history_path: str | None = None) -> None:
    purchases = spark.read.parquet(history_path) if history_path else None
    publish(PurchaseHistory(output), purchases, read_lines(spark, input_path), spark.read.parquet(catalog_path))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="landing location (any Hadoop path)")
    parser.add_argument("--catalog", required=True, help="products table (Parquet)")
    parser.add_argument("--output", required=True, help="folder of the history and its quarantine")
    parser.add_argument("--history", help="purchases (Parquet) that an empty history starts from")
    args = parser.parse_args(argv)
    run(build_session(app_name="history-load"), args.input, args.catalog, args.output, args.history)


if __name__ == "__main__":
    main()
