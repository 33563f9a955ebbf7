"""Keep the number of different shoppers per product current.

Reads the Parquet files of the purchase history as a stream, new files as they
arrive, and keeps a small summary per day and product under ``--output``; see
:class:`shelfwise.streaming.reach.ProductReach`.  With the same checkpoint and
output, a restarted job goes on where it stopped.

    spark-submit shelfwise/jobs/product_reach.py --purchases <folder> \\
        --output <out> --checkpoint <chk> [--trigger "1 minute"]
"""

from __future__ import annotations

import argparse

from shelfwise.session import build_session
from shelfwise.streaming.reach import ProductReach

PURCHASE_COLUMNS = "day_offset double, customer_id bigint, product_id bigint"


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--purchases", required=True, help="folder of Parquet files")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--trigger", default="1 minute",
                        help="processing-time trigger; 'now' drains what is there and stops")
    args = parser.parse_args(argv)
    spark = build_session(app_name="product-reach")
    purchases = spark.readStream.schema(PURCHASE_COLUMNS).parquet(args.purchases)
    query = ProductReach(args.output).start(
        purchases, args.checkpoint, available_now=args.trigger == "now",
        processing_time=None if args.trigger == "now" else args.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
