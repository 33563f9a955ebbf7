"""The popularity stream as a long-running job.

Reads purchase messages from a Kafka topic (``--servers``, ``--topic``) or,
for a replay, a folder of message files (``--files``, one message per
file), and runs :class:`shelfwise.streaming.popularity.PopularityStream`:
per message interval it counts items, stores the latest count per item and
the interval's threshold, and emits the items above the previous interval's
threshold.  The checkpoint records which messages each micro-batch held;
restarting with the same checkpoint and output neither repeats nor skips
intervals, and the carried threshold is read back from the output tables.

    spark-submit shelfwise/jobs/popularity_stream.py --servers <b:9092> --topic purchases \\
        --output <out> --checkpoint <chk> [--trigger "15 seconds"]
"""

from __future__ import annotations

import argparse

from shelfwise.session import build_session
from shelfwise.sources.logs import read_file_stream, read_topic
from shelfwise.streaming.popularity import PopularityStream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--servers")
    parser.add_argument("--topic")
    parser.add_argument("--files", help="folder of message files to replay instead of a topic")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--percentile", type=float, default=0.75)
    parser.add_argument("--lag", type=int, default=1, choices=[0, 1])
    parser.add_argument("--items", default="first_field", choices=["first_field", "product"])
    parser.add_argument("--interval", default="message", choices=["message", "micro_batch"],
                        help="one interval per message, or per trigger (processing time)")
    parser.add_argument("--trigger", default="15 seconds",
                        help="processing-time trigger; 'now' drains what is there and stops")
    args = parser.parse_args(argv)
    spark = build_session(app_name="popularity-stream")
    if args.files:
        messages, order = read_file_stream(spark, args.files), None
    else:
        # Arrival order across topic partitions: broker time, then partition and offset.
        messages = read_topic(spark, args.servers, args.topic)
        order = ("sent_at", "topic_partition", "msg_offset")
    job = PopularityStream(args.output, args.percentile, args.lag, args.items, order,
                           args.interval)
    query = job.start(messages, args.checkpoint, available_now=args.trigger == "now",
                      processing_time=None if args.trigger == "now" else args.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
