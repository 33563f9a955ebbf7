"""Streaming ingest of the purchase topic into typed rows.

Subscribes to the topic, splits each message into lines, writes valid
eight-field records to ``<output>/purchases`` and every other non-blank line
to ``<output>/quarantine`` with message id, line index and reason.  The
checkpoint makes a restart resume after the last finished micro-batch, and
a retried micro-batch rewrites its own folders, so messages are neither
lost nor written twice.

    spark-submit shelfwise/jobs/message_ingest.py --servers <b:9092> --topic purchases \\
        --output <out> --checkpoint <chk>
"""

from __future__ import annotations

import argparse

from shelfwise.session import build_session
from shelfwise.sources.logs import read_file_stream, read_topic
from shelfwise.streaming.ingest import MessageIngest


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--servers")
    parser.add_argument("--topic")
    parser.add_argument("--files", help="folder of message files to replay instead of a topic")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--trigger", default="15 seconds",
                        help="processing-time trigger; 'now' drains what is there and stops")
    args = parser.parse_args(argv)
    spark = build_session(app_name="message-ingest")
    messages = (read_file_stream(spark, args.files) if args.files
                else read_topic(spark, args.servers, args.topic))
    job = MessageIngest(args.output)
    query = job.start(messages.select("message_id", "value"), args.checkpoint,
                      available_now=args.trigger == "now",
                      processing_time=None if args.trigger == "now" else args.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
