"""Load landing-file lines into a typed purchase table.

Valid eight-field lines become typed rows under ``<output>/purchases``;
every other non-blank line goes to ``<output>/quarantine`` with its file
name, line number and reason.  Both tables are partitioned by landing file
and reloading a file replaces all its rows in both, also when it has none left.

    spark-submit shelfwise/jobs/purchase_ingest.py --input <landing> --output <lake>
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfwise.operators.ingest import parse_lines, quarantine, require_valid, valid_records
from shelfwise.session import build_session, materialize
from shelfwise.sinks.tables import replace_partitions
from shelfwise.sources.logs import read_lines


def run(spark: SparkSession, input_path: str, output: str, fail_fast: bool = False) -> None:
    """Load the lines; with ``fail_fast`` stop at the first invalid line instead."""
    parsed = materialize(parse_lines(read_lines(spark, input_path)))
    if fail_fast:
        require_valid(parsed, ["file_name", "line_no"])
    files = parsed.select("file_name").distinct()
    replace_partitions(valid_records(parsed, ["file_name", "line_no"]),
                       f"{output}/purchases", "file_name", files)
    replace_partitions(quarantine(parsed, ["file_name", "line_no"]),
                       f"{output}/quarantine", "file_name", files)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="landing location (any Hadoop path)")
    parser.add_argument("--output", required=True, help="folder of the typed and quarantine tables")
    parser.add_argument("--fail-fast", action="store_true",
                        help="stop at the first invalid line instead of quarantining it")
    args = parser.parse_args(argv)
    run(build_session(app_name="purchase-ingest"), args.input, args.output, args.fail_fast)


if __name__ == "__main__":
    main()
