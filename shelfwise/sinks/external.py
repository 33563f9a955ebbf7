"""Writing results to an external key-value or document store.

The store's client library is the caller's: ``make_client()`` runs once per
partition on the executor that holds it, and ``write(client, rows)``
receives that partition's rows in chunks of ``chunk_rows``.  Aggregating
before writing (one row per key) keeps the number of store calls to one
per key, not one per input line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row

DEFAULT_CHUNK_ROWS = 1000


def write_partitions(df: DataFrame, make_client: Callable[[], object],
                     write: Callable[[object, list[Row]], None],
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> None:
    """Send every row of ``df`` to the store, one client per partition."""

    def send(rows: Iterable[Row]) -> None:
        client = make_client()
        try:
            chunk: list[Row] = []
            for row in rows:
                chunk.append(row)
                if len(chunk) >= chunk_rows:
                    write(client, chunk)
                    chunk = []
            if chunk:
                write(client, chunk)
        finally:
            close = getattr(client, "close", None)
            if callable(close):
                close()

    df.foreachPartition(send)
