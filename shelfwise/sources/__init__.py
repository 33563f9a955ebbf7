"""Readers for stored tables, landing files, topics and replayed message streams."""

from shelfwise.sources.tables import read_table, read_table_stream, table_schema

__all__ = ["read_table", "read_table_stream", "table_schema"
           ]
