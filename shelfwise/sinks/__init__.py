"""Idempotent result writers (per batch, per run, per key) and previews."""

from shelfwise.sinks.tables import BatchTable, VersionedTable, overwrite_partitions, path_exists

__all__ = ["BatchTable", "VersionedTable", "overwrite_partitions", "path_exists"]
