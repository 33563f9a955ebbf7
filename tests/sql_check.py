"""Compare a query's DataFrame with its DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = ["purchases", "log_lines", "log_messages", "shelf_events", "carts", "products", "stores"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalize(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return normalize(tuple(value))
    return value


def rows_of(df) -> list[str]:
    return sorted(repr(normalize(tuple(r))) for r in df.collect())


def sql_rows(con, sql: str) -> list[str]:
    return sorted(repr(normalize(tuple(r))) for r in con.sql(sql).fetchall())
