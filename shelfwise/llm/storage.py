"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The plan that produced it is cut, a lost executor costs no more than a
    re-read, and Spark knows the measured size of the result, so later joins
    broadcast it only when it is small.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
