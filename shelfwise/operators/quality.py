"""Data-quality checks run before loading or publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, cols: Sequence[str] | None = None,
                  out: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    Nulls count as equal to nulls (grouping semantics).  Most rows occur once.
    Counts of row hashes set them aside, so only the others are kept in memory
    and compared in full."""
    cols = list(cols or df.columns)
    row = F.xxhash64(*cols).alias("_row")
    again = df.groupBy(row).agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2").select("_row")
    return (df.select(*cols, row).join(again.hint("shuffle_hash"), "_row", "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
            .where(F.col(out) >= 2))


def unknown_references(refs: dict[str, DataFrame], catalog: DataFrame,
                       key: str = "product_id") -> DataFrame:
    """``source, key, references``: referenced ids missing from ``catalog``.

    ``refs`` maps a source name to a one-column frame of referenced ids
    (repeats count as references)."""
    frames = [df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("references"))
              .select(F.lit(name).alias("source"), key, "references")
              for name, df in refs.items()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.join(catalog.select(key), key, "left_anti").select("source", key, "references")


def replayed_messages(messages: DataFrame, id_col: str = "message_id",
                      value_col: str = "value") -> DataFrame:
    """Messages whose value repeats an earlier message's value.

    Messages are grouped by a SHA-256 fingerprint of the value, so only
    fixed-size keys are shuffled, never the message bodies.
    ``first_<id>`` is the earliest id with that value, ``copy_number`` 1 for
    the second occurrence, 2 for the third, ...
    """
    fp = messages.select(id_col, F.sha2(F.col(value_col), 256).alias("_fp"))
    w = Window.partitionBy("_fp").orderBy(id_col)
    ranked = fp.select(id_col, F.first(id_col).over(w).alias(f"first_{id_col}"),
                       (F.row_number().over(w) - 1).cast("int").alias("copy_number"))
    return ranked.where(F.col("copy_number") > 0)
