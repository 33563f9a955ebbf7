"""Human-readable outputs: a preview of a result and the itemset text report."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows a preview shows, as a console print of the first rows does.
PREVIEW_ROWS = 10


def preview(df: DataFrame, n: int = PREVIEW_ROWS, order_by=None) -> DataFrame:
    """The first ``n`` rows (ordered when ``order_by`` is given)."""
    if order_by is not None:
        df = df.orderBy(*order_by) if isinstance(order_by, (list, tuple)) else df.orderBy(order_by)
    return df.limit(n)


def write_text_report(lines: DataFrame, path: str) -> None:
    """Write a one-column ``line`` frame as a text folder (replacing it)."""
    lines.select("line").write.mode("overwrite").text(path)
