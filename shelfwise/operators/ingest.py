"""From raw text to typed purchase rows.

Landing files give one row per line; topic messages are whole small files
and are split into lines first.  Each non-blank line is either a valid
eight-field record or goes to quarantine with the first reason it fails;
blank lines produce nothing anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.attributes import parse_distinct_texts, product_item_key
from shelfwise.functions.lines import (
    RECORD_FIELDS, customer_item, drop_trailing_cr, fields, is_blank, item_key, message_lines,
    parse_record)


def split_messages(messages: DataFrame, id_col: str = "message_id",
                   value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line of each message: ``id_col, *keep, line_index, line``.

    Every line counts for ``line_index`` (0-based), blank ones included.
    """
    return messages.select(id_col, *keep, F.posexplode(message_lines(value_col))
                           .alias("line_index", "line")).withColumn(
        "line_index", F.col("line_index").cast("int"))


def item_keys(lines: DataFrame, line_col: str = "line", blank: str | None = None) -> DataFrame:
    """Lines with ``item`` = text before the first comma.

    Blank lines are dropped, or keyed ``blank`` when given (for example
    ``"none"``, to count blank lines as one item).
    """
    if blank is None:
        return lines.where(~is_blank(line_col)).withColumn("item", item_key(line_col))
    return lines.withColumn("item", F.when(is_blank(line_col), F.lit(blank))
                            .otherwise(item_key(line_col)))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines with the eight typed fields and ``reason`` (null when
    valid).  The input columns are kept."""
    staged = (lines.withColumn("_clean", drop_trailing_cr(line_col))
              .where(~is_blank("_clean"))
              .withColumn("_parts", fields("_clean"))
              .withColumn("_rec", parse_record("_parts")))
    return (staged.select("*", *[F.col(f"_rec.{c}").alias(c) for c in RECORD_FIELDS + ["reason"]])
            .drop("_rec", "_parts", "_clean"))


def require_valid(parsed: DataFrame, keys: Sequence[str], line_col: str = "line") -> DataFrame:
    """Fail-fast mode: raise on the first invalid line instead of setting it aside."""
    bad = parsed.where(F.col("reason").isNotNull()).select(*keys, line_col, "reason").limit(1).collect()
    if bad:
        row = bad[0].asDict()
        raise ValueError(f"invalid purchase line ({row['reason']}): {row}")
    return parsed


def valid_records(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., <eight record fields>`` for valid lines."""
    return parsed.where(F.col("reason").isNull()).select(*keys, *RECORD_FIELDS)


def quarantine(parsed: DataFrame, keys: Sequence[str], line_col: str = "line") -> DataFrame:
    """``keys..., line, reason`` for lines that are not valid records."""
    return parsed.where(F.col("reason").isNotNull()).select(*keys, line_col, "reason")


def with_product_key(records: DataFrame, product_col: str = "product",
                     out: str = "item") -> DataFrame:
    """Records with ``out`` = the ``category|brand|flavor|size`` product key;
    records whose product text lacks one are dropped.  Each distinct text is
    parsed once."""
    return (parse_distinct_texts(records, product_col, "_attrs")
            .withColumn(out, product_item_key("_attrs")).drop("_attrs")
            .where(F.col(out).isNotNull()))


def customer_item_pairs(lines: DataFrame, keys: Sequence[str] = ("file_name", "line_no"),
                        line_col: str = "line") -> DataFrame:
    """``keys..., customer_id, item`` with field 4 as the customer and
    field 0 as the item, both integers: the line-level basket keying."""
    pair = customer_item(line_col)
    return (lines.withColumn("_pair", pair).where(F.col("_pair").isNotNull())
            .select(*keys, F.col("_pair.customer_id").alias("customer_id"),
                    F.col("_pair.item").alias("item")))
