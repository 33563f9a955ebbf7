"""Purchase log lines: splitting messages, keys and the eight-field record.

Log line format, comma separated, no header, no quoting::

    transaction_id,day_offset,store_id,store_zip,customer_id,customer_name,customer_zip,product

A valid record has exactly eight comma fields once one trailing carriage
return is dropped; fields 0, 2 and 4 (trimmed of spaces) are digit strings
that fit a BIGINT, leading zeros allowed; field 1 (trimmed) is a finite
number.  A rejected line gets the first failing reason below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a non-blank line is set aside, in the order they are tested.
REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"
REASON_BAD_NUMBER = "bad_number"

# Field positions of the log line format.
RECORD_FIELDS = ["transaction_id", "day_offset", "store_id", "store_zip",
                 "customer_id", "customer_name", "customer_zip", "product"]
INTEGER_FIELDS = (0, 2, 4)
NUMBER_FIELD = 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line) -> Column:
    """The line without one trailing carriage return."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line) -> Column:
    """True for an empty line or one holding only white space."""
    return F.regexp_like(F.coalesce(_col(line), F.lit("")), F.lit(r"^\s*$"))


def message_lines(value) -> Column:
    """A message value as an array of lines.

    Lines end at CRLF or at LF alone; a CR not followed by LF stays in the
    line.  A value ending in a line break has no extra empty last line.
    """
    v = _col(value)
    body = (F.when(v.endswith("\r\n"), v.substr(F.lit(1), F.length(v) - 2))
            .when(v.endswith("\n"), v.substr(F.lit(1), F.length(v) - 1))
            .otherwise(v))
    return F.split(body, r"\r?\n", -1)


def item_key(line) -> Column:
    """Text before the first comma, or the whole line; nothing is trimmed."""
    return F.substring_index(_col(line), ",", 1)


def fields(line) -> Column:
    """Comma fields of a line whose trailing CR has been dropped."""
    return F.split(_col(line), ",", -1)


def _digits_bigint(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(F.regexp_like(trimmed, F.lit(r"^[0-9]+\z")),
                  trimmed.try_cast("bigint"))


def decimal_text(text: Column) -> Column:
    """The trimmed text if it is a plain decimal number, with or without an
    exponent; null for anything else a cast would take, such as ``1.5d``."""
    trimmed = F.trim(text)
    return F.when(F.regexp_like(trimmed, F.lit(
        r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z")), trimmed)


def _finite_double(text: Column) -> Column:
    value = decimal_text(text).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_record(parts) -> Column:
    """Struct of the eight typed fields plus ``reason`` (null when valid),
    from the comma fields of a line (see :func:`fields`).

    Text fields keep their content exactly as written.
    """
    parts = _col(parts)
    n = F.size(parts)
    ints = [_digits_bigint(F.get(parts, i)) for i in INTEGER_FIELDS]
    number = _finite_double(F.get(parts, NUMBER_FIELD))
    reason = (F.when(n != 8, F.lit(REASON_FIELD_COUNT))
              .when(ints[0].isNull() | ints[1].isNull() | ints[2].isNull(),
                    F.lit(REASON_BAD_INTEGER))
              .when(number.isNull(), F.lit(REASON_BAD_NUMBER)))
    return F.struct(
        ints[0].alias("transaction_id"),
        number.alias("day_offset"),
        ints[1].alias("store_id"),
        F.get(parts, 3).alias("store_zip"),
        ints[2].alias("customer_id"),
        F.get(parts, 5).alias("customer_name"),
        F.get(parts, 6).alias("customer_zip"),
        F.get(parts, 7).alias("product"),
        reason.alias("reason"))


def _loose_bigint(text: Column) -> Column:
    """Base-10 integer after trimming spaces and one trailing CR."""
    cleaned = F.trim(drop_trailing_cr(F.trim(text)))
    return F.when(F.regexp_like(cleaned, F.lit(r"^[+-]?[0-9]+\z")), cleaned.try_cast("bigint"))


def customer_item(line) -> Column:
    """``(customer_id, item)`` for line-level baskets: field 4 is the
    customer, field 0 the item, both integers.

    Null unless the line has at least five comma fields and both parse.
    Extra fields do not matter.
    """
    parts = F.split(_col(line), ",", -1)
    customer = _loose_bigint(F.get(parts, 4))
    item = _loose_bigint(F.get(parts, 0))
    ok = (F.size(parts) >= 5) & customer.isNotNull() & item.isNotNull()
    return F.when(ok, F.struct(customer.alias("customer_id"), item.alias("item")))
