"""The ``product`` field: ``key=value;`` attribute text.

Parsing rule: remove one trailing ``;``, split on ``;``, split each piece at
its first ``=``, trim key and value, lower-case the key; pieces without
``=`` or with an empty key are ignored; for a repeated key the last value
wins.  The text varies between stores (key order, case, spaces around
``=``, a missing trailing ``;``, extra keys), so products are matched on
the parsed attributes, never on the raw text.

Parsing is a few array passes per text.  The pair array and its keys are
computed in their own projection so Spark evaluates them once per row;
callers with many repeated texts parse the distinct texts and join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.lines import decimal_text
from shelfwise.session import materialize


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pairs(product) -> Column:
    """``struct(k, v)`` per piece holding ``=`` with a non-empty key, in text order."""
    p = _col(product)
    body = F.when(p.endswith(";"), p.substr(F.lit(1), F.length(p) - 1)).otherwise(p)
    pieces = F.filter(F.split(body, ";", -1), lambda x: F.instr(x, "=") > 0)
    pairs = F.transform(pieces, lambda x: F.struct(
        F.lower(F.trim(F.substring_index(x, "=", 1))).alias("k"),
        F.trim(x.substr(F.instr(x, "=") + 1, F.lit(1 << 30))).alias("v")))
    return F.filter(pairs, lambda e: e["k"] != "")


def with_attribute_map(df: DataFrame, product_col: str = "product",
                       out: str = "attributes") -> DataFrame:
    """``df`` with ``out``: ``MAP<STRING,STRING>`` of the product text's attributes."""
    staged = (df.withColumn("_pairs", _pairs(product_col))
              .withColumn("_keys", F.transform("_pairs", lambda e: e["k"])))
    # Keep pair i when it is the last occurrence of its key.
    last = F.filter("_pairs", lambda e, i: i == F.size("_keys") - F.array_position(
        F.reverse("_keys"), e["k"]))
    return staged.withColumn(out, F.map_from_entries(last)).drop("_pairs", "_keys")


def typed_attributes(attributes) -> list[Column]:
    """category, brand, flavor, size DOUBLE and per_unit_cost DECIMAL(10,2)
    from an attribute map; absent or unparsable values are null."""
    m = _col(attributes)
    cost = decimal_text(F.try_element_at(m, F.lit("per_unit_cost")))
    size = decimal_text(F.try_element_at(m, F.lit("size")))
    return [
        F.try_element_at(m, F.lit("category")).alias("category"),
        F.try_element_at(m, F.lit("brand")).alias("brand"),
        F.try_element_at(m, F.lit("flavor")).alias("flavor"),
        size.try_cast("double").alias("size"),
        # The cast rounds half up, once; a price too large for the type is null.
        cost.try_cast("decimal(10,2)").alias("per_unit_cost"),
    ]


def product_item_key(attributes) -> Column:
    """Product key ``category|brand|flavor|size``, lower-cased.

    Flavor is empty when absent.  Null when category, brand or size is
    missing, so such lines name no product.
    """
    m = _col(attributes)

    def get(k):
        return F.try_element_at(m, F.lit(k))

    key = F.lower(F.concat_ws("|", get("category"), get("brand"),
                              F.coalesce(get("flavor"), F.lit("")), get("size")))
    return F.when(get("category").isNotNull() & get("brand").isNotNull()
                  & get("size").isNotNull(), key)


def category_key(attributes) -> Column:
    """Trimmed, lower-cased category from an attribute map, or null."""
    return F.lower(F.trim(F.try_element_at(_col(attributes), F.lit("category"))))


def parse_distinct_texts(df: DataFrame, product_col: str = "product",
                         out: str = "attributes") -> DataFrame:
    """``df`` with the attribute map of its product text, parsing each
    distinct text once: distinct texts are far fewer than lines.

    The parsed texts are written out first.  That keeps the optimizer from
    pushing filters on the attributes back below the distinct (which would
    parse every line again), and gives the join a measured small side.
    """
    texts = materialize(with_attribute_map(
        df.select(F.col(product_col).alias("_text")).distinct(), "_text", out))
    return (df.join(texts, df[product_col].eqNullSafe(texts["_text"])).drop("_text"))
