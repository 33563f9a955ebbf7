"""Product texts and the catalog products they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.attributes import typed_attributes, with_attribute_map


def text_attributes(rows: DataFrame) -> DataFrame:
    """Typed attributes of every distinct ``product`` text of ``rows``."""
    parsed = with_attribute_map(rows.select("product").distinct(), "product", "attributes")
    return parsed.select("product", "attributes", *typed_attributes("attributes"))


def match_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog product each distinct ``product`` text names, by attributes.

    Category and brand match case-insensitively, flavor likewise or both
    absent, size numerically; price and extra keys are ignored.  Stores write
    the flavor ``None`` for products without one.  The smallest matching id wins.  ``price_differs`` compares the text's price
    with the catalog's.
    """
    texts = text_attributes(rows).select(
        "product",
        F.lower(F.trim("category")).alias("_c"), F.lower(F.trim("brand")).alias("_b"),
        F.nullif(F.lower(F.trim("flavor")), F.lit("none")).alias("_f"), F.col("size").alias("_s"),
        F.col("per_unit_cost").alias("_cost"))
    catalog = catalog.select(
        "product_id", F.lower(F.trim("category")).alias("c"), F.lower(F.trim("brand")).alias("b"),
        F.lower(F.trim("flavor")).alias("f"), F.col("size").alias("s"),
        F.col("per_unit_cost").alias("cost"))
    cond = [texts["_c"] == catalog["c"], texts["_b"] == catalog["b"],
            texts["_f"].eqNullSafe(catalog["f"]), texts["_s"] == catalog["s"]]
    matched = (texts.join(catalog, cond)
               .groupBy("product")
               .agg(F.min_by(F.struct("product_id", "cost", "_cost"), "product_id").alias("m")))
    return (texts.select("product").join(matched, "product", "left")
            .select("product", F.col("m.product_id").alias("product_id"),
                    (F.col("m._cost") != F.col("m.cost")).alias("price_differs")))
