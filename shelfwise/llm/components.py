"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on its smallest neighbour.

    ``edges`` go from the larger node ``a`` to the smaller ``b``.  The large
    star looks both ways and moves only larger neighbours; the small star
    looks down and moves the node with them.
    """
    if both_ways:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), "least")
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = (edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
                 .unionByName(least))
    return moved.withColumnRenamed("least", "b").where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to another.

    ``edges`` has two comparable columns ``a`` and ``b``; direction, repeats,
    self-links and nulls do not matter.  Returns ``node, root`` with one row
    per linked node, roots included.  Alternating large and small stars
    (Kiveris et al., 2014) settle in a number of rounds that grows with the
    logarithm of the longest path; each round is written to shared storage.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = stored(_stars(_stars(edges, True), False), "stars")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
