"""Connected components of a graph given as an edge table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of passes grows with the logarithm of a component's size.  Minima
    are aggregated map-side and joined back, so a node with very many
    neighbours is never gathered in one task; each pass is written to shared
    storage, which keeps lineage short and survives lost executors.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"),
                                            F.least("a", "b").alias("b")).distinct()

    def towards_minimum(pairs: DataFrame, both_ways: bool) -> DataFrame:
        near = pairs
        if both_ways:
            near = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = near.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("centre"), F.least("a", "low").alias("low"))
        joined = near.join(lowest, near["a"] == lowest["centre"])
        if both_ways:
            joined = joined.where("b > a")
            return joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select(F.col("centre").alias("a"), F.col("low").alias("b")))

    current, mark = written(linked(edges), "component-links"), None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark = seen
        current = written(linked(towards_minimum(linked(towards_minimum(current, True)), False)),
                          "component-links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
