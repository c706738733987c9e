"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrates.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (columns a, b) can reach, as (node, root).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller neighbours.  Both are a
    minimum by node and a join, so a node with very many links is split like
    any other skewed key.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node > root").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(small.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
