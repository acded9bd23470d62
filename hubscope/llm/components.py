"""Connected components of a large graph of links, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscope.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``edges`` holds ``a`` and ``b`` (integers; direction, repeats and loops do not matter). Returns
    ``node`` and ``component``. An empty graph gives an empty table.

    Alternates two star steps until only stars are left: larger neighbours of a node move to its smallest
    neighbour, then smaller ones do. The number of steps grows with the logarithm of the longest chain.
    Minima are aggregated before their shuffle, and a node with very many links only ever meets them in
    a join that Spark can split. Each step is written to the shared folder, so that a lost executor costs
    one step.
    """
    current = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
               .filter("u <> v").distinct())
    current = stored(current, "links")
    while _has_chains(current):
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(smallest, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                         F.col("m").alias("v")).distinct())
        current = stored(small, "links")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _has_chains(links: DataFrame) -> bool:
    """Whether some node has two smaller neighbours, or both a smaller and a larger one."""
    ends = links.selectExpr("u AS node", "v", "false AS hub").unionByName(links.selectExpr("v AS node", "null AS v", "true AS hub"))
    seen = ends.groupBy("node").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.max("hub").alias("hub"))
    return not seen.filter("low < high OR (hub AND low IS NOT NULL)").isEmpty()
