"""Connected components of a link table, by contraction on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``a``-``b``, one row per linked node: ``node`` and its ``component``.

    Each round merges every node into its smallest neighbour and keeps the links
    between merged nodes, until none is left. With keys that are hash values, and so
    in no order along a chain, the number of rounds grows with the logarithm of the
    longest chain. The component's name is one of its nodes. Nothing is gathered on
    the driver; each round's tables are written to the shared work folder.
    """
    links = stored(_both_ways(links), "component-links")
    names = None
    while not links.isEmpty():
        merged = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("into")), "component-merges")
        if names is None:
            names = merged.select(F.col("a").alias("node"), F.col("into").alias("component"))
        else:
            step = merged.withColumnRenamed("a", "component")
            names = stored(names.join(step, "component", "left").select(
                "node", F.coalesce("into", "component").alias("component")), "component-names")
        left, right = merged.toDF("a", "into_a"), merged.toDF("b", "into_b")
        links = stored(_both_ways(links.join(left, "a").join(right, "b").select(
            F.col("into_a").alias("a"), F.col("into_b").alias("b"))), "component-links")
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return links.where("a <> b").select(ends.alias("link")).select("link.*").distinct()
