"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable over ``a, b`` links.

    Only nodes with a link to another node are returned; rows with nulls and
    links from a node to itself are ignored.  Each round ties every node's
    larger neighbours, then its smaller ones, to the smallest of them.  The
    number of rounds grows with the logarithm of the graph's size, long chains
    included, and no round makes more links than it got.
    """
    shared_root(links.sparkSession)  # sets a local session's checkpoint folder
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
