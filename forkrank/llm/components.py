"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkrank.config import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (``a``, ``b``: long);
    the component is its smallest node.

    Alternates two steps that keep components whole and never add edges: every
    node links its larger neighbours to the smallest node it sees, then its
    smaller ones.  The graph ends as stars around the smallest nodes, after a
    number of turns that grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    last = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(smallest, "a")
        edges = (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(joined.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
                 .checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
