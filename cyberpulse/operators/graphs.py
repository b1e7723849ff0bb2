"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyberpulse.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with its component's smallest node.

    ``edges`` has columns ``a`` and ``b`` of one type that can be ordered; the result has
    ``node`` and ``component`` for each node that has an edge to another node.  Null ends
    and self loops are ignored.

    Alternates two steps until the edge set stops changing: every node hands
    its larger neighbours to its smallest neighbour, then its smaller
    neighbours and itself.  Each step shrinks paths to stars in a logarithmic
    number of passes, and no step gathers a node's neighbours in one place.
    """
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = cut_lineage(ordered.where("a > b").distinct())
    seen = state(current)
    while seen[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a > b").distinct()
        parent = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(parent, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        current = cut_lineage(smaller.where("a > b").distinct())
        now = state(current)
        if now == seen:
            break
        seen = now
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b").distinct()))
