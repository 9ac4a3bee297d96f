"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.session import checkpoint


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a long, b long) that is not its component's smallest: a, and that smallest as b.

    Alternates two kinds of steps until nothing changes: each node's larger
    neighbours are tied to its smallest neighbour, then its smaller ones are.
    Only minimums are gathered per node, so a node may have any number of
    edges.  The rounds grow with the logarithm of the longest path.
    """
    edges = checkpoint(_ordered(edges))
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        tied = edges.join(least, "a").select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
        edges = checkpoint(_ordered(tied.select(F.col("b").alias("a"), F.col("m").alias("b"))))


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
