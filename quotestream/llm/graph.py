"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component is its smallest node.

    Alternates two steps until only stars are left: every node hangs its larger neighbours,
    then its smaller ones, below the smallest node it knows. Each round is two aggregations and
    joins, so a node with very many neighbours is never gathered in one place, and the number
    of rounds grows with the logarithm of the graph. Nodes without an edge do not appear.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _only_stars(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _hang(both, both.where("b > a"))
        links = saved(_hang(links, links), "edges")
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return saved(leaves.union(links.select("b", "b").distinct()), "components")


def _only_stars(links: DataFrame) -> bool:
    """Whether every larger end of ``links`` has one edge only, to a node that is no larger end itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        links.select("b", F.lit(0), F.lit(1)))
    counted = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return counted.where("below > 1 or (below > 0 and above > 0)").isEmpty()


def _hang(known: DataFrame, moved: DataFrame) -> DataFrame:
    """Edges from each node's ``moved`` neighbours, and from the node, to the smallest node it knows."""
    lowest = known.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = moved.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(lowest).where("a > b").distinct()
