"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, long ids);
    a component is named by its smallest node.

    Repeats two steps until every component is a star. First every node links
    its larger neighbours to the smallest node it knows, then its smaller ones
    and itself. Both keep the components and shorten paths, so the number of
    rounds grows with the logarithm of the longest path. Neighbours are only
    ever reduced to their minimum, never gathered.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.distinct())
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Now a > b in every row.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # One row for the link of b, and one for that of a, to the smallest.
        ends = F.explode(F.array("a", "b"))
        edges = cut_lineage(large.join(least, "a").select(ends.alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one centre only."""
    ends = edges.selectExpr("a node", "1 up", "0 down").union(edges.selectExpr("b", "0", "1"))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()
