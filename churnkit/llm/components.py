"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.tables import discard, stored


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Link every node's neighbours (larger ones, or smaller ones and itself) to its least neighbour."""
    sides = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upward:
        sides = sides.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = sides.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    linked = sides.join(least, "u")
    if upward:
        linked = linked.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    else:
        linked = linked.select(F.col("v").alias("a"), F.col("low").alias("b")).union(least.select(F.col("u").alias("a"), F.col("low").alias("b")))
    return linked.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to another one; root is the least node it reaches.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and loops
    don't matter, rows with a null are ignored.  Each round links neighbours to
    the least one nearby, so the number of rounds grows with the logarithm of
    the longest path; a node with very many edges is reduced by partial
    aggregation before any shuffle.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = now
        older, edges = edges, stored(_stars(_stars(edges, True), False), "edges")
        discard(older)
