"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.support import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of
    ``edges`` (columns ``a`` and ``b``; direction, repeats and loops do not matter).

    Each round merges every node into the first of its neighbours in a random order and
    keeps the edges between the merged nodes, which leaves a fraction of them, however
    long the chains are. Only aggregates and joins touch a node with many edges, so no
    task gathers them. Merges and edges of a round are written to the shared folder.
    """
    merges: list[DataFrame] = []
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "edges")
    while not edges.isEmpty():
        def place(node: str):
            return F.struct(F.xxhash64(node, F.lit(len(merges))).alias("order"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
        into = stored(first.select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("into")),
                      "merges")
        merges.append(into)
        moved = (edges.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
                 .join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b").where("x <> y"))
        edges = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("node").alias("into"), F.col("into").alias("root"))
        roots = stored(merges.pop().join(later, "into", "left")
                       .select("node", F.coalesce("root", "into").alias("into")), "roots")
    smallest = stored(roots.groupBy("into").agg(F.min("node").alias("component")), "components")
    return roots.join(smallest, "into").select("node", "component")
