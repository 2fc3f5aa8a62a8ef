"""Connected components of a graph given as pairs, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemetrics.llm.batches import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    least = F.least("node", "least")
    return (
        both.join(smallest, "node")
        .where("other > node")
        .select(F.col("other").alias("a"), least.alias("b"))
    )


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Links every node, and its smaller neighbours, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    lower = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lower.union(smallest.toDF("a", "b")).where("a > b")


def _unfinished(edges: DataFrame) -> int:
    """How many nodes are linked to several smaller ones, or to smaller and larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return nodes.where("up > 1 or (up = 1 and n > 1)").count()


def components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node of ``pairs`` but the roots themselves.

    ``pairs`` has two long columns. The root is the smallest node of a component. Each step
    replaces the links by shorter ones until every node is linked to its root only, which
    takes a number of steps that grows with the logarithm of the longest chain.
    """
    a, b = pairs.columns
    edges = pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = stored(edges, "components")
    while _unfinished(edges):
        edges = stored(_to_smallest_below(_to_smallest(edges).distinct()).distinct(), "components")
    return edges.toDF("node", "root")
