"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm.staging import stage


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges`` (a, b): node, root.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The graph
    turns into stars around the roots in a logarithmic number of steps, and no
    step holds more edges than the last. Edges of a node to itself and edges
    with a null end are ignored; a node without edges has no row.
    """
    edges = stage(_pairs(edges.select("a", "b")), "edges")
    state = None
    while (now := _state(edges)) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        edges = _hook(both, F.col("b") > F.col("a"))
        edges = stage(_hook(edges, F.lit(True)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct()
    )


def _pairs(edges: DataFrame) -> DataFrame:
    """Each edge once, the larger node first."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hook(edges: DataFrame, moved) -> DataFrame:
    """Link the neighbours of each node that ``moved`` selects, and the node itself, to its smallest neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _pairs(linked.union(least))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
