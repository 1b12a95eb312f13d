"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Finds the components of the undirected graph ``edges`` (a, b).

    Returns ``id`` and ``component``, the component's smallest id, for every
    id that is not itself the smallest; nulls and self-loops are ignored.

    Each round hangs every node under its smallest neighbour, follows these
    links upwards, and keeps only the edges between different roots.  Roots
    are smaller than all their neighbours, so their number at least halves.
    A hub's edges are pre-aggregated where grouped, and split by adaptive
    execution where joined.
    """
    def between(a, b):
        return edges_left.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()

    edges_left = edges.where("a IS NOT NULL AND b IS NOT NULL")
    edges_left = between("a", "b").checkpoint()
    found = None
    while not edges_left.isEmpty():
        parents = edges_left.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
        for _ in range(2):
            parents = _follow(parents, parents)
        parents = parents.checkpoint()
        found = parents if found is None else _follow(found, parents).unionAll(parents)
        for end in ("a", "b"):
            up = parents.select(F.col("id").alias(end), F.col("component").alias(f"{end}_root"))
            edges_left = edges_left.join(up, end, "left")
        edges_left = between(F.coalesce("a_root", "a"), F.coalesce("b_root", "b")).checkpoint()
    return edges_left.select(F.col("a").alias("id"), F.col("b").alias("component")) if found is None else found


def _follow(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Moves each node from its component to that one's parent, if it has one."""
    up = parents.select(F.col("id").alias("component"), F.col("component").alias("root"))
    return nodes.join(up, "component", "left").select("id", F.coalesce("root", "component").alias("component"))
