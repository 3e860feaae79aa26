"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelens.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); ``component`` is the smallest node reachable.

    Alternates two steps until every node hangs on its component's smallest
    one: each node's larger neighbours, then its smaller ones, are linked to
    the smallest node among them.  Both steps are joins and minimum
    aggregates over narrow rows, so a node with very many links is no
    bottleneck.  Each pass is written to the shared folder.
    """
    def linked_to_least(sides: DataFrame) -> DataFrame:
        least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return sides.join(least, "a")

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = linked_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = linked_to_least(larger)
        edges = stored(smaller.selectExpr("stack(2, a, least, b, least) as (a, b)").where("a <> b").distinct(), "links")
        roles = edges.selectExpr("stack(2, a, 1, 0, b, 0, 1) as (node, hangs, holds)")
        open_nodes = roles.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
        if open_nodes.where("hangs > 1 or (hangs > 0 and holds > 0)").isEmpty():
            break
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of ``size`` nodes by the links ``a`` - ``b``."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
