"""Connected components: of small graphs inside a task, and of a distributed edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0..count-1 joined by the edges (a, b): the smallest node each one reaches."""
    root = np.arange(count)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
        if np.array_equal(before, root):
            break
        open_edge = root[a] != root[b]
        a, b = a[open_edge], b[open_edge]
    return root


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge ``u -> v`` with the smallest end among u and all of u's neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return edges.join(low, "u")


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(u, v)``; the root is the smallest node reached.

    Alternates the large-star and small-star steps: each rewires edges towards the smallest
    neighbour, so long chains shrink by a constant factor a round and a hub's edges stay
    spread over tasks (its minimum is an aggregate, its edges meet it in a join). Every round
    is checkpointed in the session's shared folder.
    """
    def canonical(pairs: DataFrame) -> DataFrame:
        return (
            pairs.where("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct()
        )

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    current = canonical(edges).checkpoint()
    seen = state(current)
    while seen[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = canonical(_nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        near = _nearest(large)
        small = near.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            near.select("u", F.col("low").alias("v"))
        )
        current = canonical(small).checkpoint()
        now = state(current)
        if now == seen:
            break
        seen = now
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
