"""Connected components of many small graphs at once, on DataFrames.

The alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
few joins and aggregations over the edge list, and the number of rounds grows
with the logarithm of the component size.  Graphs are kept apart by group
columns (for example one graph per mesh or per volume), so thousands of
graphs run in the same rounds.

Each round's edges are checkpointed to the shared checkpoint folder, which
cuts the lineage and lets a lost executor recompute only the current round.

``union_roots`` is the in-task counterpart for a graph that already sits in
one task (a decoded mesh, one slice of a volume): vectorised union-find.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _undirected(edges: DataFrame, g: list[str]) -> DataFrame:
    return edges.select(*g, "src", "dst").unionByName(
        edges.select(*g, F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame, g: list[str]) -> DataFrame:
    both = _undirected(edges, g)
    low = both.groupBy(*g, "src").agg(F.min("dst").alias("m"))
    low = low.withColumn("m", F.least("m", "src"))
    # No de-duplication here: the small-star step that follows groups and
    # de-duplicates its edges anyway.
    return (both.where(F.col("dst") > F.col("src"))
            .join(low, [*g, "src"])
            .select(*g, F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame, g: list[str]) -> DataFrame:
    oriented = edges.select(
        *g, F.greatest("src", "dst").alias("src"),
        F.least("src", "dst").alias("dst")).where(F.col("src") != F.col("dst"))
    low = oriented.groupBy(*g, "src").agg(F.min("dst").alias("m"))
    leaves = (oriented.join(low, [*g, "src"])
              .select(*g, F.col("dst").alias("src"), F.col("m").alias("dst")))
    centers = low.select(*g, "src", F.col("m").alias("dst"))
    return (leaves.unionByName(centers)
            .where(F.col("src") != F.col("dst")).distinct())


def _is_star_forest(edges: DataFrame, g: list[str]) -> bool:
    """True when every leaf has one center and no center is a leaf.

    One aggregation over both ends of every edge answers both questions.
    """
    oriented = edges.select(*g, F.greatest("src", "dst").alias("leaf"),
                            F.least("src", "dst").alias("center"))
    ends = oriented.select(*g, F.col("leaf").alias("node"),
                           F.lit(1).alias("as_leaf")).unionByName(
        oriented.select(*g, F.col("center").alias("node"),
                        F.lit(0).alias("as_leaf")))
    per_node = ends.groupBy(*g, "node").agg(
        F.sum("as_leaf").alias("centers"),
        F.min("as_leaf").alias("min_role"))
    bad = (F.col("centers") > 1) | ((F.col("centers") >= 1)
                                    & (F.col("min_role") == 0))
    return per_node.where(bad).limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame,
                         group_cols: Sequence[str] = ()) -> DataFrame:
    """Component of every node: the smallest node id in its component.

    ``edges`` has the group columns plus ``src`` and ``dst``; ``nodes`` has
    the group columns plus ``node`` and may hold nodes without edges.
    Returns group columns, ``node`` and ``component``.
    """
    g = list(group_cols)
    checkpoint_root(edges.sparkSession)
    current = (edges.select(*g, "src", "dst")
               .where(F.col("src") != F.col("dst")).distinct()
               .checkpoint(eager=True))
    # Every round brings the graph nearer to stars, so this ends.
    while True:
        current = _small_star(_large_star(current, g), g).checkpoint(eager=True)
        if _is_star_forest(current, g):
            break
    labels = current.select(*g, F.greatest("src", "dst").alias("node"),
                            F.least("src", "dst").alias("center"))
    return (nodes.select(*g, "node").distinct()
            .join(labels, [*g, "node"], "left")
            .select(*g, "node",
                    F.coalesce("center", "node").alias("component")))


def union_roots(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Component root (smallest member) of each of ``n`` nodes joined by the
    edges (src, dst), for a graph that fits in one task.

    Vectorised hooking and pointer jumping: each pass hooks the larger root
    of every edge onto the smaller one and then jumps pointers until every
    node points at a root.
    """
    root = np.arange(n)
    if len(src) == 0:
        return root
    while True:
        a, b = root[src], root[dst]
        if np.array_equal(a, b):
            return root
        low = np.minimum(a, b)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
