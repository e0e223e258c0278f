"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.tables import skew_join, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column `edges`. A component's root is its smallest node.

    Edges are rewired until each component is a star. This converges in few iterations even for long chains, and never
    increases the edge count. Minima are aggregated before the join, so no task collects all neighbours of a
    high-degree node.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        edges = stored(
            edges.filter(F.col("node") != F.col("root")).distinct(), "components"
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component root (smallest node) of nodes 0 to num_nodes - 1, for edges held in a single task."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = skew_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return skew_join(edges, _min_neighbours(edges), ["node"]).select(
        node.alias("node"), F.col("lowest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0
