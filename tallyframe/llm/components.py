"""Connected components for in-memory (single-task) and distributed graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.plans.joins import lookup_join
from tallyframe.plans.staging import stage


def find_local_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component, given edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its connected component.

    ``edges`` has the columns (node, root), with root < node. Alternates large-star and small-star
    steps (Kiveris et al., 2014), which converges in a logarithmic number of rounds even on long
    chains. A node's adjacency list is never collected in a single task.
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, roots)")
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour, if it has a smaller one."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all of its roots to the smallest of those roots."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"])
    relinked = joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return relinked.distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return stage(edges.groupBy("node").agg(F.min("root").alias("lowest")))
