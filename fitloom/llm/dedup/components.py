"""Distributed and task-local connected components."""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common.joins import broadcast_or_salted_join
from fitloom.runtime.workspace import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in a two-column edge table to ``root``, the smallest node in its component.

    Roots have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until only stars remain; they never add edges and converge quickly even on long chains. Each
    step joins only against unresolved nodes, so that side of the join shrinks quickly.
    """
    links = _canonicalize_edges(edges, scratch)
    steps = cycle([_large_star, _small_star])
    while not (unresolved_df := scratch.stage(_find_unresolved_nodes(links))).isEmpty():
        links = _canonicalize_edges(next(steps)(links, unresolved_df), scratch)
    return links


def local_connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given a (2, n_edges) array of node ids."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _canonicalize_edges(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    oriented_df = edges.select(
        F.greatest(*edges.columns), F.least(*edges.columns)
    ).toDF("node", "root")
    return scratch.stage(oriented_df.filter("node != root").distinct())


def _find_unresolved_nodes(links: DataFrame) -> DataFrame:
    """Return each ``node`` that has a root and degree > 1, with its smallest root as ``least``."""
    endpoints_df = links.union(links.select("root", F.lit(None)))
    per_node_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("n_links")
    )
    return per_node_df.filter("least IS NOT NULL AND n_links > 1").drop("n_links")


def _large_star(links: DataFrame, tangled: DataFrame) -> DataFrame:
    """Reattach the children of each unresolved node to that node's smallest root."""
    joined_df = broadcast_or_salted_join(
        links, tangled.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(links: DataFrame, tangled: DataFrame) -> DataFrame:
    """Keep only each unresolved node's smallest root, and attach its other roots to that root."""
    joined_df = broadcast_or_salted_join(links, tangled, "node", "left")
    return joined_df.selectExpr("if(least < root, least, node) AS node", "root")
