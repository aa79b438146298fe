"""Connected components of a graph with long node ids.

Uses the alternating star operations of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). They never increase the edge count, and converge in about log n iterations even for
a long chain.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.joins import skew_join
from fleetframe.session import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node of ``input_edges (a, b)``.

    The root is the smallest node of the component. Neighbours are only ever aggregated to their
    minimum, so high-degree nodes do not cause task skew.
    """
    directed = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(directed.where("node <> root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its own smallest neighbour, if smaller."""
    root_minimums = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, root_minimums, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    with_lowest = skew_join(edges, _min_neighbours(edges), ["node"], "left")
    return with_lowest.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.where("is_upper = 1 AND n > 1").isEmpty()


def contract_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one star per component, preserving connectivity.

    Used to shrink a task's local edge list before the shuffle.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = parent != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[parent[is_leaf]]])
