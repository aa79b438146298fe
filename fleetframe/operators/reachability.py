"""Compute reachability over paths of any length, in many independent directed graphs at once.

``edges`` has the columns ``source`` and ``target``, and ``graph_keys`` names the columns that
identify each graph. Cycles, self-loops and duplicate edges are allowed. Graphs are first split by
edge count. Those with at most ``edges_per_task`` edges, usually all, are each processed by one task
in a single pass. Larger ones are distributed across the cluster with the same result, using either
blockwise bitset propagation or path-doubling joins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.condensation import (
    count_sources_by_bitsets,
    build_adjacency,
    reverse_postorder,
)
from fleetframe.operators.doubling import (
    transitive_closure_by_joins,
    count_sources_by_doubling,
)
from fleetframe.operators.joins import skew_join
from fleetframe.operators.ordered import find_large_groups
from fleetframe.operators.sequential import map_ordered_groups
from fleetframe.session import materialize

EDGES_PER_TASK = 20_000
# Finding strongly connected components takes one linear pass and a few hundred bytes per edge.
EDGES_TO_CONDENSE = 1_000_000
# Enumerating pairs is quadratic, so this limit caps a task's output at a million rows per graph.
EDGES_PER_LISTING_TASK = 1_000


def compute_transitive_closure(
    edges: DataFrame,
    graph_keys: Sequence[str],
    edges_per_task: int = EDGES_PER_LISTING_TASK,
) -> DataFrame:
    """Return one row per ``source`` and other reachable node (``target``), with minimum ``hops``.

    Most sources are leaves, meaning they have no incoming edges. Only the inner nodes are
    traversed, and the leaves are then attached with a single join.
    """
    unique_edges = _distinct_edges(edges, graph_keys)
    inner_nodes = edges.select(
        *graph_keys, F.col("target").alias("source"), F.lit(True).alias("is_inner")
    )
    unique_edges = materialize(
        skew_join(unique_edges, inner_nodes.distinct(), [*graph_keys, "source"], "left")
    )
    small, large = _split_by_graph_size(
        unique_edges.where("is_inner").drop("is_inner"), graph_keys, edges_per_task
    )
    schema = small.withColumn("hops", F.lit(1)).schema.simpleString()
    inner_closure = map_ordered_groups(
        small, graph_keys, [], _bfs_from_all_nodes, schema
    )
    if large is not None:
        inner_closure = inner_closure.unionByName(
            transitive_closure_by_joins(large, graph_keys)
        )
    inner_closure = materialize(inner_closure)

    leaf_edges = unique_edges.where("is_inner IS NULL").select(
        *graph_keys, "source", F.col("target").alias("via")
    )
    indirect_paths = skew_join(
        leaf_edges,
        inner_closure.withColumnRenamed("source", "via"),
        [*graph_keys, "via"],
    )
    leaf_closure = (
        leaf_edges.withColumns({"target": F.col("via"), "hops": F.lit(0)})
        .unionByName(indirect_paths)
        .groupBy(*graph_keys, "source", "target")
        .agg((F.min("hops") + 1).alias("hops"))
    )
    return inner_closure.unionByName(leaf_closure)


def count_sources(
    edges: DataFrame,
    graph_keys: Sequence[str],
    edges_per_task: int = EDGES_PER_TASK,
    edges_to_condense: int = EDGES_TO_CONDENSE,
) -> DataFrame:
    """Return each ``target`` with its ``direct`` and ``overall`` source counts and ``is_end`` flag.

    A node never counts as its own source, and ``is_end`` marks nodes with no outgoing edges.
    Reachable pairs are not enumerated for any graph of up to ``edges_to_condense`` edges, nor for
    chains, trees and cycles of any size.
    """
    small, large = _split_by_graph_size(
        materialize(_distinct_edges(edges, graph_keys)), graph_keys, edges_per_task
    )
    count_columns = {"direct": F.lit(0).cast("long"), "overall": F.lit(0).cast("long")}
    template_df = small.drop("source").withColumns(
        {**count_columns, "is_end": F.lit(True)}
    )
    counts = map_ordered_groups(
        small,
        graph_keys,
        [],
        _count_sources_in_graph,
        template_df.schema.simpleString(),
    )
    if large is None:
        return counts
    large, huge = _split_by_graph_size(large, graph_keys, edges_to_condense)
    counts = counts.union(count_sources_by_bitsets(large, graph_keys))
    return (
        counts
        if huge is None
        else counts.union(count_sources_by_doubling(huge, graph_keys))
    )


def _distinct_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    without_self_loops = edges.where(F.col("source") != F.col("target"))
    return without_self_loops.select(*graph_keys, "source", "target").distinct()


def _split_by_graph_size(
    edges: DataFrame, graph_keys: Sequence[str], edges_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of the small graphs and of the large graphs (None if there are none)."""
    large_graphs = find_large_groups(edges, graph_keys, edges_per_task)
    if large_graphs.isEmpty():
        return edges, None
    return skew_join(edges, large_graphs, graph_keys, "left_anti"), skew_join(
        edges, large_graphs, graph_keys, "left_semi"
    )


def _bfs_from_all_nodes(edges: Iterator[tuple]) -> Iterator[tuple]:
    key_values, adjacency = build_adjacency(edges)
    for source, frontier in adjacency.items():
        visited, hops = {source}, 1
        while frontier := frontier - visited:
            yield from ((*key_values, source, target, hops) for target in frontier)
            visited |= frontier
            frontier = {target for node in frontier for target in adjacency[node]}
            hops += 1


def _count_sources_in_graph(edges: Iterator[tuple]) -> Iterator[tuple]:
    """Count each node's sources by propagating ancestor bitsets until they converge."""
    key_values, adjacency = build_adjacency(edges)
    in_degree = Counter(
        target for successors in adjacency.values() for target in successors
    )
    bitsets = {node: 1 << index for index, node in enumerate(adjacency)}
    order = reverse_postorder(adjacency)
    previous_bitsets = None
    while bitsets != previous_bitsets:
        previous_bitsets = dict(bitsets)
        for node in order:
            for target in adjacency[node]:
                bitsets[target] |= bitsets[node]
    for node, count in in_degree.items():
        yield *key_values, node, count, bitsets[node].bit_count() - 1, not adjacency[
            node
        ]
