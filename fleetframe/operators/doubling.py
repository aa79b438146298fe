"""Reachability in graphs too large for one task, using joins that double the path length each pass.

``edges`` holds distinct ``source, target`` pairs without self-loops, and ``scope`` lists the key
columns that identify each graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import is_true, or_zero
from fleetframe.operators.joins import skew_join
from fleetframe.session import materialize


def transitive_closure_by_joins(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return every reachable ``source, target`` pair of distinct nodes with its minimum ``hops``.

    Each iteration extends the longest known paths by every known path.
    """
    pair_key = [*scope, "source", "target"]
    closure = new_paths = materialize(edges.withColumn("hops", F.lit(1)))
    max_hops = 1
    while not (frontier := new_paths.where(F.col("hops") == max_hops)).isEmpty():
        prefixes = frontier.select(*scope, "source", F.col("target").alias("via"))
        suffixes = closure.withColumnRenamed("source", "via")
        extended = (
            skew_join(prefixes, suffixes, [*scope, "via"])
            .where(F.col("source") != F.col("target"))
            .groupBy(*pair_key)
            .agg((F.min("hops") + max_hops).alias("hops"))
        )
        new_paths = materialize(extended.join(closure, pair_key, "left_anti"))
        closure = closure.unionByName(new_paths)
        max_hops *= 2
    return closure


def count_sources_by_doubling(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each ``target``'s ``direct`` and ``overall`` source counts and ``is_end`` (sink) flag.

    Nodes with one successor form trees rooted at a cycle, a sink or a fork (a node with several
    successors). Within a tree, only sizes are propagated. Reachable pairs are enumerated only for
    forks, each weighted by the size of its tree.
    """
    node_key = [*scope, "node"]
    nodes = _compute_node_degrees(edges, scope).withColumn(
        "size", F.lit(1).cast("long")
    )
    levels = _run_pointer_doubling(nodes, scope, ["size"])
    pointers = levels[-1]

    is_own_root = F.col("source") == F.col("ahead")
    fork_weights = (
        skew_join(
            _compute_fork_reachability(edges, levels, scope),
            pointers.select(*node_key, "ahead"),
            node_key,
        )
        .groupBy(*node_key)
        .agg(F.sum("weight").alias("weight"), F.some(is_own_root).alias("has_own_tree"))
    )
    own_tree_size = F.when(~is_true("has_own_tree"), F.coalesce("ring_size", "size"))
    return (
        pointers.where("direct > 0")
        .join(_compute_cycle_totals(pointers, scope, ["size"]), node_key, "left")
        .join(fork_weights, node_key, "left")
        .select(
            *scope,
            F.col("node").alias("target"),
            "direct",
            (or_zero(own_tree_size) + or_zero("weight") - 1).alias("overall"),
            (F.col("exits") == 0).alias("is_end"),
        )
    )


def compute_subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum ``weights`` over each ``node`` and all nodes that reach it through ``parent`` links.

    Nodes must be unique and weights must be non-null longs. A null or unknown parent ends a chain.
    Each node is counted once, even in a cycle. Only totals are propagated, never ancestor lists.
    """
    valid_parents = nodes.select(F.col("node").alias("ahead"), F.lit(1).alias("exits"))
    linked = skew_join(
        nodes.withColumnRenamed("parent", "ahead"), valid_parents, ["ahead"], "left"
    )
    # Intermediate sums count a cycle's weights once per traversal, which could overflow a long.
    decimal_weights = {name: F.col(name).cast("decimal(38,0)") for name in weights}
    pointers = _run_pointer_doubling(
        linked.withColumns({**decimal_weights, "exits": or_zero("exits")}), [], weights
    )[-1]
    totals = (
        F.coalesce(f"ring_{name}", name).cast("long").alias(name) for name in weights
    )
    return pointers.join(
        _compute_cycle_totals(pointers, [], weights), "node", "left"
    ).select("node", *totals)


def _compute_cycle_totals(
    pointers: DataFrame, scope: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Return each cycle ``node`` with ``ring_<weight>`` totals over the cycle and its upstream nodes.

    A walk that never terminates has traversed its whole cycle, and every node on a cycle is the
    endpoint of some walk.
    """
    unterminated = pointers.where("is_walking")
    cycle_key = [*scope, "ring"]
    labels = unterminated.select(
        *scope, F.col("node").alias("ahead"), F.col("least").alias("ring")
    )
    labelled = skew_join(
        unterminated.select(*scope, "ahead", "own"), labels, [*scope, "ahead"]
    )
    sums = (F.sum(f"own.{name}").alias(f"ring_{name}") for name in weights)
    cycle_nodes = labelled.select(*cycle_key, F.col("ahead").alias("node")).distinct()
    return skew_join(
        cycle_nodes, labelled.groupBy(cycle_key).agg(*sums), cycle_key
    ).drop("ring")


def _compute_node_degrees(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each node's in-degree (``direct``), out-degree (``exits``) and one successor (``ahead``)."""
    is_outgoing = F.col("node") == F.col("source")
    return (
        edges.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy(*scope, "node")
        .agg(
            F.count_if(~is_outgoing).alias("direct"),
            F.count_if(is_outgoing).alias("exits"),
            F.min(F.when(is_outgoing, F.col("target"))).alias("ahead"),
        )
    )


def _run_pointer_doubling(
    nodes: DataFrame, scope: Sequence[str], weights: Sequence[str]
) -> list[DataFrame]:
    """Return the node states after walks of 1, 2, 4, ... hops through single-successor nodes.

    Doubling stops when no more walks can terminate. ``ahead`` is the walk's endpoint,
    ``is_walking`` is true if it took every hop, and ``least`` is the minimum node visited, not
    counting the final arrival. Each weight is summed over the node and all nodes that reach it in
    fewer hops than the walk length, and ``own`` holds the node's initial weights.
    """
    is_active = F.col("exits") == 1
    initial_state = {
        "ahead": F.when(is_active, F.col("ahead")).otherwise(F.col("node")),
        "is_walking": is_active,
        "least": F.col("node"),
        "own": F.struct(*weights),
    }
    levels = [materialize(nodes.withColumns(initial_state))]
    prev_active_count = None
    while active_count := levels[-1].where("is_walking").count():
        if active_count == prev_active_count and 2 ** (len(levels) - 1) >= active_count:
            break
        levels.append(materialize(_double_pointers(levels[-1], scope, weights)))
        prev_active_count = active_count
    return levels


def _double_pointers(
    pointers: DataFrame, scope: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    next_pointers = pointers.select(
        *scope,
        F.col("node").alias("ahead"),
        F.struct("ahead", "is_walking", "least").alias("next"),
    )
    incoming_weights = (
        pointers.where("is_walking")
        .groupBy(*scope, F.col("ahead").alias("node"))
        .agg(*(F.sum(name).alias(f"arrived_{name}") for name in weights))
    )
    updates = {
        "ahead": F.col("next.ahead"),
        "is_walking": F.col("is_walking") & F.col("next.is_walking"),
        "least": F.least("least", "next.least"),
        **{name: F.col(name) + or_zero(f"arrived_{name}") for name in weights},
    }
    joined = skew_join(pointers, next_pointers, [*scope, "ahead"], "left")
    return (
        joined.join(incoming_weights, [*scope, "node"], "left")
        .withColumns(updates)
        .select(pointers.columns)
    )


def _compute_fork_reachability(
    edges: DataFrame, levels: list[DataFrame], scope: Sequence[str]
) -> DataFrame:
    """Return one row per fork (``source``) and reachable ``node``, with the fork's tree ``weight``."""
    source_key = [*scope, "source"]
    node_key = [*scope, "node"]
    forks = (
        levels[-1]
        .where("exits > 1")
        .select(*node_key, "size")
        .toDF(*source_key, "weight")
    )
    fork_edges = skew_join(edges, forks, source_key, "left_semi").withColumnRenamed(
        "target", "node"
    )
    reachable = materialize(fork_edges.select(*source_key, "node"))
    if not reachable.isEmpty():
        with_roots = skew_join(
            reachable, levels[-1].select(*node_key, "ahead"), node_key
        )
        root_edges = with_roots.select(
            *source_key, F.col("ahead").alias("target")
        ).where("source <> target")
        downstream_edges = reachable.withColumnRenamed("source", "target")
        indirect = skew_join(
            transitive_closure_by_joins(root_edges.distinct(), scope),
            downstream_edges,
            [*scope, "target"],
        )
        reachable = reachable.union(indirect.select(reachable.columns))
        for pointers in levels:
            next_nodes = skew_join(
                reachable, pointers.select(*node_key, "ahead"), node_key
            ).select(*source_key, "ahead")
            reachable = materialize(reachable.union(next_nodes).distinct())
    return skew_join(reachable, forks, source_key)
