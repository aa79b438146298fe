"""Count each node's ancestors in a directed graph without building the transitive closure.

Cycles are first condensed into strongly connected components, in topological order. A component
with one successor propagates a plain count. Only a *fork*, a component with several successors, can
be double-counted where its paths reconverge, so each fork is tracked as one bit. Forks are
partitioned into blocks, and one task per block streams the components and propagates its bitsets.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import or_zero
from fleetframe.operators.joins import skew_join
from fleetframe.operators.sequential import map_ordered_groups
from fleetframe.session import materialize

FORKS_PER_BLOCK = 2048

# Adjacency map from each node to its successors. Every node is a key, including sinks.
Graph = Mapping[int, set[int]]

_NODE_STATS_SCHEMA = """
    direct long, is_end boolean, component int, tree_size long, exits array<int>, forks_so_far int
"""


def count_sources_by_bitsets(
    edges: DataFrame, scope: Sequence[str], forks_per_block: int = FORKS_PER_BLOCK
) -> DataFrame:
    """Return each ``target``'s ``direct`` and ``overall`` source counts and ``is_end`` (sink) flag.

    ``edges`` must be distinct and contain no self-loops. Each graph's edges must fit in one task
    for a single linear pass; the remaining work is parallelised by block.
    """
    scope_fields = [f"{name} {dtype}" for name, dtype in edges.select(*scope).dtypes]
    schema = ", ".join(
        [*scope_fields, f"target {dict(edges.dtypes)['target']}", _NODE_STATS_SCHEMA]
    )
    nodes = materialize(map_ordered_groups(edges, scope, [], _condense, schema))

    # A block's forks cannot reach components that precede its first fork in topological order.
    last_block = F.floor((F.col("forks_so_far") - 1) / forks_per_block)
    components = nodes.where("exits IS NOT NULL AND forks_so_far > 0").select(
        *scope,
        F.explode(F.sequence(F.lit(0), last_block)).alias("block"),
        *("component", "tree_size", "exits", "forks_so_far"),
    )
    propagate = partial(_propagate_fork_bitsets, forks_per_block=forks_per_block)
    schema = ", ".join([*scope_fields, "component int, weight long"])
    block_weights = map_ordered_groups(
        components, [*scope, "block"], ["component"], propagate, schema
    )

    component_key = [*scope, "component"]
    fork_weights = block_weights.groupBy(component_key).agg(
        F.sum("weight").alias("weight")
    )
    overall = (F.col("tree_size") + or_zero("weight") - 1).alias("overall")
    weighted_nodes = skew_join(
        nodes.where("direct > 0"), fork_weights, component_key, "left"
    )
    return weighted_nodes.select(*scope, "target", "direct", overall, "is_end")


def build_adjacency(edges: Iterator[tuple]) -> tuple[list, Graph]:
    """Return the scope values and adjacency map of a single graph."""
    graph = defaultdict(set)
    for *scope, source, target in edges:
        graph[source].add(target)
        graph.setdefault(target, set())
    return scope, graph


def reverse_postorder(graph: Graph) -> list[int]:
    """Return the nodes in reverse DFS postorder, in which only cycle edges point backwards."""
    postorder = []
    visited = set()
    stack = [(node, False) for node in graph]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack += [(node, True), *((target, False) for target in graph[node])]
    return postorder[::-1]


def _strongly_connected_components(
    graph: Graph, predecessors: Mapping[int, list[int]]
) -> Iterator[list[int]]:
    """Yield the strongly connected components in topological order, using Kosaraju's algorithm."""
    assigned = set()
    for root in reverse_postorder(graph):
        if root not in assigned:
            assigned.add(root)
            members = [root]
            for member in members:
                unassigned = [
                    source for source in predecessors[member] if source not in assigned
                ]
                assigned.update(unassigned)
                members += unassigned
            yield members


def _condense(edges: Iterator[tuple]) -> Iterator[tuple]:
    """Condense a graph into its strongly connected components and yield one row per node.

    Only the first row of each component lists its successor components in ``exits``. ``tree_size``
    counts the component's nodes plus all nodes that reach it without passing through a fork.
    """
    scope, graph = build_adjacency(edges)
    predecessors = defaultdict(list)
    for source, targets in graph.items():
        for target in targets:
            predecessors[target].append(source)
    components = list(_strongly_connected_components(graph, predecessors))
    component_ids = {
        node: component_id
        for component_id, members in enumerate(components)
        for node in members
    }

    upstream_sizes, fork_count = Counter(), 0
    for component_id, members in enumerate(components):
        successors = list(
            {component_ids[target] for node in members for target in graph[node]}
            - {component_id}
        )
        tree_size = upstream_sizes.pop(component_id, 0) + len(members)
        if len(successors) == 1:
            upstream_sizes[successors[0]] += tree_size
        fork_count += len(successors) > 1
        for node in members:
            node_stats = node, len(predecessors[node]), not graph[node]
            yield *scope, *node_stats, component_id, tree_size, (
                successors if node == members[0] else None
            ), fork_count


def _propagate_fork_bitsets(
    components: Iterator[tuple], forks_per_block: int
) -> Iterator[tuple]:
    """Yield, per component, the total tree size of this block's forks that reach it.

    Only the bitsets of pending components are held in memory. Tree sizes are bit-sliced, with one
    bitset of forks per binary digit, so a total takes a few popcounts instead of a loop over forks.
    """
    pending = defaultdict(int)
    bit_slices = defaultdict(int)
    for *scope, block, component_id, tree_size, successors, fork_count in components:
        if fork_bits := pending.pop(component_id, 0):
            slices = bit_slices.items()
            yield *scope, component_id, sum(
                (fork_bits & mask).bit_count() << shift for shift, mask in slices
            )
        fork_block, bit = divmod(fork_count - 1, forks_per_block)
        if len(successors) > 1 and fork_block == block:
            fork_bits |= 1 << bit
            for shift in range(tree_size.bit_length()):
                bit_slices[shift] |= (tree_size >> shift & 1) << bit
        for target in successors if fork_bits else ():
            pending[target] |= fork_bits
