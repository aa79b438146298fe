"""Tests for skew-handling operators that spread a hot key across multiple tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetframe.operators import ordered
from fleetframe.operators.condensation import count_sources_by_bitsets
from fleetframe.operators.doubling import compute_subtree_totals
from fleetframe.operators.joins import prefix_join, skew_join
from fleetframe.operators.reachability import count_sources, compute_transitive_closure
from fleetframe.operators.sequential import map_ordered_groups
from tests.comparison import get_physical_plan, rows


@pytest.fixture
def readings(table):
    rng = random.Random(1)
    data = [
        (rng.choice("aaab"), n, rng.choice([None, None, 1, -2, 5]))
        for n in range(-20, 80)
    ]
    return table("key string, position int, value int", *data)


def test_sliced_running_aggregates_match_window_functions(readings):
    actual = ordered.with_running_aggregates(
        readings,
        ["key"],
        ["position"],
        slice_by=F.floor(F.col("position") / 3),
        total=ordered.running_sum("value"),
        before=ordered.max_preceding("value"),
        after=ordered.min_following("value", with_own_row=True),
    )
    window = Window.partitionBy("key").orderBy("position")
    expected = readings.select(
        "*",
        F.sum("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(window.rowsBetween(0, Window.unboundedFollowing)),
    )
    assert rows(actual, *readings.columns, "total", "before", "after") == rows(expected)


@pytest.mark.parametrize("keys", [["key"], [], ["value"]])
@pytest.mark.parametrize("slice_rows", [5, 1000])
def test_row_number_matches_window_function(readings, keys, slice_rows):
    order_by = ["value", "position"]
    actual = ordered.with_running_aggregates(
        readings, keys, order_by, slice_rows=slice_rows, number=ordered.row_number()
    )
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected = readings.select("position", F.row_number().over(window))
    assert rows(actual, "position", "number") == rows(expected)


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    key_counts = facts.groupBy("key").count()

    def uses_skew_join(joined):
        total = joined.agg(F.sum("count"), F.max("id"))
        assert total.collect()[0][0] == 20_000**2 + 40_000
        return "skew=true" in get_physical_plan(total)

    assert uses_skew_join(skew_join(facts, key_counts, ["key"], "left"))
    assert not uses_skew_join(facts.join(key_counts, "key", "left"))


def test_skew_join_matches_int_and_bigint_join_keys(table):
    assert rows(
        skew_join(table("key int", (7,)), table("key bigint", (7,)), ["key"])
    ) == [(7,)]


def test_prefix_join_matches_brute_force(table):
    words = ["", "a", "ab", "abc", "b", "é", "éa"]
    texts = table(
        "scope int, text string", *((scope, word) for scope in (1, 2) for word in words)
    )
    prefixes = table(
        "scope int, prefix string", *((1, word) for word in words), (3, "a")
    )

    joined = prefix_join(texts, prefixes, ["scope"], "text", "prefix")

    expected = [
        (1, text, prefix)
        for text in words
        for prefix in words
        if text.startswith(prefix)
    ]
    assert rows(joined, "scope", "text", "prefix") == sorted(expected)


def reference_shortest_paths(edges):
    distances = {pair: 1 for pair in edges}
    for _ in edges:
        for (source, via), hops in list(distances.items()):
            for target in (end for start, end in edges if start == via):
                distances[source, target] = min(
                    distances.get((source, target), 99), hops + 1
                )
    return [(*pair, hops) for pair, hops in distances.items() if pair[0] != pair[1]]


@pytest.mark.parametrize("edges_per_task", [2, 1000])
def test_single_task_and_join_based_reachability_match_reference(table, edges_per_task):
    rng = random.Random(2)
    graphs = {
        "chain": [(n, n + 1) for n in range(11)],
        "ring": [(1, 2), (2, 3), (3, 1), (3, 3), (1, 2)],
        "tangle": [(rng.randrange(12), rng.randrange(12)) for _ in range(20)],
    }
    for i in range(40):
        sources = [*range(12), *rng.sample(range(14), i % 4)]
        graphs[f"few forks {i}"] = [(source, rng.randrange(14)) for source in sources]
    edges = table(
        "graph string, source int, target int",
        *((name, *edge) for name, graph in graphs.items() for edge in graph),
        ("ring", 1, None),
    )
    expected = [
        (name, *path)
        for name, graph in graphs.items()
        for path in reference_shortest_paths(graph)
    ]
    closure = compute_transitive_closure(edges, ["graph"], edges_per_task)
    assert rows(closure, "graph", "source", "target", "hops") == sorted(expected)

    distances = defaultdict(list)
    for name, _, target, hops in expected:
        distances[name, target].append(hops)
    sources = {path[:2] for path in expected}
    counts = [
        (*node, h.count(1), len(h), node not in sources)
        for node, h in distances.items()
    ]
    assert rows(count_sources(edges, ["graph"], edges_per_task)) == sorted(counts)
    assert rows(
        count_sources(edges, ["graph"], edges_per_task, edges_per_task)
    ) == sorted(counts)
    distinct_edges = edges.where("source <> target").distinct()
    assert rows(
        count_sources_by_bitsets(distinct_edges, ["graph"], forks_per_block=2)
    ) == sorted(counts)


def test_count_sources_scales_to_sessions_with_two_blockers(spark):
    waits = spark.range(50_000).selectExpr(
        "'ladder' AS graph", "id AS source", "explode(array(id + 1, id + 2)) AS target"
    )
    # Each session is reachable from all lower IDs, except that the second-to-last session
    # (50,000) has no blockers and so does not reach the last one.
    assert (
        count_sources(waits, ["graph"]).where("overall = least(target, 50000)").count()
        == 50_001
    )


def test_count_sources_scales_to_long_chains_and_cycles(spark):
    def build_graph(name, num_edges, target_expr):
        return spark.range(num_edges).selectExpr(
            f"'{name}' AS graph", "id AS source", target_expr
        )

    edges = (
        build_graph("short", 15_000, "id + 1 AS target")
        .union(build_graph("long", 100_000, "id + 1"))
        .union(build_graph("ring", 100_000, "(id + 1) % 100000"))
    )
    has_expected_counts = "overall = if(graph = 'ring', 99999, target) AND direct = 1"
    for edges_to_condense in (0, 100_000):
        counts = count_sources(edges, ["graph"], edges_to_condense=edges_to_condense)
        sizes = counts.where(has_expected_counts).groupBy("graph").count()
        assert rows(sizes) == [("long", 100_000), ("ring", 100_000), ("short", 15_000)]


def test_subtree_totals_match_naive_ancestor_traversal(table):
    rng = random.Random(3)
    parents = {
        n: rng.choice([None, -1, *range(n - n % 20, n - n % 20 + 20)])
        for n in range(400)
    }
    parents |= {n: n + 1 for n in range(400, 600)} | {700: 700}
    weights = {n: rng.randrange(9) for n in parents} | {700: 2**62}
    expected = dict.fromkeys(parents, 0)
    for start in parents:
        node, visited = start, set()
        while node in parents and node not in visited:
            expected[node] += weights[start]
            visited.add(node)
            node = parents[node]

    input_rows = ((node, parent, weights[node]) for node, parent in parents.items())
    totals = compute_subtree_totals(
        table("node long, parent long, pages long", *input_rows), ["pages"]
    )
    assert rows(totals) == sorted(expected.items())


def test_ordered_groups_are_not_split_by_arrow_batches(readings, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def collect_positions(group):
        records = list(group)
        yield records[0].key, [record.position for record in records]

    actual = map_ordered_groups(
        readings, ["key"], ["position"], collect_positions, "key string, all array<int>"
    )
    expected = readings.groupBy("key").agg(F.sort_array(F.collect_list("position")))
    assert rows(actual) == rows(expected)
