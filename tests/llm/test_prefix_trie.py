"""Tests for the perfect hash and the conversation prefix trie. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetframe.llm.perfect_hash import NOT_FOUND, PerfectHash
from fleetframe.llm.prefix_trie import build_prefix_trie, trie_report
from fleetframe.llm.queries import shared_prefixes
from fleetframe.plans import load_equivalent_sql
from tests.comparison import assert_same_result, rows, run_in_duckdb
from tests.llm.samples import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_report(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    report = set()
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        internal_nodes = {other[:-1] for other in subtree if other}
        terminal_ids = ",".join(
            str(c) for c in ids if len(conversations[c]) == len(node)
        )
        metrics = (
            sum(len(other) == len(node) + 1 for other in subtree),
            sum(other not in internal_nodes for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        digest = sha256(terminal_ids.encode()).hexdigest()
        report.add((ids[0], len(node), parent, len(ids), *metrics, digest))
    return report


def to_turn_rows(conversations):
    return [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("size", [0, 1, 63, 20_000])
def test_hash_is_minimal_perfect_and_detects_unknown_keys(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(-(2**63), 2**63, (2 * size, 2))
    keys[::2, 0] = 7
    known_keys = keys[:size]
    unknown_keys = keys[size:]
    hash_table = PerfectHash(np.concatenate([known_keys, known_keys[::3]]))
    assert (
        sorted(hash_table.slots(known_keys))
        == list(range(len(hash_table)))
        == list(range(size))
    )
    assert (hash_table.keys[hash_table.slots(known_keys)] == known_keys).all()
    assert (hash_table.slots(unknown_keys) == NOT_FOUND).all()


@pytest.mark.parametrize("shard_rows, band_turns", [(100_000, 1024), (10, 3)])
def test_trie_matches_brute_force_regardless_of_sharding(table, shard_rows, band_turns):
    rng = Random(0)
    messages = [("user", "hi"), ("user", "😀 hello"), ("assistant", "hi")]
    conversations = {
        conv_id: rng.choices(messages, [6, 2, 1], k=rng.randint(0, 9))
        for conv_id in rng.sample(range(-200_000, 200_000), 200)
    }
    conversations |= {conv_id: messages for conv_id in list(conversations)[::3]}
    conversations |= {1: messages * 30, 2: messages * 20 + messages[::-1]}
    conv_ids_df = table("conv_id long", *zip(conversations), (None,))
    turns_df = table(TURNS_SCHEMA, *to_turn_rows(conversations))

    trie = build_prefix_trie(
        turns_df, conv_ids_df, shard_rows=shard_rows, band_turns=band_turns
    )
    actual = rows(trie_report(trie))
    expected = reference_report(conversations)
    assert (set(actual), len(actual)) == (expected, len(expected))
    depths = dict(rows(trie.nodes, "node", "depth"))
    assert all(
        depths.get(parent, -1) == d - 1
        for parent, d in rows(trie.nodes, "parent", "depth")
    )
    assert {c: depths[node] for c, node in rows(trie.ends)} == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


def test_handles_edge_case_rows(table):
    long_text = generate_text(40_000)
    turns_df = table(
        TURNS_SCHEMA,
        *[
            (1, 5, "user", long_text),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 1, "user", long_text),
        ],
        *[(3, 0, "", ""), (3, 1, "user", long_text + "!"), (None, 0, "user", "lost")],
        *[(4, 0, "a:b", "c"), (5, 0, "a", "b:c"), (5, 0, "a", "b:c")],
    )
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text)],
        3: [("", ""), ("user", long_text + "!")],
        4: [("a:b", "c")],
        5: [("a", "b:c")] * 2,
    }
    trie = build_prefix_trie(with_conflicting_columns(turns_df))
    assert set(rows(trie_report(trie))) == reference_report(expected)


def test_tied_turns_are_ordered_deterministically(table):
    tied_turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = build_prefix_trie(table(TURNS_SCHEMA, *tied_turns)).nodes
    assert rows(nodes_df, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


def test_prefix_digest_collision_raises(table, monkeypatch):
    colliding_hash = lambda *columns: original_hash(*columns[:2])
    original_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", colliding_hash)
    trie = build_prefix_trie(
        table(TURNS_SCHEMA, (1, 0, "user", "a"), (2, 0, "user", "b"))
    )
    with pytest.raises(PySparkException, match="DIGEST_COLLISION"):
        trie.nodes.collect()


def test_empty_input(table):
    assert trie_report(build_prefix_trie(table(TURNS_SCHEMA))).isEmpty()


def test_query_matches_equivalent_sql(spark, sample_dir):
    expected = run_in_duckdb(load_equivalent_sql(shared_prefixes), sample_dir)
    assert_same_result(shared_prefixes(spark, sample_dir), expected)
