"""Build a prefix trie over conversations to measure shared prefixes and prefix cache savings.

Each node is a distinct sequence of leading turns, identified by a 128-bit digest. Text is hashed
on the map side and never shuffled.

Sharding by prefix would skew all conversations with a common system prompt onto one task. Instead,
conversations are sharded by id, each with its full path from the root, and very long paths are
split into depth bands. Each shard indexes its nodes with a minimal perfect hash, accumulates counts
in flat arrays and propagates them bottom-up through parent slots. A node may appear in many shards,
but only its member with the smallest id, the *founder*, counts it as a child or a leaf, while all
other members count its tokens as saved. Per-shard totals can therefore be summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import is_true, null_to_empty, or_zero
from fleetframe.llm.perfect_hash import PerfectHash
from fleetframe.operators.joins import skew_join, union_all
from fleetframe.operators.ordered import (
    RunningAggregate,
    slice_by_number,
    row_number,
    with_running_aggregates,
)
from fleetframe.operators.sequential import map_ordered_groups
from fleetframe.session import materialize

SHARD_ROWS = 1 << 18
BAND_TURNS = 1 << 10

_NODE_COLUMNS = ("high", "low")
_PARENT_COLUMNS = ("parent_high", "parent_low")
_SUBTREE_COUNT_COLUMNS = ("n_convs", "n_leaves", "saved_tokens")
_SHARD_COLUMNS = (*_NODE_COLUMNS, "n_children", *_SUBTREE_COUNT_COLUMNS)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie, stored as one DataFrame of nodes and one of terminal nodes.

    ``ends (conv_id, node)`` maps each conversation to its terminal node.

    ``nodes`` has one row per node: the ``node`` and ``parent`` digests; ``depth``; ``conv_id`` and
    ``parent_conv_id``, the smallest conversation id in the node and in its parent; ``n_convs``, the
    number of conversations with this prefix; and ``n_children``. Two metrics are aggregated over the
    subtree, including the node itself: ``n_leaves``, and ``saved_tokens``, the token count of each
    node's last turn for every member but one.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    conversations: DataFrame,
    members: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = F.length,
    shard_rows: int = SHARD_ROWS,
    band_turns: int = BAND_TURNS,
) -> PrefixTrie:
    """Build the trie of ``conversations (conv_id, turn, role, text)``, with an empty root at depth 0.

    ``members (conv_id)`` may list additional conversations, which have no turns and end at the root.
    ``count_tokens`` measures text length and defaults to counting code points.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by a digest
    of role and text, and duplicate rows count as repeated turns. Rows with a null ``conv_id`` are
    ignored. Texts and conversations are never truncated. Empty input produces no root. On a digest
    collision, the job fails rather than merging distinct prefixes.
    """
    paths = materialize(_compute_prefix_hashes(conversations, members, count_tokens))
    # Prefixes with the same digest and last turn have the same parent, and so on up to the root.
    distinct_nodes = paths.groupBy(
        *_NODE_COLUMNS, *_PARENT_COLUMNS, "depth", "turn_digest", "tokens"
    ).agg(F.min("conv_id").alias("conv_id"), F.every("is_last").alias("is_leaf"))
    distinct_nodes = materialize(distinct_nodes.drop("turn_digest"))

    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(
        F.xxhash64("conv_id"),
        F.lit(max(paths.count() // shard_rows + 1, 2 * num_partitions)),
    )
    shard_counts = (
        _compute_node_contributions(paths, distinct_nodes, band_turns)
        .withColumns({"shard": shard, "band": F.floor(F.col("depth") / band_turns)})
        .groupBy("shard", "band")
        .applyInArrow(
            _aggregate_shard, ", ".join(f"{name} long" for name in _SHARD_COLUMNS)
        )
    )
    terminal_nodes = paths.where("is_last").select(
        "conv_id", _halves_to_hex(*_NODE_COLUMNS).alias("node")
    )
    return PrefixTrie(_merge_shards(distinct_nodes, shard_counts), terminal_nodes)


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return per-node metrics with ``ends_sha256``, a checksum of the conversations ending there.

    The checksum is the SHA-256 of their decimal ids, sorted ascending and comma-separated. The ids
    are concatenated in bounded chunks, which are then hashed incrementally.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    chunks = trie.ends.groupBy("node", slice_by_number("conv_id").alias("stretch"))
    digests = map_ordered_groups(
        chunks.agg(joined_ids.alias("ids")),
        ["node"],
        ["stretch"],
        _hash_member_ids,
        "node string, ends string",
    )
    return trie.nodes.join(digests, "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _compute_prefix_hashes(
    conversations: DataFrame,
    members: DataFrame | None,
    count_tokens: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per conversation and depth, with the digests of the prefix and its parent.

    A prefix digest is the XOR of the hashes of its (depth, turn) pairs. Unlike a chained hash, this
    can be computed in parallel across slices of a very long conversation.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias(
            "turn_digest"
        ),
        or_zero(count_tokens(text)).cast("long").alias("tokens"),
    )
    turns = materialize(turns)
    numbered_turns = with_running_aggregates(
        turns, ["conv_id"], ["turn", "turn_digest"], depth=row_number()
    )
    conv_ids = union_all(
        df.select("conv_id") for df in (turns, members) if df is not None
    )
    roots = (
        conv_ids.dropna()
        .distinct()
        .withColumns({"depth": F.lit(0), "tokens": F.lit(0)})
    )

    def xor(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(or_zero(b))

    def null_safe_add(a: Column, b: Column) -> Column:
        return F.coalesce(a + b, a, b)

    turn_hashes = {
        half: F.xxhash64(F.lit(half), "depth", "turn_digest") for half in _NODE_COLUMNS
    }
    paths = with_running_aggregates(
        union_all([numbered_turns.drop("turn"), roots]),
        ["conv_id"],
        ["depth"],
        slice_by_number("depth"),
        later_tokens=RunningAggregate(
            F.col("tokens"), F.sum, null_safe_add, with_own_row=False, backward=True
        ),
        **{
            half: RunningAggregate(turn_hash, F.bit_xor, xor)
            for half, turn_hash in turn_hashes.items()
        },
    )
    parent_hashes = {
        name: xor(F.col(half), turn_hashes[half])
        for name, half in zip(_PARENT_COLUMNS, _NODE_COLUMNS)
    }
    return paths.withColumns({**parent_hashes, "is_last": F.isnull("later_tokens")})


def _compute_node_contributions(
    paths: DataFrame, distinct_nodes: DataFrame, band_turns: int
) -> DataFrame:
    """Compute each conversation's contribution to the metrics of every node on its path.

    The nodes for which a conversation is the founder form a suffix of its path. The last row of a
    band carries the totals of all deeper rows, so bands can be aggregated independently.
    """
    founder_stats = distinct_nodes.groupBy("conv_id").agg(
        F.min("depth").alias("founds_from"),
        F.sum("tokens").alias("founded_tokens"),
        F.some("is_leaf").alias("founds_leaf"),
    )
    is_founder = is_true(F.col("depth") >= F.col("founds_from"))
    is_band_end = F.col("is_last") | ((F.col("depth") + 1) % band_turns == 0)
    node_savings = F.when(~is_founder, F.col("tokens"))
    descendant_savings = F.when(
        is_band_end, F.col("later_tokens") - or_zero("founded_tokens")
    )
    return skew_join(paths, founder_stats, ["conv_id"], "left").select(
        *("conv_id", "depth", *_NODE_COLUMNS, *_PARENT_COLUMNS),
        is_founder.alias("is_founder"),
        is_band_end.cast("long").alias("n_convs"),
        (is_band_end & is_true("founds_leaf")).cast("long").alias("n_leaves"),
        (or_zero(node_savings) + F.greatest(descendant_savings, F.lit(0))).alias(
            "saved_tokens"
        ),
    )


def _aggregate_shard(visits: pa.Table) -> pa.Table:
    """Aggregate one shard's node visits into partial per-node metrics."""

    def to_matrix(names: tuple[str, ...]) -> np.ndarray:
        return np.column_stack([visits[name].to_numpy() for name in names])

    nodes = to_matrix(_NODE_COLUMNS)
    parents = to_matrix(_PARENT_COLUMNS)
    node_index = PerfectHash(np.concatenate([nodes, parents]))
    visit_slots = node_index.slots(nodes)
    visit_parent_slots = node_index.slots(parents)

    # Parents of the band's top level are outside the band, so their depth stays -1.
    depths, parent_slots = np.full((2, len(node_index)), -1)
    depths[visit_slots], parent_slots[visit_slots] = (
        visits["depth"].to_numpy(),
        visit_parent_slots,
    )
    child_counts = np.bincount(
        visit_parent_slots[visits["is_founder"].to_numpy()], minlength=len(node_index)
    )
    totals = np.zeros((len(node_index), len(_SUBTREE_COUNT_COLUMNS)), np.int64)
    np.add.at(totals, visit_slots, to_matrix(_SUBTREE_COUNT_COLUMNS))

    deepest_first = np.argsort(-depths)
    level_starts = np.flatnonzero(np.diff(depths[deepest_first])) + 1
    *lower_levels, _top_level, _outside_band = np.split(deepest_first, level_starts)
    for level in lower_levels:
        np.add.at(totals, parent_slots[level], totals[level])
    return pa.table([*node_index.keys.T, child_counts, *totals.T], names=_SHARD_COLUMNS)


def _merge_shards(distinct_nodes: DataFrame, shard_counts: DataFrame) -> DataFrame:
    parent_lookup = distinct_nodes.select(*_NODE_COLUMNS, "conv_id").toDF(
        *_PARENT_COLUMNS, "parent_conv_id"
    )
    enriched_nodes = skew_join(distinct_nodes, parent_lookup, _PARENT_COLUMNS, "left")
    merged = (
        union_all([enriched_nodes, shard_counts])
        .groupBy(*_NODE_COLUMNS)
        .agg(
            F.count("depth").alias("prefixes"),
            *(
                F.max(name).alias(name)
                for name in (*_PARENT_COLUMNS, "depth", "conv_id", "parent_conv_id")
            ),
            *(
                F.sum(name).alias(name)
                for name in ("n_children", *_SUBTREE_COUNT_COLUMNS)
            ),
        )
    )
    collision_error = F.raise_error("DIGEST_COLLISION: two prefixes share a digest")
    is_node = F.when(F.col("prefixes") > 1, collision_error).otherwise(
        F.col("prefixes") == 1
    )
    return merged.where(is_node).select(
        _halves_to_hex(*_NODE_COLUMNS).alias("node"),
        F.when(F.col("depth") > 0, _halves_to_hex(*_PARENT_COLUMNS)).alias("parent"),
        *("depth", "conv_id", "parent_conv_id", "n_children", *_SUBTREE_COUNT_COLUMNS),
    )


def _halves_to_hex(*halves: str) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _hash_member_ids(stretches: Iterator[tuple]) -> Iterator[tuple]:
    first_chunk = next(stretches)
    digest = hashlib.sha256(first_chunk.ids.encode())
    for chunk in stretches:
        digest.update(f",{chunk.ids}".encode())
    yield first_chunk.node, digest.hexdigest()
