"""Tests for SimHash fingerprints, Hamming ball hashing and connected components."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetframe.llm import simhash
from fleetframe.llm.components import find_connected_components, contract_edges
from fleetframe.llm.queries import near_copies
from fleetframe.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.comparison import rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_duplicate_groups(fingerprints, radius=4):
    pairs = combinations(fingerprints, 2)
    pair_xors = ((a, b, (fingerprints[a] ^ fingerprints[b]) % 2**64) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, differing_bits in pair_xors
        if differing_bits.bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = reference_duplicate_groups(fingerprints)
    assert len(set(groups.values())) < len(groups)
    assert rows(near_copies(spark, sample_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_edge_case_rows_match_brute_force(documents):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " and a little more"])
    )
    fingerprints = {
        doc_id: to_signed_int64(reference_simhash(text))
        for doc_id, text in texts.items()
    }
    groups = reference_duplicate_groups(fingerprints)
    input_df = documents(*texts.items(), (0, None), (None, "ONE"), (None, "alone"))
    expected = [
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in [0, *texts]
    ]
    null_id_rows = [
        (None, fingerprints[3], 3),
        (None, to_signed_int64(reference_simhash("alone")), None),
    ]
    assert (
        rows(find_near_duplicates(with_conflicting_columns(input_df)))
        == sorted(null_id_rows) + expected
    )


@pytest.mark.parametrize(
    "radius, bucket_bits", [(0, 12), (1, 12), (3, 5), (4, 12), (4, 23)]
)
def test_ball_hashing_components_match_pairwise_comparison(
    table, monkeypatch, radius, bucket_bits
):
    monkeypatch.setattr(simhash, "MIN_BUCKET_BITS", bucket_bits)
    monkeypatch.setattr(simhash, "LINKS_IN_MEMORY", 50)
    rng, fingerprints = Random(radius), set()
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(15):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    edges = rows(
        link_fingerprints(table("fingerprint long", *zip(fingerprints)), radius)
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups({v: v for v in fingerprints}, radius)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain_df = spark.range(500).select(
        F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1)
    )
    star_df = spark.range(5000).select("id", F.lit(10_000))
    roots_df = find_connected_components(chain_df.union(star_df).toDF("a", "b"))
    min_chain_node = spark.range(501).agg(F.min(F.xxhash64("id"))).first()[0]
    assert rows(roots_df.groupBy("root").count()) == [(min_chain_node, 500), (0, 5000)]


@pytest.mark.parametrize("seed", range(5))
def test_edge_contraction_preserves_components(seed):
    edges = np.random.default_rng(seed).integers(-100, 100, (2, 120))
    roots = reference_connected_components(edges.ravel(), edges.T)
    assert dict(contract_edges(edges).T) == {
        node: root for node, root in roots.items() if node != root
    }


def test_drop_duplicates_keeps_one_full_row_per_group(documents):
    text = generate_text(5000)
    other_text = generate_text(100, seed=1)
    input_df = with_conflicting_columns(
        documents(
            *[(5, text), (3, text + " more"), (3, text + " more"), (None, text)],
            *[(None, other_text), (8, None), (9, " ")],
        )
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, other_text),
        (3, text + " more"),
        (8, None),
    ]


def test_empty_input(documents):
    assert find_near_duplicates(documents()).isEmpty()
