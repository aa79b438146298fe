"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within the Hamming radius share a variant that is within half the radius of each.
Every distinct fingerprint therefore emits all such variants, a shuffle co-locates equal variants,
and colliding fingerprints become candidate pairs that are verified and linked.

At radius 4 a fingerprint has 2,081 variants. They are partitioned by a bucket id built from parities
of the variant's bits, so one fingerprint's variants fall into few buckets (137 with 16 parities).
Its variants for the same bucket are shuffled as a single row and expanded on the reduce side.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetframe.llm.components import find_connected_components, contract_edges
from fleetframe.llm.rows import join_document_rows
from fleetframe.llm.text import ascii_lower, shingle_hashes, words
from fleetframe.operators.joins import skew_join
from fleetframe.session import materialize

SHINGLE_SIZE = 4
HAMMING_RADIUS = 4

FINGERPRINT_BITS = 64
MIN_BUCKET_BITS = 12
VARIANTS_PER_BUCKET = 1 << 20
LINKS_IN_MEMORY = 1 << 20


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``documents (doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits. ``component_id``
    is the smallest non-null id in the connected component, or null if all its ids are null. Texts
    with no words, including null, have fingerprint 0 and are linked like any other. Long texts are
    not truncated, so every shingle contributes. Duplicate rows get the same result, and empty input
    returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, F.col("doc_id"), shingle_words)
    )
    clusters = _min_label_per_component(fingerprints, F.col("doc_id"), radius)
    assignments = skew_join(fingerprints, clusters, ["fingerprint"], "left")
    return assignments.select(
        "doc_id", "fingerprint", F.col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the full row with the smallest id from each :func:`find_near_duplicates` cluster.

    Null ids sort last, and ties on id are broken by a hash of the text.
    """
    key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")
    )
    fingerprints = compute_fingerprints(documents, key.alias("key"), shingle_words)
    clusters = _min_label_per_component(fingerprints, F.col("key"), radius)
    canonical_keys = clusters.where("own = smallest").select(F.col("own").alias("key"))
    return join_document_rows(documents, key, canonical_keys).select("row.*")


def compute_fingerprints(
    documents: DataFrame, label: Column, shingle_words: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``label`` and ``fingerprint``, the bitwise strict majority of the shingle hashes as a long."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "fingerprint", _majority_bits(batch["hashes"]))

    hashes = shingle_hashes(words(ascii_lower("text")), shingle_words)
    schema = StructType(list(documents.select(label).schema)).add("fingerprint", "long")
    return documents.select(label, hashes.alias("hashes")).mapInArrow(
        fingerprint_batches, schema
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    end_offsets = np.cumsum(hashes.value_lengths().to_numpy())
    majority = np.zeros((len(hashes), FINGERPRINT_BITS), bool)
    for row, (start, end) in enumerate(pairwise([0, *end_offsets])):
        bit_counts = np.unpackbits(hash_bytes[start:end], axis=1).sum(
            axis=0, dtype=np.int32
        )
        majority[row] = bit_counts > (end - start) // 2
    return pa.array(np.packbits(majority, axis=1).view(np.int64).ravel())


def _min_label_per_component(
    signed: DataFrame, label: Column, radius: int
) -> DataFrame:
    """Return the minimum label of each distinct fingerprint (``own``) and its component (``smallest``)."""
    distinct_fingerprints = materialize(
        signed.groupBy("fingerprint").agg(F.min(label).alias("own"))
    )
    roots = find_connected_components(link_fingerprints(distinct_fingerprints, radius))
    members = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))
    min_labels = members.groupBy("root").agg(F.min("own").alias("smallest"))
    return skew_join(members, min_labels, ["root"], "left").drop("root")


def link_fingerprints(
    distinct_fingerprints: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``fingerprint`` values within the Hamming radius.

    The edges give the same connected components as linking every pair within ``radius``. The bucket
    count scales with the number of fingerprints so that each bucket's variants fit in memory. It
    does not affect which fingerprints are connected.
    """
    flip_masks = _flips(math.ceil(radius / 2))
    required_buckets = (
        distinct_fingerprints.count() * len(flip_masks) // VARIANTS_PER_BUCKET
    )
    ball = _HammingBall(flip_masks, max(MIN_BUCKET_BITS, required_buckets.bit_length()))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        verified_edges = (
            _verify_candidate_pairs(*ball.variants(bucket, fingerprints), radius)
            for bucket, fingerprints in _iter_buckets(batches)
        )
        for edges in _prune_redundant_edges(verified_edges):
            yield pa.record_batch(list(edges), names=["a", "b"])

    bucketed = distinct_fingerprints.select(
        "fingerprint", ball.bucket_column("fingerprint").alias("home")
    )
    bucketed = bucketed.select("*", F.explode(F.lit(ball.steps)).alias("step"))
    bucketed = bucketed.select(
        F.col("home").bitwiseXOR(F.col("step")).alias("bucket"), "fingerprint"
    )
    partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(find_edges, "a long, b long")


def _flips(max_bits: int) -> np.ndarray:
    """Return all bitmasks with at most ``max_bits`` bits set."""
    bit_combinations = (
        bits
        for n in range(max_bits + 1)
        for bits in combinations(range(FINGERPRINT_BITS), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


class _HammingBall:
    """The bit-flip masks that generate a fingerprint's variants, grouped by bucket offset.

    A value's bucket is the XOR of its ``bucket_bits``-wide blocks. This is linear over XOR, so a mask
    changes every fingerprint's bucket by the same XOR offset (its step): the mask's own bucket.
    """

    def __init__(self, flip_masks: np.ndarray, bucket_bits: int) -> None:
        self._shifts = range(0, FINGERPRINT_BITS, bucket_bits)
        self._last_bucket = (1 << bucket_bits) - 1
        self._flips = flip_masks[np.argsort(self._bucket(flip_masks))]
        self.steps, self._first_flip, self._n_flips = np.unique(
            self._bucket(self._flips), return_index=True, return_counts=True
        )

    def _bucket(self, values: np.ndarray) -> np.ndarray:
        folded = reduce(
            np.bitwise_xor, (values >> np.uint64(shift) for shift in self._shifts)
        )
        return folded.view(np.int64) & self._last_bucket

    def bucket_column(self, value: str) -> Column:
        blocks = (F.shiftrightunsigned(value, shift) for shift in self._shifts)
        return reduce(lambda a, b: a.bitwiseXOR(b), blocks).bitwiseAND(
            self._last_bucket
        )

    def variants(
        self, bucket: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the variants that fall in ``bucket`` and the source fingerprint of each."""
        step_indices = np.searchsorted(self.steps, self._bucket(fingerprints) ^ bucket)
        counts = self._n_flips[step_indices]
        mask_offsets = self._first_flip[step_indices] - (np.cumsum(counts) - counts)
        fingerprints = np.repeat(fingerprints, counts)
        return (
            fingerprints
            ^ self._flips[
                np.arange(len(fingerprints)) + np.repeat(mask_offsets, counts)
            ],
            fingerprints,
        )


def _iter_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(bucket, fingerprints)`` from a sorted partition, with one bucket in memory at a time."""

    def split_by_bucket() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            buckets, start_indices = np.unique(
                batch["bucket"].to_numpy(), return_index=True
            )
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            yield from zip(buckets, np.split(fingerprints, start_indices[1:]))

    for bucket, chunks in groupby(split_by_bucket(), key=itemgetter(0)):
        yield bucket, np.concatenate([fingerprints for _, fingerprints in chunks])


def _verify_candidate_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Pair each variant's fingerprints with the one nearest the variant, keeping pairs within ``radius``.

    If two fingerprints rely on this variant to match, the nearest one is within the radius of both.
    These pairs therefore give the same connectivity as an all-pairs comparison.
    """
    order = np.argsort(variants)
    same_as_next = np.diff(variants[order]) == 0
    collision_indices = order[
        np.append(same_as_next, False) | np.append(False, same_as_next)
    ]
    variants = variants[collision_indices]
    fingerprints = fingerprints[collision_indices]

    order = np.lexsort(
        (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
    )
    variants = variants[order]
    fingerprints = fingerprints[order]
    nearest = fingerprints[np.searchsorted(variants, variants)]
    distance = np.bitwise_count(fingerprints ^ nearest)
    return np.stack([fingerprints, nearest]).view(np.int64)[
        :, (distance > 0) & (distance <= radius)
    ]


def _prune_redundant_edges(found: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Remove duplicate edges and cycles within a bounded buffer; some may remain across flushes."""
    buffer, n_buffered = [], 0
    for edges in found:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= LINKS_IN_MEMORY:
            yield contract_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield contract_edges(np.hstack(buffer))
