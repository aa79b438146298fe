"""Tests for byte-level encoding, vector best-fit bin packing and sequence assembly."""

import zlib
from collections import Counter, defaultdict
from math import ceil
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetframe.errors import FleetError
from fleetframe.llm.best_fit import SequenceCapacity, index_by_rank, pack_best_fit
from fleetframe.llm.byte_level import exact_encoder
from fleetframe.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    TOKENIZER,
    packed_pieces,
)
from fleetframe.llm.sequence_packing import assemble_sequences, pack_documents
from fleetframe.llm.tokenizer_files import (
    library_encoder,
    pack_ids,
    read_tokenizer_json,
    tokenizer_path,
)
from tests.comparison import rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

CAPACITIES = [
    SequenceCapacity(64),
    SequenceCapacity(64, documents=3),
    SequenceCapacity(64, documents=6, attention=1000, weights=(1, 1, 1)),
]


@pytest.fixture(scope="module")
def ids_of(spark):
    tokenizer = Tokenizer.from_str(
        read_tokenizer_json(spark, tokenizer_path(PACKING_TOKENIZER))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def reference_chunks(ids, max_length):
    boundaries = sorted({0, *range(len(ids) % max_length, len(ids) + 1, max_length)})
    return [
        (n, start, ids[start:end])
        for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


def reference_packing(lengths, capacity):
    sequences = []
    for length in sorted(lengths, reverse=True):
        candidates = []
        for sequence_id, chunk_lengths in enumerate([*sequences, []]):
            new_lengths = np.array([*chunk_lengths, length])
            remaining = capacity.limits - [
                new_lengths.sum(),
                len(new_lengths),
                np.square(new_lengths).sum(),
            ]
            if (remaining >= 0).all():
                norm = (np.square(remaining / capacity.limits) * capacity.weights).sum()
                candidates.append((norm, sequence_id))
        _, sequence_id = min(candidates)
        sequences += [[]] * (sequence_id == len(sequences))
        sequences[sequence_id].append(length)
    return sequences


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, TOKENIZER])
def test_memoized_encoder_matches_library_encoder(spark, sample_texts, name):
    rng = Random(0)
    fragments = [*"   \n\n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u180e", *"aaZàɏ×Ж7.,!😀"]
    fragments += ["'s", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    texts = [
        (text or "").encode()
        for text in (*texts, *EDGE_CASE_TEXTS, *sample_texts.values())
    ]
    tokenizer_json = read_tokenizer_json(spark, tokenizer_path(name))
    encode = exact_encoder(tokenizer_json, memo_words=100)
    expected = library_encoder(tokenizer_json)(texts)
    assert encode(texts) == expected
    assert [ids for text in texts[:200] for ids in encode([text])] == expected[:200]


@pytest.mark.parametrize("capacity", CAPACITIES)
def test_batched_placement_matches_sequential_best_fit(capacity):
    rng = Random(1)
    lengths = [
        min(ceil(rng.expovariate(0.06)), capacity.longest_piece) for _ in range(200)
    ]
    lengths += [5] * 100
    sequences = defaultdict(list)
    for placement in pack_best_fit(Counter(lengths), capacity):
        for chunk_index in range(placement.end_rank - placement.first_rank):
            sequence_index, slot = divmod(chunk_index, placement.per_sequence)
            chunk_lengths = sequences[placement.first_sequence + sequence_index]
            assert (
                sum(chunk_lengths) == placement.first_offset + slot * placement.length
            )
            chunk_lengths.append(placement.length)
    assert sequences == dict(enumerate(reference_packing(lengths, capacity)))


def test_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**12 // length for length in range(1, 1025)}
    plan = list(pack_best_fit(counts, SequenceCapacity()))
    assert len(plan) < 5000
    assert sum(placement.end_rank - placement.first_rank for placement in plan) == sum(
        counts.values()
    )


@pytest.mark.parametrize("capacity", CAPACITIES[::2])
def test_edge_case_documents_round_trip_through_packing(documents, ids_of, capacity):
    texts = [
        *enumerate(EDGE_CASE_TEXTS[:-2]),
        (None, generate_text(900)),
        *[(20, "again and again")] * 40,
    ]
    texts += [
        (21, "a" + " a" * (capacity.longest_piece - 2)),
        (21, " a" * capacity.longest_piece),
    ]
    input_df = with_conflicting_columns(documents(*texts))
    packed_df = pack_documents(
        input_df, tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID, capacity
    )
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()

    expected = [
        (doc_id, chunk_index, start, pack_ids(ids))
        for doc_id, text in texts
        for chunk_index, start, ids in reference_chunks(
            ids_of(text), capacity.longest_piece
        )
    ]
    actual = [
        (
            *row[:3],
            sequences[row.sequence_id].token_ids[4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    lengths = [len(ids) // 4 for *_, ids in expected]
    assert [row.lengths for row in sequences] == reference_packing(lengths, capacity)


def test_packing_is_dense_and_independent_of_partitioning(
    spark, documents, sample_dir, sample_texts, ids_of
):
    actual = rows(packed_pieces(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (doc_id, chunk_index, start, len(ids), zlib.crc32(pack_ids(ids)))
        for doc_id, text in sorted(sample_texts.items())
        for chunk_index, start, ids in reference_chunks(ids_of(text), 1024)
    ]
    assert (
        len({row[5] for row in actual}) <= 1.03 * sum(row[3] for row in actual) / 1024
    )
    repartitioned_df = documents(*sample_texts.items()).repartition(3)
    repacked_df = pack_documents(
        repartitioned_df, tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    )
    assert rows(repacked_df.drop("token_ids")) == actual


def test_handles_empty_input_and_rejects_zero_capacity(documents):
    assert pack_documents(
        documents(), tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    ).isEmpty()
    with pytest.raises(FleetError, match="INVALID_CAPACITY"):
        SequenceCapacity(documents=0)


def test_rank_index_bounds_join_fanout_for_skewed_length():
    counts = {length: 50 for length in range(513, 1000)} | {1: 10**9}
    placements = list(pack_best_fit(counts, SequenceCapacity()))
    assert sum(placement.length == 1 for placement in placements) > 400

    stride, index = index_by_rank(placements)
    n_joined_rows = sum(
        min(stride, counts[entry.length] - bucket * stride) for bucket, entry in index
    )
    assert len(index) <= 3 * len(placements) and n_joined_rows <= 3 * sum(
        counts.values()
    )
    for placement in placements:
        for rank in (placement.first_rank, placement.end_rank - 1):
            assert (rank // stride, placement) in index
