"""Tests for writing token shards and reading them back by document and by sequence."""

import zlib
from unicodedata import combining, decomposition

import pyarrow as pa
import pytest

from fleetframe.errors import FleetError
from fleetframe.llm.queries import EOS_TOKEN_ID, TOKENIZER, token_shard_digests
from fleetframe.llm.token_shards import (
    TokenShard,
    read_token_documents,
    write_token_shards,
)
from fleetframe.llm.tokenizer_files import library_encoder, pack_ids, tokenizer_path
from tests.comparison import rows
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


def reference_token_layout(tokenizer, texts, eos_token_id):
    start = 0
    for doc_id, text in texts:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        yield doc_id, start, ids
        start += len(ids)


def test_query_matches_library_tokenizer(
    spark, sample_dir, sample_texts, word_tokenizer
):
    assert rows(token_shard_digests(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(pack_ids(ids)))
        for doc_id, start, ids in reference_token_layout(
            word_tokenizer, sorted(sample_texts.items()), EOS_TOKEN_ID
        )
    ]


def test_per_word_encoding_matches_full_text_under_unicode_normalization(
    word_tokenizer,
):
    characters = map(chr, range(0x30000))
    affected_chars = [
        c
        for c in characters
        if decomposition(c) or combining(c) or c != c.lower().strip()
    ]
    texts = [
        text.encode()
        for c in affected_chars
        for text in (c, f"{c}\u0323a{c}", f"\u0301{c}")
    ]
    encode_by_word, encode_full_text = (
        library_encoder(word_tokenizer.to_str(), flag) for flag in (True, False)
    )
    assert encode_by_word(texts) == encode_full_text(texts)


@pytest.mark.parametrize("end_id, length, by_word", [(2, 1, True), (70_000, 16, False)])
def test_edge_case_rows_round_trip_with_multiple_shards_and_orphan_files(
    spark, documents, configure, word_tokenizer, tmp_path, end_id, length, by_word
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        (None, "no id"),
        (-1, "#a ##"),
        (-1, "#a ##"),
        (-1, "b"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    input_df = with_conflicting_columns(documents(*reversed(texts)))
    output_dir = tmp_path / "odd [name]"
    tokenizer_file = tokenizer_path(TOKENIZER)
    manifest_df = write_token_shards(
        input_df, str(output_dir), tokenizer_file, end_id, length, 50, by_word
    )
    assert manifest_df.count() > 1
    (output_dir / "shard-000000-lost.arrow").write_bytes(b"half a file")
    assert rows(read_token_documents(spark, str(output_dir))) == [
        (doc_id, start, pack_ids(ids))
        for doc_id, start, ids in reference_token_layout(word_tokenizer, texts, end_id)
    ]


def test_null_id_documents_are_spread_across_shards(
    documents, configure, word_tokenizer, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    null_id_rows = [
        (None, text) for text in sorted(generate_text(9, seed=n) for n in range(200))
    ]
    texts = [*null_id_rows, *((n, "numbered") for n in range(400))]
    input_df = documents(*reversed(texts))
    manifest_df = write_token_shards(
        input_df, str(tmp_path), tokenizer_path(TOKENIZER), EOS_TOKEN_ID
    )
    assert max(rows(manifest_df, "n_documents")) < (len(null_id_rows),)
    assert rows(read_token_documents(input_df.sparkSession, str(tmp_path))) == [
        (doc_id, start, pack_ids(ids))
        for doc_id, start, ids in reference_token_layout(
            word_tokenizer, texts, EOS_TOKEN_ID
        )
    ]


def test_sequence_random_access_is_zero_copy(documents, word_tokenizer, tmp_path):
    texts = [(n, generate_text(20, seed=n)) for n in range(10)]
    tokenizer_file = tokenizer_path(TOKENIZER)
    (entry,) = write_token_shards(
        documents(*texts), str(tmp_path), tokenizer_file, 2, 32, 4
    ).collect()
    ids = [
        token
        for _, _, doc_tokens in reference_token_layout(word_tokenizer, texts, 2)
        for token in doc_tokens
    ]
    padding = -len(ids) % 32
    assert (entry.n_tokens, entry.n_documents) == (len(ids), 10)
    with TokenShard(str(tmp_path / entry.file)) as shard:
        allocated_before = pa.total_allocated_bytes()
        sequences = [shard[n] for n in range(entry.n_sequences)]
        assert pa.total_allocated_bytes() <= allocated_before
        assert len(shard) == entry.n_sequences
        assert {
            (len(token_array), token_array.type) for token_array, _ in sequences
        } == {(32, pa.uint16())}
        tokens, mask = (
            pa.concat_arrays(arrays).to_pylist() for arrays in zip(*sequences)
        )
    assert tokens == ids + [2] * padding
    assert mask == [True] * len(ids) + [False] * padding


def test_handles_empty_input_and_rejects_overwrite(spark, documents, tmp_path):
    tokenizer_file = tokenizer_path(TOKENIZER)
    assert write_token_shards(documents(), str(tmp_path), tokenizer_file, 2).isEmpty()
    assert read_token_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FleetError, match="PATH_EXISTS"):
        write_token_shards(documents(), str(tmp_path), tokenizer_file, 2)


def test_shard_size_is_configurable(documents, tmp_path):
    input_df = documents(*((n, "some words") for n in range(95)))
    output_dir = f"{tmp_path}/tokens"
    tokenizer_file = tokenizer_path(TOKENIZER)
    manifest_df = write_token_shards(
        input_df, output_dir, tokenizer_file, EOS_TOKEN_ID, shard_documents=32
    )
    assert rows(manifest_df, "n_documents") == [(31,), (32,), (32,)]
