"""Test byte-pair encoding and decoding against the tokenizers library and a naive merge loop."""

import json
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetframe.errors import FleetError
from fleetframe.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode_documents,
    encode_documents,
)
from fleetframe.llm.queries import TOKENIZER, bpe_digests
from fleetframe.llm.tokenizer_files import (
    pack_ids,
    read_tokenizer_json,
    tokenizer_path,
    unpack_ids,
    with_word_cache,
)
from tests.comparison import get_physical_plan, rows
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def codec(word_tokenizer):
    return BytePairCodec(word_tokenizer.to_str(), by_word=True)


@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.permutations(list(product(range(5), repeat=2))),
)
def test_merge_table_matches_naive_merge_loop(symbols, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs[:15])}
    expected = list(symbols)
    while candidates := [
        (merges[p], i) for i, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged_id), i = min(candidates)
        expected[i : i + 2] = [merged_id]
    merge_rules = [(*pair, merged_id) for pair, (_, merged_id) in merges.items()]
    assert MergeTable(merge_rules, n_ids=18).apply(symbols) == expected


@given(
    st.lists(st.text() | st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "\u0301"]))
)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(
    codec, word_tokenizer, parts
):
    ids = word_tokenizer.encode("".join(parts), add_special_tokens=False).ids
    assert codec.encode(["".join(parts).encode()]) == [pack_ids(ids)]
    assert codec.decode([pack_ids(ids)]).to_pylist() == [
        word_tokenizer.decode(ids, False)
    ]


def test_bpe_digests_match_reference_tokenizer(
    spark, sample_dir, sample_texts, word_tokenizer
):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = word_tokenizer.encode(text, add_special_tokens=False).ids
        results = pack_ids(ids), word_tokenizer.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(sha256(result).hexdigest() for result in results))
        )
    digests = bpe_digests(spark, sample_dir)
    assert rows(digests) == expected
    assert "Exchange" not in get_physical_plan(digests)


@pytest.mark.parametrize(
    "name, by_word",
    [(TOKENIZER, True), (TOKENIZER, False), (BYTE_TOKENIZER_FILE, False)],
)
def test_edge_case_rows_match_reference_tokenizer(spark, documents, name, by_word):
    path = tokenizer_path(name)
    reference = Tokenizer.from_str(read_tokenizer_json(spark, path))
    texts = [(None, "no id"), (0, None), *enumerate(EDGE_CASE_TEXTS)]
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in texts
    ]
    encoded = encode_documents(
        with_conflicting_columns(documents(*texts)), path, by_word
    )
    assert rows(encoded.select("doc_id", unpack_ids("token_ids"))) == expected
    assert rows(decode_documents(encoded, path)) == [
        (doc_id, reference.decode(ids, False)) for doc_id, ids in expected
    ]


def test_unknown_and_null_ids_decode_to_empty_string(table, word_tokenizer):
    ids = [5, 2**32 - 1, 60_000, 7]
    encoded = table("doc_id long, token_ids binary", (1, pack_ids(ids)), (2, None))
    decoded = decode_documents(encoded, tokenizer_path(TOKENIZER))
    assert rows(decoded) == [(1, word_tokenizer.decode(ids)), (2, "")]


def test_small_word_cache_does_not_change_results():
    encode = with_word_cache(
        lambda texts: [b"".join(text.upper().split()) for text in texts], 4
    )
    for start in range(20):
        words = [b"w%d" % n for n in range(start, start + 7)]
        assert encode([b" ".join(words), b""]) == [b"".join(words).upper(), b""]


def test_rejects_unsupported_tokenizers(spark, documents, tmp_path):
    tokenizer_json = read_tokenizer_json(spark, tokenizer_path(BYTE_TOKENIZER_FILE))
    with pytest.raises(FleetError, match="TOKENIZER_KEEPS_SPACES"):
        BytePairCodec(tokenizer_json, by_word=True)
    spec = json.loads(tokenizer_json)
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(FleetError, match="UNSUPPORTED_TOKENIZER: dropout"):
        encode_documents(documents(), tokenizer_path("random.json", str(tmp_path)))


def test_empty_input(documents):
    assert encode_documents(documents(), tokenizer_path(TOKENIZER)).isEmpty()
