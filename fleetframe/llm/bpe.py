"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Text is split into pieces by the file's own normaliser and pre-tokeniser, so that their Unicode
tables apply. This module implements merging and decoding. Rows are processed independently, so no
shuffle is needed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fleetframe.errors import FleetError
from fleetframe.functions.text import null_to_empty
from fleetframe.llm.tasks import WorkerSingleton, slice_batches, to_utf8_bytes
from fleetframe.llm.tokenizer_files import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    count_packed_ids,
    pack_ids,
    read_tokenizer_json,
    with_word_cache,
)

PIECE_CACHE_SIZE = 1 << 18

_TOMBSTONE = -1


def encode_documents(
    documents: DataFrame, tokenizer: str, by_word: bool = False
) -> DataFrame:
    """Return ``doc_id, token_ids`` for each row of ``documents (doc_id, text)``, regardless of id.

    ``token_ids`` is packed as little-endian unsigned 32-bit integers; see ``unpack_ids``. Special
    tokens in the text are recognised but never added, and there is no truncation or padding. Null
    or empty text yields no ids. ``by_word`` speeds up tokenizers that discard whitespace.
    """
    return _encode(
        documents, _broadcast_codec(documents, tokenizer, by_word), decode=False
    )


def round_trip(
    documents: DataFrame, tokenizer: str, by_word: bool = False
) -> DataFrame:
    """Encode as in :func:`encode_documents` and add the ``decoded`` text, in a single pass."""
    return _encode(
        documents, _broadcast_codec(documents, tokenizer, by_word), decode=True
    )


def round_trip_digest_columns() -> list[Column]:
    """Return ``n_tokens, ids_sha256, decoded_sha256``, which summarise a :func:`round_trip` row."""
    return [
        count_packed_ids("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id, decoded`` for each row of ``encoded (doc_id, token_ids)``.

    Special tokens are included, out-of-vocabulary ids are skipped, and null is treated as empty.
    """
    codec = _broadcast_codec(encoded, tokenizer, by_word=False)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns("token_ids") for batch in _decode_batches(batches, codec)
        )

    ids = encoded.select(
        "doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
    )
    return ids.mapInArrow(
        decode_partition, ids.select("doc_id", F.lit("").alias("decoded")).schema
    )


def _broadcast_codec(
    df: DataFrame, tokenizer: str, by_word: bool
) -> WorkerSingleton[str, BytePairCodec]:
    definition = read_tokenizer_json(df.sparkSession, tokenizer)
    _check_supported(json.loads(definition))
    return WorkerSingleton(
        df.sparkSession, definition, partial(BytePairCodec, by_word=by_word)
    )


def _encode(
    documents: DataFrame, codec: WorkerSingleton[str, BytePairCodec], decode: bool
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES):
            ids = pa.array(
                codec.get().encode(to_utf8_bytes(batch["text"])), pa.binary()
            )
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "token_ids": ids})
            yield from _decode_batches([encoded], codec) if decode else [encoded]

    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("token_ids", "binary")
    return texts.mapInArrow(
        encode_partition, schema.add("decoded", "string") if decode else schema
    )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], codec: WorkerSingleton[str, BytePairCodec]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "token_ids"):
        yield batch.append_column(
            "decoded", codec.get().decode(batch["token_ids"].to_pylist())
        )


class MergeTable:
    """BPE merge rules ``(left, right, merged)`` over ids below ``n_ids``, given in rank order."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], n_ids: int) -> None:
        # Index ranks by left id, then right id, to avoid building and hashing a tuple per lookup.
        # The last entry stays empty so that lookups of _TOMBSTONE never match.
        self._ranks: list[dict[int, int]] = [{} for _ in range(n_ids + 1)]
        self._merged: list[int] = []
        for rank, (left, right, merged) in enumerate(merges):
            self._ranks[left][right] = rank
            self._merged.append(merged)

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Merge one piece's symbols, lowest rank first and then left to right, in O(n log n).

        The symbols form a doubly linked list, and a priority queue holds the candidate merges of
        adjacent pairs. Stale entries, whose pair changed after being queued, are skipped on pop.
        """
        ranks, merged_by_rank = self._ranks, self._merged
        queue = [
            (rank, pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
            if (rank := ranks[left].get(right)) is not None
        ]
        heapify(queue)
        # A single sentinel terminates both ends of the list, as index n is also index -1.
        ids = [*symbols, _TOMBSTONE]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(ids) + 1))
        while queue:
            rank, pos = heappop(queue)
            neighbour = next_pos[pos]
            if ranks[ids[pos]].get(ids[neighbour]) != rank:
                continue
            merged = ids[pos] = merged_by_rank[rank]
            ids[neighbour] = _TOMBSTONE
            left, right = prev_pos[pos], next_pos[neighbour]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[ids[left]].get(merged)) is not None:
                heappush(queue, (rank, left))
            if (rank := ranks[merged].get(ids[right])) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in ids if symbol != _TOMBSTONE]


class BytePairCodec:
    """Encodes UTF-8 texts to packed token ids and decodes them back."""

    def __init__(self, definition: str, by_word: bool = False) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = ((self._ids[a], self._ids[b], self._ids[a + b]) for a, b in pairs)
        self._merges = MergeTable(merge_rules, max(self._ids.values()) + 1)

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_vocab_spec = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        pipeline = Tokenizer.from_str(json.dumps(spec | empty_vocab_spec))
        self._normalizer = pipeline.normalizer
        self._pre_tokenizer = pipeline.pre_tokenizer

        self._spells_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._spells_bytes else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in (self._ids | self._special).items()
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

        self._encode_piece = lru_cache(PIECE_CACHE_SIZE)(self._merge_piece)
        self.encode = (
            with_word_cache(self._encode_texts) if by_word else self._encode_texts
        )

    def _encode_texts(self, texts: Sequence[bytes]) -> list[bytes]:
        return [
            b"".join(self._encode_text(text.decode(errors="replace"))) for text in texts
        ]

    def _encode_text(self, text: str) -> Iterator[bytes]:
        for part in filter(None, self._at_special.split(text)):
            if part in self._special:
                yield pack_ids([self._special[part]])
                continue
            normalised = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalised):
                yield self._encode_piece(piece)

    def _merge_piece(self, piece: str) -> bytes:
        symbols = map(self._ids.get, [*piece[:-1], piece[-1] + self._word_end])
        known_symbols = [symbol for symbol in symbols if symbol is not None]
        return pack_ids(self._merges.apply(known_symbols))

    def decode(self, packed_ids: Sequence[bytes]) -> pa.Array:
        """Decode each text's ids by concatenating their vocabulary strings.

        With a byte-level decoder, tokens are mapped back to the bytes they represent. Without a
        decoder, tokens are left unchanged and joined with spaces.
        """
        ids = np.frombuffer(b"".join(packed_ids), TOKEN_ID_DTYPE)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        valid_offsets = np.append(
            0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = np.cumsum([0, *map(len, packed_ids)]) // TOKEN_ID_DTYPE.itemsize
        token_lists = pa.ListArray.from_arrays(
            valid_offsets[offsets], tokens.drop_null()
        )
        if not self._spells_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _check_supported(spec: dict) -> None:
    """Reject options for which the ids would differ from those of the ``tokenizers`` library."""
    model = spec["model"]
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    checks = {
        "not a BPE model": model.get("type") != "BPE",
        "no pre-tokeniser": not spec["pre_tokenizer"],
        "its decoder": spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
        **{option: model.get(option) for option in options},
        **{flag: any(token[flag] for token in spec["added_tokens"]) for flag in flags},
    }
    if unsupported := [name for name, failed in checks.items() if failed]:
        raise FleetError("UNSUPPORTED_TOKENIZER", ", ".join(unsupported))
