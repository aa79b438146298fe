"""Shared encoder utilities: tokenizer file loading, token id packing, and a word-level cache."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetframe.errors import FleetError
from fleetframe.llm.tasks import to_utf8_bytes
from fleetframe.sources.filesystem import HadoopFileSystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_WORDS = 1_000_000
MAX_CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 256
# Larger slices contain a smaller proportion of distinct words.
ENCODING_SLICE_BYTES = 8 << 20

# A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Maps UTF-8 texts to their packed token ids.
Encoder = Callable[[Sequence[bytes]], list[bytes]]

_WHITESPACE_PROBE = b" It's one,  two\tand\r\n3 more. "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the local TOKENIZER_DIR."""
    if directory:
        return f"{directory}/{name}"
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FleetError("NO_TOKENIZER_FOLDER", f"set {TOKENIZER_DIR_ENV_VAR}")
    return f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{name}"


def read_tokenizer_json(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON on the driver. Executors receive the text and don't need the file."""
    return HadoopFileSystem(spark).read_text(path)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_packed_ids(packed: Column | str) -> Column:
    return (F.octet_length(packed) / TOKEN_ID_DTYPE.itemsize).cast("long")


def unpack_ids(packed: Column | str) -> Column:
    """Unpack token ids into an array of longs, preserving nulls."""

    def unpack(values: pa.Array) -> pa.Array:
        id_arrays = [
            v if v is None else np.frombuffer(v, TOKEN_ID_DTYPE)
            for v in to_utf8_bytes(values)
        ]
        return pa.array(id_arrays, pa.list_(pa.uint32())).cast(pa.list_(pa.int64()))

    return F.arrow_udf(unpack, "array<long>")(packed)


def library_encoder(definition: str, by_word: bool = False) -> Encoder:
    """Build a ``tokenizers`` encoder that adds no special tokens and never truncates or pads."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_text = partial(tokenizer.encode, add_special_tokens=False)

    def encode(texts: Sequence[bytes]) -> list[bytes]:
        return [
            pack_ids(encode_text(text.decode(errors="replace")).ids) for text in texts
        ]

    def encode_words(words: Sequence[bytes]) -> list[bytes]:
        """Encode words in chunks to amortize per-call overhead, then split the ids by offset."""
        encoded = []
        for chunk in batched(
            (word.decode(errors="replace") for word in words), WORDS_PER_CALL
        ):
            encoding = encode_text(" ".join(chunk))
            word_starts = np.cumsum([0, *(len(word) + 1 for word in chunk)])
            token_offsets = np.searchsorted(
                [start for start, _ in encoding.offsets], word_starts
            )
            packed, byte_offsets = (
                pack_ids(encoding.ids),
                (token_offsets * TOKEN_ID_DTYPE.itemsize).tolist(),
            )
            encoded += [packed[start:end] for start, end in pairwise(byte_offsets)]
        return encoded

    return with_word_cache(encode, encode_words=encode_words) if by_word else encode


def with_word_cache(
    encode: Encoder,
    memo_words: int = MAX_CACHED_WORDS,
    encode_words: Encoder | None = None,
) -> Encoder:
    """Wrap an encoder in a word cache. Encoding only cache misses is several times faster.

    The output is identical for tokenizers that split on whitespace and discard it. A tokenizer that
    fails this check on a probe string is rejected. ``encode_words`` is an optional fast path for
    encoding many individual words.
    """
    if encode([_WHITESPACE_PROBE]) != [b"".join(encode(_WHITESPACE_PROBE.split()))]:
        raise FleetError("TOKENIZER_KEEPS_SPACES", "it cannot encode word by word")
    return CachingEncoder(pc.ascii_split_whitespace, encode_words or encode, memo_words)


class CachingEncoder:
    """An encoder that splits texts into words and concatenates their cached token ids.

    The cache is two Arrow arrays, which use a fraction of the memory of a dict. When it is full,
    the newer half is evicted, because frequent words tend to be seen early.
    """

    def __init__(
        self,
        split_words: Callable[[pa.StringArray], pa.ListArray],
        encode_words: Encoder,
        memo_words: int,
    ) -> None:
        self._cut = split_words
        self._encode_words = encode_words
        self._memo_words = memo_words
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        while self._is_full():
            older_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        encoded = self._encode(pa.array(texts, pa.binary()).view(pa.string()))
        # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return encoded

    def _is_full(self) -> bool:
        cache_bytes = self._words.nbytes + self._ids.nbytes
        return len(self._words) > self._memo_words or cache_bytes > MAX_CACHE_BYTES

    def _encode(self, texts: pa.StringArray) -> list[bytes]:
        word_lists = self._cut(texts)
        dict_encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_utf8_bytes(
            pc.binary_join(
                pa.ListArray.from_arrays(word_lists.offsets, ids_per_word), b""
            )
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed ids of the distinct ``words``, encoding and caching any misses.

        The hash table is built on ``words``, the smaller side, and probed with the cached words.
        """
        cache_indices = np.full(len(words) + 1, -1, np.int32)
        n_cached = len(self._words)
        cache_indices[pc.index_in(self._words, words).fill_null(len(words))] = (
            np.arange(n_cached)
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = n_cached + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = pa.array(self._encode_words(to_utf8_bytes(new_words)), pa.binary())
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices[:-1])
