"""Fast, exact encoding for byte-level tokenizers, which preserve a word's leading whitespace.

Their pre-tokeniser never lets a token span the boundary from a visible character to whitespace, or
from a letter to punctuation. Text can therefore be split at those boundaries, and the ids of each
chunk cached for reuse.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetframe.llm.bpe import CHAR_TO_BYTE
from fleetframe.llm.tasks import to_utf8_bytes
from fleetframe.llm.tokenizer_files import (
    TOKEN_ID_DTYPE,
    MAX_CACHED_WORDS,
    WORDS_PER_CALL,
    Encoder,
    CachingEncoder,
    library_encoder,
    pack_ids,
)

# Text is split where a byte from the first set of a pair is followed by one from the second.
_SPLIT_BOUNDARIES = (
    (bytes(range(0x21, 0x100)), string.whitespace.encode()),
    (string.ascii_letters.encode(), b'.,;:!?"()*#$%&+=/-'),
)
# Per-byte bitmasks, with one bit for each boundary type that the byte can precede or follow.
_BEFORE_CUT, _AFTER_CUT = (
    bytes(
        sum((byte in byte_set) << bit for bit, byte_set in enumerate(side))
        for byte in range(0x100)
    )
    for side in zip(*_SPLIT_BOUNDARIES)
)
# Non-ASCII whitespace must not count as visible. U+180E was whitespace in older Unicode versions.
_UNICODE_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e"]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]

# A space followed by Latin or Cyrillic letters, which the pre-tokeniser never splits.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
_BYTE_TO_CHAR = {byte: character for character, byte in CHAR_TO_BYTE.items()}
_WORD_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def exact_encoder(definition: str, memo_words: int = MAX_CACHED_WORDS) -> Encoder:
    """Return an encoder equivalent to :func:`library_encoder`, caching if the tokenizer allows."""
    if not _supports_chunking(json.loads(definition)):
        return library_encoder(definition)
    return CachingEncoder(cut_into_parts, _ChunkEncoder(definition), memo_words)


class _ChunkEncoder:
    """Encodes chunks on a cache miss. Most are plain words, which are encoded in batches."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        vocabulary = self._merger.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        space = _BYTE_TO_CHAR[ord(" ")]
        self._opens_word[
            [i for token, i in vocabulary.items() if token.startswith(space)]
        ] = True

    def __call__(self, chunks: Sequence[bytes]) -> list[bytes]:
        texts = pa.array(chunks, pa.binary()).view(pa.string())
        plain_mask = (
            pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN)
            .to_numpy(False)
            .tolist()
        )
        batches = batched(compress(chunks, plain_mask), WORDS_PER_CALL)
        plain_ids = (ids for words in batches for ids in self._together(words))
        return [
            next(plain_ids) if is_plain else self._alone(c)
            for c, is_plain in zip(chunks, plain_mask)
        ]

    def _alone(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _together(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode the concatenated words in one call, which is exact if each still starts a token."""
        mapped_text = b"".join(words).decode("latin-1").translate(_BYTE_TO_CHAR)
        ids = np.array(
            self._merger.encode_batch_fast([mapped_text])[0].ids, TOKEN_ID_DTYPE
        )
        offsets = (
            np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
            * TOKEN_ID_DTYPE.itemsize
        )
        if len(offsets) != len(words) + 1:
            return list(map(self._alone, words))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return to_utf8_bytes(
            pa.Array.from_buffers(pa.large_binary(), len(words), buffers)
        )


def cut_into_parts(texts: pa.StringArray) -> pa.ListArray:
    """Split each text at boundaries that no token spans. ``texts`` must not be a sliced array."""
    _, offsets, content = texts.buffers()
    starts = np.frombuffer(offsets, np.int32, len(texts) + 1)
    raw = content[: starts[-1]].to_pybytes()
    data, before_mask, after_mask = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (None, _BEFORE_CUT, _AFTER_CUT)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before_mask[:-1] & after_mask[1:]
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[non_ascii_ends - 1].astype(np.uint16) << 8 | data[non_ascii_ends]
    is_boundary[non_ascii_ends + 1] = ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
    is_boundary[starts] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), content
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, starts), chunks)


def _supports_chunking(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and spec["model"].get("type") == "BPE"
        and not any(map(spec["model"].get, _WORD_OPTIONS))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_self_contained, spec["added_tokens"]))
    )


def _is_self_contained(token: dict) -> bool:
    """Return whether an added token always lies within a single chunk that is not a plain word."""
    depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
    is_single_chunk = len(cut_into_parts(pa.array([token["content"]]))[0]) == 1
    return (
        is_single_chunk
        and not depends_on_context
        and not f"{token['content'].lstrip(' ')}a".isalpha()
    )
