"""Column expressions for text: word splitting, shingling and lowercasing."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.text import ColumnOrName, null_to_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    return F.size(words(text)).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged. Null text returns an empty string."""
    text = null_to_empty(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func(start, *window)`` to each sliding window of ``items``; ``start`` is zero-based."""

    def map_windows(array: Column) -> Column:
        first_items = F.slice(
            array, 1, F.greatest(F.size(array) - (window_size - 1), F.lit(0))
        )
        return F.transform(
            first_items,
            lambda first, start: func(
                start, first, *(array[start + n] for n in range(1, window_size))
            ),
        )

    return bind(items, map_windows)


def shingle_hashes(text_words: Column, shingle_size: int) -> Column:
    """Hash each space-joined shingle of ``shingle_size`` words with XXH64 (seed 42), keeping duplicates.

    Input shorter than ``shingle_size`` forms a single shingle, and empty input produces none.
    """

    def hash_shingles(word_array: Column) -> Column:
        window_hashes = map_sliding_windows(
            word_array,
            shingle_size,
            lambda _, *shingle: F.xxhash64(F.concat_ws(" ", *shingle)),
        )
        full_text_hash = F.array(F.xxhash64(F.array_join(word_array, " ")))
        return F.when(
            F.size(word_array).between(1, shingle_size), full_text_hash
        ).otherwise(window_hashes)

    return bind(text_words, hash_shingles)
