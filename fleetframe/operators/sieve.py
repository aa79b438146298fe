"""Use a Bloom filter to drop non-matching rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block is 64 words of 64 bits, so the filter takes at most 32 MiB.
MAX_BLOCKS = 1 << 16
KEYS_PER_BLOCK = 256
BITS_PER_KEY = 4


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key may be in ``keys_df``, without shuffling ``df``.

    The broadcast Bloom filter allows false positives, so an exact join must follow. Use an inner
    join, since Spark would push a semi-join below the filter. Beyond 16 million keys the filter
    stops growing and the false positive rate rises. The join keys must have the same types on both
    sides, and ``keys_df`` is read twice.
    """
    num_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    key_hash = F.xxhash64(*on)

    def extract_six_bits(index: int) -> Column:
        return F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")

    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, extract_six_bits(i))
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    word_index = extract_six_bits(BITS_PER_KEY)
    block_index = F.shiftrightunsigned(key_hash, 6 * (BITS_PER_KEY + 1)) % num_blocks

    word_array = F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.try_element_at("_words", i)
    )
    bloom_filter = (
        keys_df.groupBy(block_index.alias("_block"), word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
        .groupBy("_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                "_words"
            )
        )
        .withColumn("_words", word_array)
    )
    return (
        df.withColumn("_block", block_index)
        .join(F.broadcast(bloom_filter), "_block")
        .where(F.get("_words", word_index).bitwiseAND(mask) == mask)
        .drop("_block", "_words")
    )
