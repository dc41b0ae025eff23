"""Bloom filter pre-filtering for joins, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.plans.skew import is_broadcastable

# Each key sets one bit in every word of its block. These sizes give a 1% false positive rate.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 24
# Caps the filter at 16 MB. Additional keys only raise the false positive rate.
_MAX_BLOCKS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches for a materialized `lookup_df`.

    Key types must be the same on both sides, and matching is null-safe. A Bloom filter of
    `lookup_df` is broadcast, unless its keys are small enough to broadcast directly, in which case
    every row is returned as a possible match.
    """
    if is_broadcastable(lookup_df.select(*keys)):
        return df, df.limit(0)
    num_blocks = min(lookup_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    bit_masks = {
        f"_word{i}": F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i in range(_WORDS_PER_BLOCK)
    }

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        block = F.pmod(F.shiftright("_hash", 6 * _WORDS_PER_BLOCK), F.lit(num_blocks))
        return input_df.withColumn("_hash", F.xxhash64(*keys)).withColumn(
            "_block", block
        )

    word_aggs = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bloom_filter = (
        add_hash_columns(lookup_df)
        .repartition("_block")
        .groupBy("_block")
        .agg(*word_aggs)
    )
    bit_checks = (
        F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()
    )
    joined_df = add_hash_columns(df).join(F.broadcast(bloom_filter), "_block", "left")
    might_match = F.least(*bit_checks)
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)
