"""Pre-filter rows with a Bloom filter so most non-matching rows skip the shuffle of an exact join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# A blocked Bloom filter with 16 bits per key, for a false positive rate of about 1 in 200.
WORDS_PER_BLOCK, KEYS_PER_BLOCK = 16, 64
# The filter is broadcast, so its bit array is capped at 32 MB. More keys only raise the false positive rate.
MAX_BLOCKS = 2**18


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``keys``, comparing all of its columns.

    The comparison is null-safe. ``key_count`` only sizes the filter. ``rows`` is not shuffled.
    """
    num_blocks = min(key_count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block, word, mask = _bloom_position(
        xxhash64(*(col(field.name).try_cast(field.dataType) for field in keys.schema)),
        num_blocks,
    )
    words = (
        bit_or(when(col("word") == i, col("mask")).otherwise(0))
        for i in range(WORDS_PER_BLOCK)
    )
    key_positions = keys.select(
        block.alias("_block"), word.alias("word"), mask.alias("mask")
    )
    bloom_filter = key_positions.groupBy("_block").agg(array(*words).alias("_words"))
    probed = rows.join(broadcast(bloom_filter), block == col("_block"), "left")
    might_match = coalesce(get("_words", word), lit(0)).bitwiseAND(mask) == mask
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def _bloom_position(key_hash: Column, num_blocks: int) -> tuple[Column, Column, Column]:
    """Derive a key's block index, word index and mask of four bits from disjoint parts of its hash."""
    bits = (
        call_function(
            "shiftleft", lit(1).cast("long"), _extract_hash_bits(key_hash, offset, 64)
        )
        for offset in (0, 6, 12, 18)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return (
        _extract_hash_bits(key_hash, 32, num_blocks),
        _extract_hash_bits(key_hash, 24, WORDS_PER_BLOCK),
        mask,
    )


def _extract_hash_bits(key_hash: Column, offset: int, values: int) -> Column:
    return (shiftrightunsigned(key_hash, offset) % values).cast("int")
