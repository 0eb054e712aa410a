"""Find names within edit distance 1 of each other, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    bit_xor,
    coalesce,
    col,
    explode,
    lit,
    md5,
    posexplode,
    split,
    struct,
    to_json,
    unhex,
    xxhash64,
)


def link_names_within_one_edit(
    names: DataFrame,
    block_cols: Sequence[str],
    name_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return edges (``block_cols``, ``name_col``, ``near_name``) connecting names one edit apart within a block.

    Each name is expanded into patterns with one wildcard, which either replaces a character or is
    inserted. Two names share a pattern exactly when they differ by one insertion, deletion or
    substitution. All names matching a pattern are linked to one representative (the one with the highest
    ``weight``, if that column is given), which yields the same connected components as linking every
    pair. A pattern matches at most one name per character of the alphabet, so group sizes are bounded.

    ``names`` is scanned several times, so it should be materialized.
    """
    digest = unhex(md5(to_json(struct(*block_cols, name_col))))
    names_with_id = names.select(
        *block_cols,
        name_col,
        (struct(-col(weight), digest) if weight else digest).alias("_id")
    )
    distinct_names = names_with_id.dropDuplicates(["_id"])
    edges = (
        _hash_wildcard_patterns(distinct_names, block_cols, name_col)
        .select(
            "_id",
            F.min("_id")
            .over(Window.partitionBy("_pattern", *block_cols))
            .alias("_near_id"),
        )
        .filter(col("_id") != col("_near_id"))
        .distinct()
    )
    near_names = distinct_names.select(
        col("_id").alias("_near_id"), col(name_col).alias("near_name")
    )
    return (
        edges.join(distinct_names, "_id")
        .join(near_names, "_near_id")
        .select(*block_cols, name_col, "near_name")
    )


def _hash_wildcard_patterns(
    names: DataFrame, block_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Compute a 128-bit fingerprint of each name's wildcard patterns, in time and space linear in its length.

    A fingerprint is the XOR of one hash per character. Each hash covers the character and its offset,
    measured from the start of the name if it precedes the wildcard, or from the end if it follows it.
    """
    character = col("_character")
    position = col("_at")
    length = col("_length")
    name_window = Window.partitionBy("_id").orderBy(position)
    preceding_window = name_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_pattern_hashes(seed: int) -> tuple[Column, Column]:
        prefix_hash, suffix_hash = (
            xxhash64(lit(seed), character, offset)
            for offset in (position, position - length - 1)
        )
        prefix_delta = coalesce(
            bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(preceding_window), lit(0)
        )
        insertion_hash = bit_xor(suffix_hash).over(full_window).bitwiseXOR(prefix_delta)
        return insertion_hash, insertion_hash.bitwiseXOR(suffix_hash)

    # Append an empty sentinel so the wildcard can also follow the last character.
    characters = array_append(array_remove(split(name_col, ""), ""), "")
    exploded = names.withColumn("_length", F.length(name_col)).select(
        *block_cols, "_id", length, posexplode(characters).alias("_at", "_character")
    )
    fingerprints = array(
        *(
            array(low, high)
            for low, high in zip(
                build_pattern_hashes(1), build_pattern_hashes(2), strict=True
            )
        )
    )
    return exploded.withColumn("_patterns", fingerprints).select(
        *block_cols, "_id", explode("_patterns").alias("_pattern")
    )
