"""Shingle sets, MinHash LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit of a bitmap for each MinHash sample. Samples shared by two sets cancel
in the XOR of their bitmaps, so its population count reflects only the few samples that differ.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stumpline.llm.words import (
    counts_to_offsets,
    hash_windows,
    concat_ranges,
    row_sums,
    mix64,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. With the defaults, LSH banding misses a pair exactly at the
    threshold once in eight million times, and the sketch filter's false negative rate is lower still.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_samples: int = 5
    samples: int = 512
    sketch_bits: int = 1024
    # Standard deviations by which a pair's sketch distance may exceed the expected distance at the threshold.
    tolerance: float = 5.5

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit into the samples, and the sketch into 64-bit words"
            )

    @property
    def max_distance(self) -> float:
        """Maximum Hamming distance between sketches for a pair to qualify for exact comparison."""
        jaccard_distance = 1 - self.percent / 100
        # Each differing sample flips one bit in each sketch, and flips that collide on a bit cancel.
        load_factor = 2 * self.samples * jaccard_distance / self.sketch_bits
        slope = math.exp(-2 * load_factor)
        sampling_var = (
            slope**2 * 4 * self.samples * jaccard_distance * (1 - jaccard_distance)
        )
        collision_var = self.sketch_bits * ((1 - slope**2) / 4 - load_factor * slope**2)
        return self.sketch_bits * (1 - slope) / 2 + self.tolerance * math.sqrt(
            sampling_var + collision_var
        )

    def estimate(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        parity_bias = np.maximum(1 - 2 * distances / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with row offsets. ASCII case is ignored.

    A text with fewer than ``width`` words yields one shingle of all its words; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded_offsets = counts_to_offsets(padded_counts)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    shingles, starts = hash_windows(padded_hashes, padded_offsets, width)
    offsets = np.searchsorted(starts, padded_offsets)
    is_first = np.ones(len(shingles), bool)
    for row, row_is_first in zip(
        np.split(shingles, offsets[1:-1]),
        np.split(is_first, offsets[1:-1]),
        strict=True,
    ):
        row.sort()
        row_is_first[1:] = row[1:] != row[:-1]
    return shingles[is_first], counts_to_offsets(row_sums(is_first, offsets))


def compute_minhash_samples(
    shingles: np.ndarray, offsets: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return each set's minimum under each of ``num_samples`` permutations, hashed with the permutation index."""
    perm_indices = np.arange(num_samples, dtype=np.uint64)
    # Multiplying by an odd number permutes the odd 32-bit integers.
    values = shingles.astype(np.uint32) | 1
    multipliers = mix64(perm_indices).astype(np.uint32) | 1
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    mins = np.zeros((len(non_empty), num_samples), np.uint64)
    mins[non_empty] = np.transpose(
        [
            np.minimum.reduceat(np.multiply(values, m, permuted), starts)
            for m in multipliers
        ]
    )
    return mix64(mins | perm_indices << 32)


def compute_band_keys(samples: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Return an LSH bucket key per set and band. Two sets share a key if all samples in the band match."""
    banded = samples[:, : similarity.bands * similarity.band_samples]
    return (
        banded.reshape(len(samples), similarity.bands, similarity.band_samples)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_odd_sketches(samples: np.ndarray, num_bits: int) -> np.ndarray:
    """Return each set's odd sketch as 64-bit words. A bit is set if an odd number of samples map to it."""
    bit_indices = (samples % num_bits).astype(np.int64) + num_bits * np.arange(
        len(samples)
    )[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=len(samples) * num_bits).astype(
            np.uint8
        )
        & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(len(samples), num_bits // 64)


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each sketch in ``others``."""
    return np.bitwise_count(others ^ sketch).sum(axis=1)
