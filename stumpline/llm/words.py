"""Vectorised word tokenisation and hashing for batches of texts.

A word is a run of characters other than the space and U+0009 to U+000D. A null text has no words.
Ragged data is stored as a flat array plus *offsets* (``bounds``): each row's start, then the total length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stumpline.llm.tasks import unpack_rows

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans into ``data``, the UTF-8 bytes of a batch of texts with a line feed after each text."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def split_words(texts: pa.Array) -> Words:
    """Split a batch of texts into words."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    data, text_offsets = unpack_rows(terminated, np.uint8)
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-row item counts to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the items in each row. Booleans are summed as integers, and an empty row gives 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length byte span, in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    counts = (ends - starts + 7) >> 3
    offsets = counts_to_offsets(counts)
    positions = np.repeat(starts - 8 * offsets[:-1], counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining = np.repeat(ends, counts) - positions
    chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(mix64(chunks + remaining.view(np.uint64) * _GOLDEN), out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of ``width`` items within a single row."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        window_hashes *= _GOLDEN
        window_hashes += hashes[shift : shift + len(window_hashes)]
    return mix64(window_hashes[starts]), starts


def find_duplicate_pairs(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that link items with equal hashes in the same row; n duplicates give n - 1 pairs."""
    keys = hashes + row_indices.astype(np.uint64) * _GOLDEN
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]
