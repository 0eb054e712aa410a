"""Encode texts as arrays of UTF-16 code units and classify the units with a lookup table."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from stumpline.llm.words import counts_to_offsets

OTHER, DIGIT, LETTER, IDEOGRAPH = range(4)

# Unicode blocks for kana and Han characters, which are written without spaces between words.
_IDEOGRAPH_RANGES = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0xF900, 0xFB00),
)
_SURROGATES = range(0xD800, 0xE000)


def to_code_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated code units and per-text offsets, appending a space to each text. Nulls are treated as empty."""
    raw_bytes = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    encoded = [
        f"{text.decode(errors='replace')} ".encode("utf-16-le") for text in raw_bytes
    ]
    return np.frombuffer(b"".join(encoded), "<u2"), counts_to_offsets(
        [len(text) // 2 for text in encoded]
    )


def classify_code_units(code_units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code unit's category and lowercase form. Combining marks are letters; surrogate pairs share a category."""
    entries = _build_lookup_table().take(code_units)
    categories = (entries >> 16).astype(np.uint8)
    lowercase_units = entries.astype("<u2")
    surrogate_indices = np.flatnonzero(
        (code_units >= _SURROGATES.start) & (code_units < _SURROGATES.stop)
    )
    categories[surrogate_indices] = np.repeat(
        [
            _classify_character(char)
            for char in code_units[surrogate_indices].tobytes().decode("utf-16-le")
        ],
        2,
    )
    return categories, lowercase_units


def _classify_character(char: str) -> int:
    category = unicodedata.category(char)[0]
    if category not in "LM":
        return DIGIT if category == "N" else OTHER
    return (
        IDEOGRAPH if any(ord(char) in block for block in _IDEOGRAPH_RANGES) else LETTER
    )


@cache
def _build_lookup_table() -> np.ndarray:
    return np.array(
        [
            _classify_character(char) << 16 | ord(char.lower()[0])
            for char in map(chr, range(1 << 16))
        ],
        np.uint32,
    )
