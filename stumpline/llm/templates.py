"""Normalise texts to templates by masking numbers, names and units with typed slots, and hash their n-grams.

A token is a lowercased run of letters, a run of digits or a single ideograph; all other characters are
delimiters. A name is a capitalised word that is not a function word. Adjacent slots of the same type
are merged, so "Mary Ann" matches "Tom" and "1,250.5" matches "seven".
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stumpline.llm.characters import (
    DIGIT,
    IDEOGRAPH,
    OTHER,
    classify_code_units,
    to_code_units,
)
from stumpline.llm.words import hash_spans, hash_windows, mix64

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, units of measure or currency, and function words (never names, even if capitalised).
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()
UNIT_NOUNS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile gram kilogram
ounce pound ton liter litre gallon second minute hour day week month year cent dollar euro rupee degree""".split()
OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph percent usd eur gbp yen".split()
FUNCTION_WORDS = """a after all an and are as at before but by can did do does each every for from he her his how i if
in is it its of on or our she so that the their then there these they this to was we were what when where which while
who why will with you your""".split()

_LEXICON_BUCKETS = 1 << 18


class Tokens(NamedTuple):
    """A tokenisation of a batch of texts. Token ``i`` spans the literal tokens ``firsts[i]:firsts[i + 1]``."""

    hashes: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of each sliding window of ``width`` tokens."""
        hashes, starts = hash_windows(self.hashes, self.bounds, width)
        return hashes.view(np.int64), starts


def tokenize_texts(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal tokens, used for case-insensitive exact matching, and the template tokens."""
    code_units, text_offsets = to_code_units(texts)
    char_classes, lowered = classify_code_units(code_units)
    boundaries = np.flatnonzero(
        (np.diff(char_classes, prepend=np.uint8(OTHER)) != 0)
        | (char_classes == IDEOGRAPH)
    )
    token_runs = np.flatnonzero(char_classes[boundaries] != OTHER)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    hashes = hash_spans(lowered.view(np.uint8), 2 * starts, 2 * ends)
    offsets = np.searchsorted(starts, text_offsets)
    literal_tokens = Tokens(
        hashes, hashes, np.zeros(len(hashes), bool), np.arange(len(hashes) + 1), offsets
    )

    types = np.where(
        code_units[starts] != lowered[starts], np.uint8(NAME), np.uint8(WORD)
    )
    types[char_classes[starts] == DIGIT] = NUMBER
    buckets, lexicon_hashes, lexicon_types = _build_lexicon()
    entry_indices = buckets.take((hashes & _LEXICON_BUCKETS - 1).view(np.int64))
    types = np.where(
        lexicon_hashes[entry_indices] == hashes, lexicon_types[entry_indices], types
    )

    is_span_start = np.append((types == WORD) | (types != np.roll(types, 1)), True)
    is_span_start[offsets] = True
    span_starts = np.flatnonzero(is_span_start)
    values = np.diff(np.append(np.uint64(0), np.cumsum(hashes))[span_starts])
    types = types[span_starts[:-1]]
    placeholders = mix64(np.arange(UNIT + 1))
    masked = np.where(types == WORD, values, placeholders[types])
    return literal_tokens, Tokens(
        masked,
        values,
        types != WORD,
        span_starts,
        np.searchsorted(span_starts, offsets),
    )


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a collision-free table from low hash bits to lexicon index, plus each word's hash and type."""
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS]
    lexicon = (
        dict.fromkeys(FUNCTION_WORDS, WORD)
        | dict.fromkeys(NUMBER_WORDS, NUMBER)
        | dict.fromkeys(units, UNIT)
    )
    code_units, offsets = to_code_units(pa.array(lexicon))
    hashes = hash_spans(
        code_units.view(np.uint8), 2 * offsets[:-1], 2 * (offsets[1:] - 1)
    )
    buckets = np.zeros(_LEXICON_BUCKETS, np.uint16)
    buckets[hashes & _LEXICON_BUCKETS - 1] = np.arange(len(lexicon))
    if np.count_nonzero(buckets) != len(lexicon) - 1:
        raise AssertionError("two listed words share a cell; enlarge the table")
    return buckets, hashes, np.array(list(lexicon.values()), np.uint8)
