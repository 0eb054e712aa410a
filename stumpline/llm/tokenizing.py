"""Encode texts as token ids with a published byte-level BPE vocabulary."""

import base64
import os
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from stumpline.llm.tasks import pack_rows, unpack_rows

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for the per-worker token id cache: maximum number of words and maximum bytes per word.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 100_000, 40
# The split pattern overflows its stack on a million consecutive whitespace characters, so split long runs first.
_MAX_WHITESPACE_RUN = 1 << 19
_WHITESPACE_PATTERN = re.compile(rf"\s{{1,{_MAX_WHITESPACE_RUN}}}")


def read_ranks(path: str | None = None) -> bytes:
    """Read a local BPE rank file, defaulting to `DEFAULT_RANKS` in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)).read_bytes()


class Tokenizer:
    """A lossless tokenizer that uses the first id after the vocabulary as its EOS token."""

    def __init__(self, ranks: bytes) -> None:
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
        self.end_id = max(merges.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with an EOS token after each text, and the per-text offsets.

        No token spans a printable ASCII character and a following space, so texts are split at these
        boundaries and each distinct piece is encoded only once. The result matches encoding the whole
        text, except that whitespace runs of over half a million characters are split before encoding.
        """
        data, text_offsets = unpack_rows(texts.fill_null(""), np.uint8)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[1:-1] = (
            (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = pack_rows(data, split_points).dictionary_encode()
        get_cached = self._remembered.get
        encoded = [
            get_cached(piece) or self._encode_piece(piece)
            for piece in pieces.dictionary.to_numpy(False)
        ]
        token_ids, piece_offsets = unpack_rows(
            pa.array(encoded, pa.large_binary()).take(pieces.indices), self.dtype
        )
        offsets = piece_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_piece(self, piece: bytes) -> bytes:
        parts = _split_long_whitespace(piece.decode(errors="replace"))
        token_ids = b"".join(
            [
                np.array(self.encoding.encode_ordinary(part), self.dtype).tobytes()
                for part in parts
            ]
        )
        if (
            len(piece) <= _REMEMBERED_BYTES
            and len(self._remembered) < _REMEMBERED_WORDS
        ):
            self._remembered[piece] = token_ids
        return token_ids


def _split_long_whitespace(text: str) -> list[str]:
    if len(text) <= _MAX_WHITESPACE_RUN:
        return [text]
    split_points = (
        run.end()
        for run in _WHITESPACE_PATTERN.finditer(text)
        if len(run[0]) == _MAX_WHITESPACE_RUN
    )
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


@lru_cache(maxsize=1)
def tokenizer_for(ranks: bytes) -> Tokenizer:
    """Return the tokenizer for a rank file's contents, cached per process."""
    return Tokenizer(ranks)
