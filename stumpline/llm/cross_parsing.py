"""Cross-parsing (Ziv and Merhav, 1993): greedily split a text into the longest phrases found in a sample text."""

import numpy as np

from stumpline.llm.words import counts_to_offsets, concat_ranges, row_sums

# Texts are split into lanes of this many bytes for vectorised parsing. Phrases never cross a lane boundary.
LANE_BYTES = 256


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the edges (state, byte, next state) of the suffix automaton that matches the substrings of ``sample``.

    State 0 is the initial state. There are fewer than two states and three edges per byte (Blumer et al., 1985).
    """
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ],
        np.int32,
    )


class Lanes:
    """A batch of texts laid out so that each automaton step advances all lanes. Texts must not contain NUL bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        sizes = np.diff(offsets)
        self._lane_bounds = counts_to_offsets(-(-sizes // LANE_BYTES))
        self._padding = -sizes % LANE_BYTES
        padded = np.zeros(self._lane_bounds[-1] * LANE_BYTES, np.uint8)
        padded[concat_ranges(self._lane_bounds[:-1] * LANE_BYTES, sizes)] = data
        self._steps = padded.reshape(-1, LANE_BYTES).T.tobytes()

    def count_phrases(self, automaton: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. A byte that is missing from the sample counts as one phrase."""
        byte_to_symbol, table = _build_transition_table(automaton)
        n_symbols = table.shape[1]
        steps = np.frombuffer(
            self._steps.translate(byte_to_symbol.tobytes()), np.uint8
        ).reshape(LANE_BYTES, -1)
        row_offsets = np.zeros(steps.shape[1], np.int32)
        phrase_counts = np.zeros(steps.shape[1], np.int64)
        for symbols in steps:
            row_offsets = table.take(row_offsets + symbols)
            phrase_counts += row_offsets < n_symbols * n_symbols
        return row_sums(phrase_counts, self._lane_bounds) - self._padding


def _build_transition_table(automaton: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-symbol lookup (0 for unseen bytes) and a table mapping (row, symbol) to the next row's offset.

    The first rows, one per symbol, represent the start of a new phrase with that symbol; missing edges
    fall back to them. The remaining rows are the automaton's states.
    """
    states, edge_bytes, targets = automaton.T
    from_start = states == 0
    n_symbols = int(from_start.sum()) + 1
    byte_to_symbol = np.zeros(256, np.uint8)
    byte_to_symbol[edge_bytes[from_start]] = np.arange(1, n_symbols)
    table = np.tile(
        np.arange(n_symbols, dtype=np.int32) * n_symbols,
        (n_symbols + targets.max() + 1, 1),
    )
    table[n_symbols + states, byte_to_symbol[edge_bytes]] = (
        n_symbols + targets
    ) * n_symbols
    table[1:n_symbols] = table[n_symbols + targets[from_start]]
    return byte_to_symbol, table
