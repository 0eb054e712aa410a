"""Distributed exchange clustering of words (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Searches for the word classes that maximise the corpus likelihood under a class bigram model
(Brown et al., 1992). Words are integer ids, and id 0 stays in its own class.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from stumpline.llm.tasks import Columns, map_groups, map_partitions
from stumpline.llm.words import counts_to_offsets, row_sums

# The end-of-text id, which also precedes a text's first word, and the number of ids that are never reassigned.
END, FIXED = 0, 1

# Words reassigned per shard, and the maximum number of partial counts merged at once.
_SHARD_WORDS, _FAN_IN = 1024, 256
# Simultaneous updates to the most frequent words would interfere, so they run sequentially in a dedicated shard.
_HEAVY_WORDS, _HEAVY_SHARD = 128, -1
_COUNTS_SCHEMA = "shard long, neighbours binary, transitions binary"


def run_exchange_clustering(
    streams: DataFrame, words: int, classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class assignment and the class transition counts over the whole corpus.

    Each row of ``streams`` holds complete texts as 32-bit word ids, numbered by descending frequency.
    Each pass is one job: tasks count the neighbouring classes of every other word id, the counts are
    aggregated by word shard, and each word is reassigned to its best class. Most words are updated
    simultaneously, so a pass can reduce the likelihood; the best assignment seen is returned.
    """
    # Initialise the most frequent words with one class each; all other words share the last class.
    assignments = np.minimum(np.arange(words, dtype=np.int32), FIXED + classes - 1)
    n_partitions = streams.rdd.getNumPartitions()
    history = []
    for iteration in range(passes + 1):
        active_words = (
            np.arange(FIXED + _HEAVY_WORDS + iteration % 2, words, 2)
            if iteration < passes
            else np.arange(0)
        )
        state = streams.sparkSession.sparkContext.broadcast(
            (assignments, active_words, FIXED + classes)
        )
        counts = _tree_reduce_by_shard(
            map_partitions(
                streams, partial(_count_neighbours, state=state), _COUNTS_SCHEMA
            ),
            n_partitions,
        )
        schema = "words array<int>, classes array<int>, transitions array<long>"
        updates = map_groups(
            counts, ["shard"], partial(_reassign_words, state=state), schema
        ).collect()
        state.unpersist()
        if not updates:
            return assignments, np.zeros((FIXED + classes, FIXED + classes), np.int64)
        history.append(
            (
                assignments.copy(),
                np.reshape(updates[0].transitions, (FIXED + classes, -1)),
            )
        )
        for update in updates:
            assignments[update.words] = update.classes
    return max(history, key=lambda entry: log_likelihood(entry[1]))


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the corpus log likelihood, omitting the term that is constant across assignments."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def find_best_classes(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood class for each given word, holding all other assignments fixed.

    ``successors`` and ``predecessors`` count other adjacent words by class; ``self_loops`` counts immediate repeats.
    """
    is_current, self_loops = (
        current_classes[:, None] == np.arange(len(transitions)),
        self_loops[:, None],
    )

    def compute_directional_gains(
        matrix: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray
    ) -> np.ndarray:
        word, neighbour = np.nonzero(outgoing)
        increments = outgoing[word, neighbour, None]
        in_current_class = (
            is_current[word, neighbour, None]
            * (incoming + is_current * self_loops)[word]
        )
        without_word = (
            matrix.T[neighbour] - is_current[word] * increments - in_current_class
        )
        return row_sums(
            _x_log_x_delta(without_word, increments),
            counts_to_offsets(np.count_nonzero(outgoing, axis=1)),
        )

    gains = compute_directional_gains(
        transitions, successors, predecessors
    ) + compute_directional_gains(transitions.T, predecessors, successors)
    within_class = transitions.diagonal() - is_current * (
        successors + predecessors + self_loops
    )
    gains += _x_log_x_delta(
        within_class + successors, predecessors + self_loops
    ) - _x_log_x_delta(within_class, predecessors)
    word_counts = successors.sum(axis=1, keepdims=True) + self_loops
    gains -= 2 * _x_log_x_delta(
        transitions.sum(axis=1) - is_current * word_counts, word_counts
    )
    return FIXED + gains[:, FIXED:].argmax(axis=1)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _shard_count(active_words: np.ndarray) -> int:
    return len(active_words) // _SHARD_WORDS + 1


def _count_neighbours(
    batches: Iterator[pa.RecordBatch], state: Broadcast
) -> Iterator[Columns]:
    """Yield one partition's partial counts, whose size depends only on the number of words and classes."""
    assignments, active_words, classes = state.value
    width = 2 * classes + 1
    # Inactive words share an extra last row, which is dropped after counting.
    row_offsets = np.full(len(assignments), len(active_words) * width)
    row_offsets[active_words] = np.arange(len(active_words)) * width
    word_to_unit, unit_classes = _assign_units(assignments, classes)
    n_units = len(unit_classes)
    neighbours, unit_transitions = np.zeros(
        (len(active_words) + 1) * width, np.int64
    ), np.zeros(n_units**2, np.int64)
    for batch in batches:
        for stream in batch.column(0):
            next_word = np.frombuffer(stream.as_py(), np.int32).astype(np.intp)
            prev_word = np.roll(next_word, 1)
            prev_class = assignments[prev_word]
            next_class = assignments[next_word]
            is_different = prev_word != next_word
            unit_transitions += np.bincount(
                word_to_unit[prev_word] * n_units + word_to_unit[next_word],
                minlength=n_units**2,
            )
            np.add.at(
                neighbours,
                row_offsets[prev_word]
                + np.where(is_different, next_class, 2 * classes),
                1,
            )
            np.add.at(
                neighbours,
                (row_offsets[next_word] + classes + prev_class)[is_different],
                1,
            )
    neighbours, n_shards = neighbours.reshape(-1, width)[:-1], _shard_count(
        active_words
    )
    yield {
        "shard": [_HEAVY_SHARD, *range(n_shards)],
        "neighbours": [
            _compress_counts(unit_transitions),
            *(
                _compress_counts(neighbours[shard::n_shards])
                for shard in range(n_shards)
            ),
        ],
        "transitions": [
            _compress_counts(
                _aggregate_by_class(
                    unit_transitions.reshape(n_units, n_units), unit_classes, classes
                )
            )
        ]
        * (n_shards + 1),
    }


def _assign_units(
    assignments: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map words to units and units to classes. A unit is one heavy word, or a class excluding its heavy words."""
    word_to_unit = assignments.copy()
    heavy_words = slice(FIXED, FIXED + _HEAVY_WORDS)
    word_to_unit[heavy_words] = classes + np.arange(len(assignments[heavy_words]))
    return word_to_unit, np.append(np.arange(classes), assignments[heavy_words])


def _aggregate_by_class(
    unit_transitions: np.ndarray, unit_classes: np.ndarray, classes: int
) -> np.ndarray:
    membership = np.eye(classes, dtype=np.int64)[unit_classes]
    return membership.T @ unit_transitions @ membership


def _tree_reduce_by_shard(counts: DataFrame, n_partitions: int) -> DataFrame:
    """Tree-reduce the partial counts until each shard has few enough rows for one task to merge."""

    def merge_counts(parts: pa.Table) -> Columns:
        sums = {
            name: [_compress_counts(_sum_compressed_counts(parts[name]))]
            for name in ("neighbours", "transitions")
        }
        return {
            "shard": [parts["shard"][0].as_py()],
            "branch": [parts["branch"][0].as_py()],
            **sums,
        }

    counts = counts.withColumn("branch", spark_partition_id())
    while n_partitions > _FAN_IN:
        rekeyed = counts.withColumn("branch", floor(col("branch") / _FAN_IN))
        counts = map_groups(
            rekeyed, ["shard", "branch"], merge_counts, f"{_COUNTS_SCHEMA}, branch long"
        )
        n_partitions = -(-n_partitions // _FAN_IN)
    return counts


def _reassign_words(parts: pa.Table, state: Broadcast) -> Columns:
    assignments, active_words, classes = state.value
    shard = parts["shard"][0].as_py()
    counts = _sum_compressed_counts(parts["neighbours"])
    transitions = _sum_compressed_counts(parts["transitions"]).reshape(classes, classes)
    if shard == _HEAVY_SHARD:
        new_classes = _reassign_heavy_words(
            counts, _assign_units(assignments, classes)[1], classes
        )
        words = FIXED + np.arange(len(new_classes))
    else:
        words = active_words[shard :: _shard_count(active_words)]
        counts = counts.reshape(-1, 2 * classes + 1)
        new_classes = find_best_classes(
            transitions,
            assignments[words],
            counts[:, :classes],
            counts[:, classes:-1],
            counts[:, -1],
        )
    return {
        "words": [words.tolist()],
        "classes": [new_classes.tolist()],
        "transitions": [transitions.ravel()],
    }


def _reassign_heavy_words(
    counts: np.ndarray, unit_classes: np.ndarray, classes: int
) -> np.ndarray:
    """Reassign the heavy words sequentially, so each update sees the previous ones, and return their classes."""
    unit_transitions = counts.reshape(len(unit_classes), -1)
    off_diagonal = unit_transitions - np.diag(unit_transitions.diagonal())
    for word in np.arange(classes, len(unit_classes))[:, None]:
        membership = np.eye(classes, dtype=np.int64)[unit_classes]
        successors = off_diagonal[word] @ membership
        predecessors = off_diagonal.T[word] @ membership
        self_loops = unit_transitions[word, word]
        transitions = _aggregate_by_class(unit_transitions, unit_classes, classes)
        unit_classes[word] = find_best_classes(
            transitions, unit_classes[word], successors, predecessors, self_loops
        )
    return unit_classes[classes:]


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.tobytes(), 1)


def _sum_compressed_counts(parts: Iterable[pa.BinaryScalar]) -> np.ndarray:
    return sum(
        np.frombuffer(zstandard.decompress(part.as_py()), np.int64) for part in parts
    )
