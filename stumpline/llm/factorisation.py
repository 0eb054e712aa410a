"""A second-order factorisation machine (Rendle, 2010) over sparse rows, with a logistic loss.

Parameters are stored in a matrix with one row per feature: the linear weight followed by the latent factors.
"""

from typing import NamedTuple, Self

import numpy as np

from stumpline.llm.words import (
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)

_BATCH_SIZE = 32
_WEIGHT_RATE, _FACTOR_RATE = 0.5, 0.1
_WEIGHT_DECAY = 1e-4
# Keeps AdaGrad's first updates to a rare feature proportional to its small gradients.
_INITIAL_ACCUMULATOR = 0.05


class SparseRows(NamedTuple):
    """Rows in CSR format: column indices (``features``), non-zero ``values`` and row offsets (``bounds``)."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at ``indices``, in the given order."""
        counts = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], counts)
        return SparseRows(
            self.features[entries], self.values[entries], counts_to_offsets(counts)
        )


def init_parameters(n_features: int, rank: int, seed: int) -> np.ndarray:
    """Initialise weights to zero and factors to small random values, since all-zero factors get no gradient."""
    parameters = (
        np.random.default_rng(seed)
        .normal(0, 0.01, (n_features, 1 + rank))
        .astype(np.float32)
    )
    parameters[:, 0] = 0
    return parameters


def compute_margins(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return each row's log odds (linear terms plus pairwise interactions) in time linear in its feature count."""
    return _forward(parameters, rows)[0]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds.astype(np.float64) / 2)) / 2


def train_adagrad(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    steps: int,
    seed: list[int],
) -> np.ndarray:
    """Run ``steps`` AdaGrad updates on random mini-batches and return the updated parameters."""
    parameters, accumulator = parameters.copy(), np.full_like(
        parameters, _INITIAL_ACCUMULATOR
    )
    learning_rates = np.float32(
        [_WEIGHT_RATE] + [_FACTOR_RATE] * (parameters.shape[1] - 1)
    )
    for batch_idx in np.random.default_rng(seed).integers(
        len(labels), size=(steps, _BATCH_SIZE)
    ):
        batch = rows.take(batch_idx)
        log_odds, terms, sums = _forward(parameters, batch)
        row_idx = offsets_to_row_indices(batch.bounds)
        entry_grads = sums[row_idx] - terms
        entry_grads[:, 0] = 1
        entry_grads *= (
            (sigmoid(log_odds) - labels[batch_idx])[row_idx] * batch.values
        )[:, None]

        order = np.argsort(batch.features, kind="stable")
        group_starts = np.flatnonzero(np.diff(batch.features[order], prepend=-1))
        active_features = batch.features[order[group_starts]]
        gradient = (
            np.add.reduceat(entry_grads[order], group_starts)
            + _WEIGHT_DECAY * parameters[active_features]
        )
        accumulator[active_features] += gradient**2
        parameters[active_features] -= (
            learning_rates * gradient / np.sqrt(accumulator[active_features])
        )
    return parameters


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.features, axis=0) * rows.values[:, None]
    sums = row_sums(terms, rows.bounds)
    # The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
    sum_of_squares = row_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds
    )
    return (
        sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2,
        terms,
        sums,
    )
