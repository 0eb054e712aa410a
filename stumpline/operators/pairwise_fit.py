"""Fit one effect per node to observations that each involve two nodes.

There is one parameter per team or venue, so unlike in MLlib's linear models the parameters stay in a
distributed table. The solver is vector-free L-BFGS (Chen, Wang and Zhou, 2014): each pass joins the
effects to the observations, and only a small, fixed number of inner products is collected to the driver.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from stumpline.sources.scratch import Scratch, cached, materialize

log = logging.getLogger(__name__)

LBFGS_HISTORY_SIZE = 5
MAX_PASSES = 1000
# Target number of pairs per task, split into salt buckets (lanes) small enough to distribute evenly.
PAIRS_PER_TASK, LANES_PER_TASK = 1_000_000, 16

# Per-node L-BFGS history, newest first: the latest steps applied to the effect, then the current
# gradient and the gradient difference for each of those steps.
_STEP_COLUMNS = [f"move_{lag}" for lag in range(LBFGS_HISTORY_SIZE)]
_GRADIENT_COLUMNS = [
    "gradient",
    *(f"gradient_change_{lag}" for lag in range(LBFGS_HISTORY_SIZE)),
]
# Basis vectors of the search direction. Preconditioning by curvature puts high- and low-degree nodes on one scale.
_DIRECTIONS = [
    *_STEP_COLUMNS,
    *(f"({gradient_col} / curvature)" for gradient_col in _GRADIENT_COLUMNS),
]


class PairLoss(NamedTuple):
    """A convex loss of one observation, as a function of the sum or the difference of two effects."""

    value: Column
    slope_a: Column
    slope_b: Column
    curvature: Column


PairLossFn = Callable[[Column, Column], PairLoss]


@dataclass(frozen=True)
class _OptimizerState:
    """The materialized effects of one iterate, with its objective, largest absolute gradient and inner products."""

    nodes: DataFrame
    slot: int
    objective: float
    steepest: float
    moves_by_slopes: np.ndarray
    scaled_slopes_by_slopes: np.ndarray


def fit_pairwise_effects(
    pairs: DataFrame, loss_fn: PairLossFn, penalty: float, tolerance: float
) -> DataFrame:
    """Fit an ``effect`` per ``node``, minimizing total loss plus ``penalty / 2`` times the sum of squared effects.

    Each row of ``pairs`` has two distinct nodes in ``a`` and ``b``. It is scanned twice, so it should
    be materialized. The L2 penalty makes the Hessian diagonally dominant, which bounds every effect's
    error by the largest absolute gradient divided by the penalty. The fit stops when that bound is
    within ``tolerance``, so the tolerance holds even for the highest-degree node.
    """
    with Scratch(pairs.sparkSession) as scratch:
        node_index, indexed_pairs = index_and_partition_pairs(pairs, scratch)
        with cached(indexed_pairs) as cached_pairs:

            def evaluate(effects: DataFrame, slot: int) -> _OptimizerState:
                return _evaluate_state(
                    scratch.save(
                        _with_gradients(effects, cached_pairs, loss_fn, penalty),
                        f"nodes-{slot}",
                    ),
                    slot,
                )

            solution = _minimize(
                evaluate, _initial_state(node_index), flat_enough=penalty * tolerance
            )
        return materialize(
            solution.nodes.join(node_index, "node").select(
                col("name").alias("node"), "effect"
            ),
            "effects",
        )


def index_and_partition_pairs(
    pairs: DataFrame, scratch: Scratch, task_pairs: int = PAIRS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Return the node index (``name``, salt count ``lanes``, ID ``node``) and the pairs keyed by ID, ready to cache.

    The pairs are pre-partitioned and sorted for the join on ``a``, so that join never reshuffles them.
    The pairs of a hot key are salted across several buckets to avoid skew.
    """
    endpoints = pairs.select(posexplode(array("a", "b")).alias("end", "name"))
    salt_count = (
        floor(count_if(col("end") == 0) * LANES_PER_TASK / task_pairs) + 1
    ).alias("lanes")
    # Joining on integer IDs is far cheaper than on names. Materialize the generated IDs to keep them stable.
    node_index = scratch.save(
        endpoints.groupBy("name")
        .agg(salt_count)
        .withColumn("node", monotonically_increasing_id()),
        "names",
    )
    indexed_pairs = pairs.join(node_index.toDF("a", "_lanes", "_a"), "a").join(
        node_index.drop("lanes").toDF("b", "_b"), "b"
    )
    indexed_pairs = indexed_pairs.withColumn(
        "_lane", pmod(xxhash64("_b"), col("_lanes"))
    ).drop("a", "b", "_lanes")
    indexed_pairs = scratch.save(
        indexed_pairs.withColumnsRenamed({"_a": "a", "_b": "b"}), "pairs"
    )
    partitioned_pairs = indexed_pairs.repartition(
        indexed_pairs.count() // task_pairs + 1, "a", "_lane"
    )
    return node_index, partitioned_pairs.sortWithinPartitions("a", "_lane")


def with_effects(pairs: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``_effect_a`` and ``_effect_b`` to pairs from `index_and_partition_pairs`, given each node's ``effect`` and ``lanes``."""
    salted_effects = effects.select(
        "node", explode(sequence(lit(0), col("lanes") - 1)), "effect"
    )
    # Avoid a broadcast join, which would collect all effects to the driver on every pass.
    with_effect_a = pairs.join(
        salted_effects.toDF("a", "_lane", "_effect_a").hint("merge"), ["a", "_lane"]
    )
    return with_effect_a.join(
        effects.select("node", "effect").toDF("b", "_effect_b").hint("shuffle_hash"),
        "b",
    )


def _minimize(
    evaluate: Callable[[DataFrame, int], _OptimizerState],
    initial_effects: DataFrame,
    flat_enough: float,
) -> _OptimizerState:
    """Run L-BFGS with a backtracking line search, alternating between two storage slots."""
    state = evaluate(initial_effects, 0)
    step_size = 1.0
    for num_passes in range(1, MAX_PASSES):
        if state.steepest <= flat_enough:
            log.info("effects converged after %d passes", num_passes)
            return state
        candidate = evaluate(_apply_step(state, step_size), 1 - state.slot)
        # The relative tolerance keeps floating-point error in a large sum from rejecting a good step.
        if candidate.objective <= state.objective + 1e-12 * abs(state.objective):
            state, step_size = candidate, 1.0
        else:
            step_size /= 4
    raise ArithmeticError(f"effects have not converged after {MAX_PASSES} passes")


def _initial_state(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        "node",
        "lanes",
        *(
            lit(0.0).alias(name)
            for name in ("effect", *_STEP_COLUMNS, *_GRADIENT_COLUMNS)
        ),
    )


def _with_gradients(
    effects: DataFrame, pairs: DataFrame, loss_fn: PairLossFn, penalty: float
) -> DataFrame:
    """Compute each node's objective contribution, gradient and curvature in one pass over the observations."""
    pair_loss = loss_fn(col("_effect_a"), col("_effect_b"))
    shared_cols = pair_loss.value.alias("loss"), pair_loss.curvature.alias("bend")
    endpoints = [
        struct(col(endpoint).alias("node"), derivative.alias("slope"), *shared_cols)
        for endpoint, derivative in (("a", pair_loss.slope_a), ("b", pair_loss.slope_b))
    ]
    node_totals = (
        with_effects(pairs, effects)
        .select(inline(array(*endpoints)))
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("loss", "slope", "bend")))
    )
    gradient = col("slope") + penalty * col("effect")
    objective = (col("loss") + penalty * col("effect") ** 2) / 2
    gradient_cols = gradient, gradient - col("gradient"), *_GRADIENT_COLUMNS[1:-1]
    return (
        effects.join(node_totals.hint("shuffle_hash"), "node")
        .select(
            "node",
            "lanes",
            "effect",
            objective,
            col("bend") + penalty,
            *_STEP_COLUMNS,
            *gradient_cols,
        )
        .toDF(
            "node",
            "lanes",
            "effect",
            "objective",
            "curvature",
            *_STEP_COLUMNS,
            *_GRADIENT_COLUMNS,
        )
    )


def _evaluate_state(nodes: DataFrame, slot: int) -> _OptimizerState:
    """Aggregate the objective, largest absolute gradient and L-BFGS history inner products over all nodes."""
    objective, max_abs_gradient, *sums = nodes.selectExpr(
        "sum(objective)",
        "max(abs(gradient))",
        *(
            f"sum({direction} * {gradient_col})"
            for direction in _DIRECTIONS
            for gradient_col in _GRADIENT_COLUMNS
        ),
    ).first()
    inner_products = np.array(sums, dtype=float).reshape(
        len(_DIRECTIONS), len(_GRADIENT_COLUMNS)
    )
    return _OptimizerState(
        nodes,
        slot,
        objective or 0.0,
        max_abs_gradient or 0.0,
        *np.split(inner_products, [len(_STEP_COLUMNS)]),
    )


def _lbfgs_coefficients(state: _OptimizerState) -> np.ndarray:
    """Run the two-loop recursion to express the search direction as a linear combination of `_DIRECTIONS`."""
    step_products = state.moves_by_slopes
    gradient_products = state.scaled_slopes_by_slopes
    valid_lags = [
        lag for lag in range(LBFGS_HISTORY_SIZE) if step_products[lag, lag + 1] > 0
    ]
    gradient_weights = np.zeros(len(_GRADIENT_COLUMNS))
    gradient_weights[0] = -1.0
    for lag in valid_lags:
        gradient_weights[lag + 1] = (
            -(step_products[lag] @ gradient_weights) / step_products[lag, lag + 1]
        )
    step_weights = np.zeros(len(_STEP_COLUMNS))
    for lag in reversed(valid_lags):
        inner_product = (
            gradient_products[:, lag + 1] @ gradient_weights
            + step_products[:, lag + 1] @ step_weights
        )
        step_weights[lag] = (
            -gradient_weights[lag + 1] - inner_product / step_products[lag, lag + 1]
        )
    return np.concatenate([step_weights, gradient_weights])


def _apply_step(state: _OptimizerState, step_size: float) -> DataFrame:
    """Update the effects by ``step_size`` times the search direction and add that step to the history."""
    weights = (step_size * _lbfgs_coefficients(state)).tolist()
    step = sum(
        expr(direction) * weight
        for direction, weight in zip(_DIRECTIONS, weights, strict=True)
    )
    updated = state.nodes.select(
        "node",
        "lanes",
        col("effect") + step,
        step,
        *_STEP_COLUMNS[:-1],
        *_GRADIENT_COLUMNS,
    )
    return updated.toDF("node", "lanes", "effect", *_STEP_COLUMNS, *_GRADIENT_COLUMNS)
