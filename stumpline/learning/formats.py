"""Infer a match's format from its scores."""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    get,
    lit,
    try_divide,
    when,
)

from stumpline.functions.scores import (
    ALL_OUT,
    BALL_LIMITS,
    BALLS_PER_OVER,
    UNKNOWN_FORMAT,
)
from stumpline.functions.text import contains_any
from stumpline.learning.fitting import (
    HoldoutResult,
    fit_and_predict,
    evaluate_predictions,
)

FORMATS = (*BALL_LIMITS, "test")

# Binarize features at fixed thresholds. By default the tree samples its split candidates,
# which would make the fitted model depend on row order.
_BALL_THRESHOLDS = (
    7,
    30,
    *(
        balls
        for limit in BALL_LIMITS.values()
        for balls in (limit * 3 // 4, limit, limit + 1)
    ),
)
_FEATURE_THRESHOLDS = {
    "sides": (2,),
    "most_balls": _BALL_THRESHOLDS,
    "most_balls_not_out": _BALL_THRESHOLDS,
    "most_runs": (50, 100, 150, 200, 300),
    "runs_per_over": (3, 3.5, 4, 4.5, 5, 6, 7, 8, 9, 10, 12),
    "wickets_per_ball": (0.02, 0.04, 0.06, 0.1),
}


def infer_formats(innings: DataFrame, cutoff: date) -> HoldoutResult:
    """Predict unknown match formats, holding out labelled matches from ``cutoff`` onwards to measure accuracy.

    A decision tree is trained on the main innings of earlier matches. Features include innings
    length, run rate and whether the status indicates a multi-day match.
    """
    formats = array(*map(lit, FORMATS))
    is_known = col("format").isin(*FORMATS)
    matches = (
        innings.filter(
            (is_known & col("match_date").isNotNull())
            | (col("format") == UNKNOWN_FORMAT)
        )
        .groupBy(
            "match_id",
            "format",
            (is_known & (col("match_date") < lit(cutoff))).alias("is_training"),
            contains_any("status", "day ", "stumps", "drawn", "an innings").alias(
                "spans_days"
            ),
        )
        .agg(
            count("*").alias("sides"),
            F.max("balls").alias("most_balls"),
            F.max(when(col("wickets") < ALL_OUT, col("balls"))).alias(
                "most_balls_not_out"
            ),
            F.max("runs").alias("most_runs"),
            try_divide(BALLS_PER_OVER * F.sum("runs"), F.sum("balls")).alias(
                "runs_per_over"
            ),
            try_divide(F.sum("wickets"), F.sum("balls")).alias("wickets_per_ball"),
        )
        .withColumn(
            "label", (array_position(formats, col("format")) - 1).cast("double")
        )
    )
    # Index in FORMATS of the shortest format whose ball limit covers the longest innings.
    fallback_label = sum(
        (col("most_balls") > limit).eqNullSafe(True).cast("int")
        for limit in BALL_LIMITS.values()
    )
    features = {
        **{
            f"{name}_{i}": col(name) >= threshold
            for name, thresholds in _FEATURE_THRESHOLDS.items()
            for i, threshold in enumerate(thresholds)
        },
        "spans_days": col("spans_days"),
        "ends_on_limit": col("most_balls").isin(*BALL_LIMITS.values()),
    }
    tree = DecisionTreeClassifier(maxDepth=7, minInstancesPerNode=3, seed=1)
    model, scored_df = fit_and_predict(
        matches, features, tree, col("prediction"), untrained=fallback_label
    )
    predicted_format = get(formats, col("estimate").cast("int"))
    predictions = scored_df.select(
        "match_id", "format", predicted_format.alias("predicted_format")
    )
    is_correct = col("predicted_format") == col("format")
    return evaluate_predictions(
        model, predictions, "accuracy", when(is_known, is_correct.cast("int"))
    )
