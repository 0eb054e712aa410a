"""In-play predictions from polled scores. Data is split by match, so no match spans training and holdout."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, greatest, lit, size, when

from stumpline.analytics.play import compute_chase_states
from stumpline.functions.results import margin_unit, extract_win_margin
from stumpline.functions.scores import ALL_OUT, BALL_LIMITS, ball_limit, match_format
from stumpline.learning.fitting import (
    HoldoutResult,
    positive_class_probability,
    fit_and_predict,
    evaluate_predictions,
)
from stumpline.models.sightings import FETCH_ORDER, last_observed_value
from stumpline.operators.joins import null_safe_join
from stumpline.sources.scratch import Scratch

log = logging.getLogger(__name__)

_SIGHTING_COLUMNS = (
    "match_id",
    *FETCH_ORDER,
    "matchtype",
    "status",
    "matchended",
    "innings",
)


def _get_final_outcomes(
    sightings: DataFrame, cutoff: date, outcome_expr: Column
) -> DataFrame:
    """Return each match's latest ``outcome_expr`` value and whether it was first observed before ``cutoff``."""
    return sightings.groupBy("match_id").agg(
        last_observed_value(outcome_expr).alias("ending"),
        (F.min("fetched_at").cast("date") < lit(cutoff)).alias("is_training"),
    )


def _per_format_features(prefix: str, value: Column) -> dict[str, Column]:
    return {
        f"{prefix}_{format_name}": when(col("format") == format_name, value)
        for format_name in BALL_LIMITS
    }


def project_totals(sightings: DataFrame, cutoff: date) -> HoldoutResult:
    """Project first-innings totals from live scores, evaluated by mean absolute error.

    Trains on matches first observed before the UTC date ``cutoff``. Remaining runs are modelled as
    balls left times a linear combination of the format's baseline rate, the current run rate and
    wickets lost. The current rate gains weight as the innings progresses, and is the fallback
    for formats absent from the training set.
    """
    runs = col("runs")
    balls = col("balls")
    limit = ball_limit(col("format"))
    balls_left = limit - balls
    progress = balls / limit
    wicket_fraction = col("wickets") / ALL_OUT
    extrapolated_runs = balls_left * (runs / balls)
    features = {
        **_per_format_features("balls_left", balls_left),
        **_per_format_features("late_balls_left", balls_left * progress),
        "same_rate": extrapolated_runs,
        "proven_rate": extrapolated_runs * progress,
        "wickets": extrapolated_runs * wicket_fraction,
        "collapse": extrapolated_runs * wicket_fraction * wicket_fraction,
    }
    # Use weighted least squares because the error variance grows with the balls left.
    regression = LinearRegression(
        fitIntercept=False, regParam=0.05, weightCol="weight", solver="normal"
    )

    with Scratch(sightings.sparkSession) as scratch:
        snapshots = scratch.save(sightings.select(*_SIGHTING_COLUMNS), "sightings")
        first_innings = get("innings", 0)
        live_scores = (
            snapshots.filter(
                ~col("matchended").eqNullSafe(True) & (size("innings") == 1)
            )
            .select(
                "poll_id",
                "match_id",
                match_format("matchtype").alias("format"),
                first_innings.alias("first"),
            )
            .select(
                "poll_id",
                "match_id",
                "format",
                "first.runs",
                "first.wickets",
                "first.balls",
            )
            .filter(
                (runs >= 0) & col("wickets").isNotNull() & (balls > 0) & (balls < limit)
            )
            .distinct()
        )
        totals = _get_final_outcomes(
            snapshots, cutoff, when(size("innings") >= 2, first_innings["runs"])
        ).filter(col("ending") >= 0)
        examples = null_safe_join(live_scores, totals, ["match_id"])
        examples = examples.withColumns(
            {"label": col("ending") - runs, "weight": 1 / balls_left}
        )
        model, scored_df = fit_and_predict(
            examples,
            features,
            regression,
            col("prediction"),
            untrained=extrapolated_runs,
        )
        training_formats = (
            examples.filter("is_training").agg(collect_set("format")).first()[0]
        )

    if unseen_formats := sorted({*BALL_LIMITS} - {*training_formats}):
        log.warning(
            "no training innings of %s; any such innings is projected at its present rate",
            unseen_formats,
        )
    remaining_runs = when(
        col("format").isin(training_formats), col("estimate")
    ).otherwise(extrapolated_runs)
    predictions = scored_df.select(
        "poll_id",
        "match_id",
        "runs",
        "wickets",
        "balls",
        col("ending").alias("final_runs"),
        (runs + greatest(remaining_runs, lit(0.0))).alias("projected_runs"),
    )
    return evaluate_predictions(
        model,
        predictions,
        "mean absolute error",
        F.abs(col("projected_runs") - col("final_runs")),
    )


def predict_chase_probabilities(sightings: DataFrame, cutoff: date) -> HoldoutResult:
    """Predict the chasing side's win probability at each poll, evaluated by Brier score.

    Trains on matches first observed before the UTC date ``cutoff``. A win by wickets is labelled a
    successful chase and a win by runs a failed one. A logistic regression compares the required rate
    with a per-format baseline; an interaction term strengthens the effect when more balls remain.
    """
    log_required_rate = F.log("required_rate")
    log_balls_left = F.log("balls_left")
    features = {
        **_per_format_features("par", lit(1)),
        "asking_rate": log_required_rate,
        "time_left": log_balls_left,
        "sustained_rate": log_required_rate * log_balls_left,
        "wickets_left": F.log("wickets_left"),
        "target": F.log("target"),
    }
    regression = LogisticRegression(regParam=0.01, tol=1e-4)

    with Scratch(sightings.sparkSession) as scratch:
        snapshots = scratch.save(sightings.select(*_SIGHTING_COLUMNS), "sightings")
        unit = margin_unit(extract_win_margin("ending"))
        outcomes = _get_final_outcomes(snapshots, cutoff, col("status")).filter(
            unit.isin("runs", "wickets")
        )
        labels = outcomes.select(
            "match_id", "is_training", (unit == "wickets").cast("double").alias("label")
        )
        examples = null_safe_join(compute_chase_states(snapshots), labels, ["match_id"])
        model, scored_df = fit_and_predict(
            examples,
            features,
            regression,
            positive_class_probability(),
            untrained=lit(0.5),
        )

    predictions = scored_df.select(
        "poll_id",
        "match_id",
        "runs_needed",
        "balls_left",
        "wickets_left",
        (col("label") == 1).alias("chase_won"),
        col("estimate").alias("p_chase_won"),
    )
    return evaluate_predictions(
        model,
        predictions,
        "Brier score",
        (col("p_chase_won") - col("chase_won").cast("int")) ** 2,
    )
