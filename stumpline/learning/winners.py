"""Predict pre-match win probabilities."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from stumpline.analytics.teams import deduplicate_by_match
from stumpline.functions.results import final_result_type
from stumpline.functions.text import name_key
from stumpline.learning.fitting import (
    HoldoutResult,
    positive_class_probability,
    fit_and_predict,
    evaluate_predictions,
)
from stumpline.models.sides import match_sides
from stumpline.operators.joins import null_safe_join
from stumpline.sources.scratch import Scratch

# Pseudocount added to both the wins and the losses of every team record.
PRIOR_RESULTS = 2.0
# Predictions are clipped to [MIN_PROBABILITY, 1 - MIN_PROBABILITY].
MIN_PROBABILITY = 0.01


def predict_winners(results: DataFrame, cutoff: date) -> HoldoutResult:
    """Train on decided matches before ``cutoff`` and predict the later ones, evaluated by log loss."""
    decided_df = results.filter(_is_decided() & col("match_date").isNotNull())
    model, predictions = _predict_win_probabilities(
        decided_df, is_training=col("match_date") < lit(cutoff)
    )
    true_class_probability = when(col("a_won"), col("p_a_wins")).otherwise(
        1 - col("p_a_wins")
    )
    return evaluate_predictions(
        model, predictions.drop("match_date"), "log loss", -log(true_class_probability)
    )


def forecast_fixtures(staged_df: DataFrame, as_of: date) -> DataFrame:
    """Train on all decided matches and predict unstarted fixtures dated ``as_of`` or later."""
    has_no_result = final_result_type("status", col("matchended")).isNull()
    is_upcoming = (
        has_no_result
        & ~col("matchstarted").eqNullSafe(True)
        & (col("match_date") >= lit(as_of))
    )
    _, predictions = _predict_win_probabilities(
        match_sides(staged_df).filter(_is_decided() | is_upcoming),
        is_training=_is_decided(),
    )
    return predictions.drop("a_won")


def _is_decided() -> Column:
    return col("outcome").isin("won", "lost").eqNullSafe(True)


def _predict_win_probabilities(
    sides: DataFrame, is_training: Column
) -> tuple[Model | None, DataFrame]:
    """Predict the win probability of ``team_a``, the team whose name sorts first, for each non-training match.

    A logistic regression compares the teams' overall and per-format records, and their share of matches
    at the venue as a proxy for home advantage. Features use only training matches, with leave-one-out
    counts for training rows. Unseen teams get even odds.
    """
    labelled_df = sides.select(
        "match_id",
        "match_date",
        "team",
        "opponent",
        "format",
        name_key("venue_name").alias("venue"),
        name_key("city").alias("city"),
        (col("outcome") == "won").cast("double").alias("label"),
        is_training.alias("is_training"),
    )
    features = {
        "record": _log_odds("team", "overall") - _log_odds("opponent", "overall"),
        "format_record": _log_odds("team", "format") - _log_odds("opponent", "format"),
        "home": _home_share("team") - _home_share("opponent"),
    }
    # Omit the intercept so that swapping the teams gives the complementary probability.
    regression = LogisticRegression(fitIntercept=False, regParam=0.01, tol=1e-4)
    with Scratch(sides.sparkSession) as scratch:
        labelled_df = scratch.save(labelled_df, "sides")
        examples = deduplicate_by_match(labelled_df)
        for scope, group_cols in {
            "overall": [],
            "format": ["format"],
            "venue": ["venue", "city"],
        }.items():
            examples = _with_team_history(
                examples, labelled_df.filter("is_training"), scope, group_cols
            )
        model, scored_df = fit_and_predict(
            examples,
            features,
            regression,
            positive_class_probability(),
            untrained=lit(0.5),
        )

    return model, scored_df.select(
        "match_id",
        "match_date",
        col("team").alias("team_a"),
        col("opponent").alias("team_b"),
        (col("label") == 1).alias("a_won"),
        least(
            greatest("estimate", lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY)
        ).alias("p_a_wins"),
    )


def _with_team_history(
    matches: DataFrame, history_df: DataFrame, scope: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add both teams' match and win counts by ``group_cols``, as ``team_<scope>`` and ``opponent_<scope>``."""
    team_stats = history_df.groupBy("team", *group_cols).agg(
        struct(count("*").alias("played"), F.sum("label").alias("won"))
    )
    for side in ("team", "opponent"):
        matches = null_safe_join(
            matches,
            team_stats.toDF(side, *group_cols, f"{side}_{scope}"),
            [side, *group_cols],
            "left",
        )
    return matches


def _leave_one_out_count(side: str, scope: str, field: str) -> Column:
    """Return a count from a team's history, excluding the current match to avoid target leakage."""
    won = col("label") if side == "team" else 1 - col("label")
    row_contribution = when(col("is_training"), won if field == "won" else 1).otherwise(
        0
    )
    return coalesce(col(f"{side}_{scope}")[field], lit(0)) - row_contribution


def _log_odds(side: str, scope: str) -> Column:
    played = _leave_one_out_count(side, scope, "played")
    won = _leave_one_out_count(side, scope, "won")
    return log((won + PRIOR_RESULTS) / (played - won + PRIOR_RESULTS))


def _home_share(side: str) -> Column:
    return _leave_one_out_count(side, "venue", "played") / (
        _leave_one_out_count(side, "overall", "played") + 2 * PRIOR_RESULTS
    )
