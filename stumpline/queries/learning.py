"""Train models on a dataset's earlier records and apply them to the rest.

Each model's holdout error is appended to the ``reports/models`` table under ``spark.checkpoint.dir``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stumpline.learning.fitting import HoldoutResult, append_model_report
from stumpline.learning.formats import infer_formats
from stumpline.learning.grounds import venue_groups
from stumpline.learning.in_play import predict_chase_probabilities, project_totals
from stumpline.learning.suspects import detect_scorecard_anomalies
from stumpline.learning.winners import forecast_fixtures, predict_winners
from stumpline.models.sightings import extract_observations
from stumpline.queries.workspace import (
    BASE_AS_OF,
    load_main_innings,
    load_side_results,
    load_staged_matches,
)
from stumpline.sources.dataset import Dataset
from stumpline.sources.scratch import shared_root
from stumpline.sources.warehouse import Warehouse

# First day of the holdout period for the match history and the poll log, respectively.
HISTORY_CUTOFF = date(2025, 7, 1)
POLL_CUTOFF = date(2026, 7, 10)


def _report_and_get_predictions(
    spark: SparkSession, name: str, outcome: HoldoutResult
) -> DataFrame:
    append_model_report(Warehouse(spark, shared_root(spark)), name, outcome)
    return outcome.predictions


def predict_match_winner(
    spark: SparkSession, sf_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Return the predicted win probability and actual result for every decided match on or after the cutoff."""
    return _report_and_get_predictions(
        spark, "match winner", predict_winners(load_side_results(spark, sf_dir), cutoff)
    )


def forecast_upcoming_matches(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_AS_OF
) -> DataFrame:
    """Predict each team's win probability in every match that is still to be decided."""
    return forecast_fixtures(load_staged_matches(spark, sf_dir), as_of)


def project_innings_total(
    spark: SparkSession, sf_dir: str, cutoff: date = POLL_CUTOFF
) -> DataFrame:
    """Return the projected and actual totals at every poll of each first innings in the holdout set."""
    observations = extract_observations(Dataset(spark, sf_dir).polls)
    return _report_and_get_predictions(
        spark, "innings total", project_totals(observations, cutoff)
    )


def chase_win_probability(
    spark: SparkSession, sf_dir: str, cutoff: date = POLL_CUTOFF
) -> DataFrame:
    """Return the chasing team's win probability and actual result at every poll of each chase in the holdout set."""
    observations = extract_observations(Dataset(spark, sf_dir).polls)
    return _report_and_get_predictions(
        spark, "chase", predict_chase_probabilities(observations, cutoff)
    )


def infer_missing_formats(
    spark: SparkSession, sf_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Predict the format of every match that lacks one or is in the holdout set."""
    return _report_and_get_predictions(
        spark, "format", infer_formats(load_main_innings(spark, sf_dir), cutoff)
    )


def cluster_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster frequently used venues as bowling-friendly (1), balanced (2) or batting-friendly (3)."""
    return venue_groups(load_main_innings(spark, sf_dir))


def flag_suspect_scorecards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag anomalous scorecards that suggest feed errors, ranked for manual review."""
    return detect_scorecard_anomalies(
        load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
    )
