"""Team ratings computed from `side_results`. Ratings stay in DataFrames and are never collected to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    tanh,
    trunc,
    when,
)

from stumpline.analytics.teams import deduplicate_by_match
from stumpline.operators.pairwise_fit import PairLoss, fit_pairwise_effects
from stumpline.schemas import DATE, DOUBLE, LONG, TEXT, make_struct
from stumpline.sources.folders import PartitionedFolder, empty_dataframe, load_by_name
from stumpline.sources.scratch import Scratch, materialize, new_scratch_path, save

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
K_FACTOR = 32.0

_RATINGS_SCHEMA = make_struct(team=TEXT, quarter_start=DATE, played=LONG, rating=DOUBLE)


def elo_by_quarter(results: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every calendar quarter in which it played.

    All matches in a quarter use the start-of-quarter ratings, and each update is based on the team's
    mean residual (actual minus expected score). Quarters run sequentially, each as one parallel step.
    """
    spark = results.sparkSession
    points = (
        when(col("outcome") == "won", 1.0)
        .when(col("outcome") == "tied", 0.5)
        .otherwise(0.0)
    )
    games = (
        results.filter(col("match_date").isNotNull() & (col("outcome") != "no result"))
        .groupBy(
            trunc("match_date", "quarter").alias("quarter_start"), "team", "opponent"
        )
        .agg(count("*").alias("played"), F.sum(points).alias("points"))
    )
    history_path = new_scratch_path(spark, "elo")
    with Scratch(spark) as scratch:
        games_folder = PartitionedFolder(
            spark, f"{scratch.path}/games", games.schema, "quarter_start"
        )
        games_folder.overwrite(games)
        stored_games, ratings = games_folder.read(), empty_dataframe(
            spark, _RATINGS_SCHEMA
        )
        for quarter in games_folder.partitions():
            updated_ratings = _update_quarterly_ratings(
                ratings.select("team", "rating"),
                stored_games.filter(col("quarter_start") == quarter),
            )
            ratings = save(updated_ratings, f"{history_path}/quarter_start={quarter}")
    return load_by_name(spark, history_path, _RATINGS_SCHEMA).filter(
        col("played").isNotNull()
    )


def _update_quarterly_ratings(ratings: DataFrame, games: DataFrame) -> DataFrame:
    """Return updated ratings for all teams seen so far; ``played`` is null for teams with no games this quarter."""
    rating_diff = coalesce("own", lit(INITIAL_RATING)) - coalesce(
        "other", lit(INITIAL_RATING)
    )
    expected_score = 1 / (1 + F.pow(10.0, -rating_diff / RATING_SCALE))
    # Use shuffle hash joins: a broadcast would collect all ratings to the driver every quarter.
    residuals = (
        games.join(ratings.toDF("team", "own").hint("shuffle_hash"), "team", "left")
        .join(
            ratings.toDF("opponent", "other").hint("shuffle_hash"), "opponent", "left"
        )
        .select(
            "team",
            "played",
            (col("points") - col("played") * expected_score).alias("surprise"),
        )
    )
    delta = coalesce(K_FACTOR * F.sum("surprise") / F.sum("played"), lit(0.0))
    return (
        residuals.unionByName(ratings, allowMissingColumns=True)
        .groupBy("team")
        .agg(
            F.sum("played").alias("played"),
            (coalesce(F.max("rating"), lit(INITIAL_RATING)) + delta).alias("rating"),
        )
    )


def _softplus(value: Column) -> Column:
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def _negative_log_likelihood(log_a: Column, log_b: Column) -> PairLoss:
    """Return the negative log-likelihood of a pair's wins and losses, with its derivatives."""
    log_odds = log_a - log_b
    win_prob = (1 + tanh(log_odds / 2)) / 2
    played = col("wins") + col("losses")
    gradient = played * win_prob - col("wins")
    return PairLoss(
        played * _softplus(log_odds) - col("wins") * log_odds,
        gradient,
        -gradient,
        played * win_prob * (1 - win_prob),
    )


def strengths(results: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Fit Bradley-Terry strengths on all decided matches: strength a beats strength b with probability a/(a+b).

    A standard normal prior on the log-strengths keeps estimates finite for unbeaten and winless
    teams. Each log-strength is within ``tolerance`` of the optimum.
    """
    is_win = col("outcome") == "won"
    is_loss = col("outcome") == "lost"
    pairs = (
        deduplicate_by_match(results)
        .filter(is_win | is_loss)
        .groupBy(col("team").alias("a"), col("opponent").alias("b"))
        .agg(count_if(is_win).alias("wins"), count_if(is_loss).alias("losses"))
    )
    pairs = materialize(pairs, "decided-pairs")
    team_records = (
        pairs.select("a", "wins", "losses")
        .union(pairs.select("b", "losses", "wins"))
        .groupBy(col("a").alias("team"))
        .agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    )
    effects = fit_pairwise_effects(
        pairs, _negative_log_likelihood, penalty=1.0, tolerance=tolerance
    )
    return team_records.join(
        effects.select(col("node").alias("team"), exp("effect").alias("strength")),
        "team",
    )
