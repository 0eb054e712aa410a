"""Per-team views of matches and innings, with team names normalised for use as join keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct, when

from stumpline.functions.results import (
    ABANDONED,
    NO_RESULT,
    TIED,
    final_result_type,
    extract_winner,
)
from stumpline.functions.scores import balls_bowled, batting_side, match_format
from stumpline.functions.text import name_key
from stumpline.operators.ranking import greatest_per_key

RESULT_COLUMNS = (
    "match_id",
    "team",
    "opponent",
    "outcome",
    "format",
    "match_date",
    "match_time",
)
INNINGS_METRICS = ("runs", "wickets", "balls")
INNINGS_COLUMNS = (
    "match_id",
    "team",
    "opponent",
    "format",
    "match_date",
    "venue_name",
    "city",
    *INNINGS_METRICS,
)


def _side_struct(team: str, opponent: str) -> Column:
    """Build one side's team, opponent and outcome. A named winner overrides a tie, e.g. after a super over."""
    outcome = (
        when(col("_winner") == col(team), "won")
        .when(col("_winner") == col(opponent), "lost")
        .when(col("_result") == TIED, "tied")
        .when(col("_result").isin(NO_RESULT, ABANDONED), "no result")
    )
    return struct(
        col(team).alias("team"),
        col(opponent).alias("opponent"),
        outcome.alias("outcome"),
    )


def match_sides(staged: DataFrame) -> DataFrame:
    """Return two rows per match between distinct teams, with ``team``, ``opponent``, ``outcome`` and ``format``.

    The outcome is null until the status reports one. The other staged columns are preserved.
    """
    normalised = staged.withColumns(
        {
            "team_1": name_key("team_1"),
            "team_2": name_key("team_2"),
            "format": match_format("matchtype"),
            "_winner": name_key(extract_winner("status")),
            "_result": final_result_type("status", col("matchended")),
        }
    )
    return (
        normalised.filter(col("team_1") != col("team_2"))
        .select(
            "*",
            inline(
                array(
                    _side_struct("team_1", "team_2"), _side_struct("team_2", "team_1")
                )
            ),
        )
        .drop("team_1", "team_2", "matchtype", "_winner", "_result")
    )


def side_results(staged: DataFrame) -> DataFrame:
    """Return the `match_sides` rows for matches that ended in a win, a tie or no result."""
    return match_sides(staged).filter(col("outcome").isNotNull())


def longest_innings(scores: DataFrame) -> DataFrame:
    """Return the innings with the most balls, then runs, then wickets, per match and batting ``team``.

    This drops super overs and duplicate rows. Innings with null or negative metrics are ignored.
    """
    valid_scores = scores.filter(
        (col("runs") >= 0) & (col("wickets") >= 0) & (col("overs") >= 0)
    )
    innings = valid_scores.withColumns(
        {"team": batting_side("team_name"), "balls": balls_bowled(col("overs"))}
    )
    key_cols = ["match_id", "team"]
    return greatest_per_key(
        innings.select(*key_cols, *INNINGS_METRICS),
        key_cols,
        ["balls", "runs", "wickets"],
    )


def main_innings(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the `match_sides` that batted, with the ``runs``, ``wickets`` and ``balls`` of their longest innings."""
    return match_sides(staged).join(longest_innings(scores), ["match_id", "team"])


def paired_innings(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """Return `main_innings` for matches where both sides batted, adding the opponent's metrics as ``opponent_*``."""
    # Each window partition has at most two rows, regardless of how many innings are stored for the match.
    match_window = Window.partitionBy("match_id")
    opponent_cols = {
        f"opponent_{metric}": (F.sum(metric).over(match_window) - col(metric)).cast(
            "int"
        )
        for metric in INNINGS_METRICS
    }
    paired = main_innings(staged, scores).withColumns(
        {**opponent_cols, "_sides": count("*").over(match_window)}
    )
    return paired.filter(col("_sides") == 2).drop("_sides")
