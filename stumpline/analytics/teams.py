"""Team standings and records. ``results`` always refers to the output of `side_results`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
    try_divide,
    upper,
    when,
    year,
)

from stumpline.functions.results import (
    margin_size,
    margin_unit,
    extract_win_margin,
    extract_winner,
)
from stumpline.functions.scores import (
    ALL_OUT,
    BALLS_PER_OVER,
    ball_limit,
    is_limited_overs,
    match_format,
)
from stumpline.operators.components import connected_components
from stumpline.operators.joins import semi_join, null_safe_join
from stumpline.operators.ranking import greatest_per_key, top_per_key, with_rank
from stumpline.operators.stretches import collapse_runs
from stumpline.sources.scratch import materialize

# Maps each standings column to the outcome it counts.
_OUTCOME_COUNTS = {
    "won": "won",
    "lost": "lost",
    "tied": "tied",
    "no_result": "no result",
}


def _has_outcome(outcome: str) -> Column:
    return col("outcome") == outcome


def _season() -> Column:
    return year("match_date").alias("season")


def deduplicate_by_match(results: DataFrame) -> DataFrame:
    """Keep one of each match's two rows, choosing the team whose name sorts first."""
    return results.filter(col("team") < col("opponent"))


def compute_standings(results: DataFrame) -> DataFrame:
    """Rank teams by wins within each calendar year and format; teams with equal wins share a rank."""
    team_records = (
        results.filter(col("match_date").isNotNull())
        .groupBy(_season(), "format", "team")
        .agg(
            count("*").alias("played"),
            *(
                count_if(_has_outcome(outcome)).alias(name)
                for name, outcome in _OUTCOME_COUNTS.items()
            ),
        )
        .withColumn("win_share", try_divide("won", col("played") - col("no_result")))
    )
    return with_rank(
        materialize(team_records, "team-records"),
        ["season", "format"],
        "won",
        "standing",
    )


def head_to_head(results: DataFrame) -> DataFrame:
    """Return the head-to-head record for each pair of opponents, with the result of their latest dated match."""
    match_winner = when(_has_outcome("won"), col("team")).when(
        _has_outcome("lost"), col("opponent")
    )
    match_struct = struct(
        "match_date", "match_time", "match_id", match_winner.alias("winner")
    )
    latest_match = F.max(when(col("match_date").isNotNull(), match_struct))
    pairs = deduplicate_by_match(results).groupBy(
        col("team").alias("team_a"), col("opponent").alias("team_b")
    )
    return pairs.agg(
        count("*").alias("meetings"),
        count_if(_has_outcome("won")).alias("a_wins"),
        count_if(_has_outcome("lost")).alias("b_wins"),
        count_if(match_winner.isNull()).alias("undecided"),
        latest_match["match_date"].alias("last_date"),
        latest_match["winner"].alias("last_winner"),
    )


def compute_form_and_streaks(results: DataFrame, form_length: int = 5) -> DataFrame:
    """Return each team's recent outcomes as letters (oldest first) and its longest and current win streaks."""
    order_cols = ["match_date", "match_time", "match_id"]
    dated_results = results.filter(col("match_date").isNotNull()).select(
        "team", *order_cols, "outcome"
    )
    streak_number = col("stretch_no")
    streak_length = col("stretch_rows")
    letters = repeat(
        upper(substring("outcome", 1, 1)),
        least(streak_length, lit(form_length)).cast("int"),
    )
    # Streaks are numbered newest first, so only the first form_length can contribute to the form string.
    streak_if_recent = when(
        streak_number <= form_length, struct(streak_number, letters.alias("letters"))
    )
    recent_streaks = sort_array(collect_list(streak_if_recent), asc=False)
    win_streak_length = (
        when(_has_outcome("won"), streak_length).otherwise(0).cast("int")
    )
    return (
        collapse_runs(dated_results, ["team"], order_cols, ["outcome"], descending=True)
        .groupBy("team")
        .agg(
            F.sum(streak_length).alias("played"),
            substring(
                array_join(recent_streaks["letters"], ""), -form_length, form_length
            ).alias("form"),
            F.max(win_streak_length).alias("longest_streak"),
            F.max(when(streak_number == 1, win_streak_length)).alias("current_streak"),
        )
    )


def net_run_rates(paired_innings: DataFrame) -> DataFrame:
    """Compute each team's net run rate by calendar year and limited-overs format.

    Net run rate is runs scored per over minus runs conceded per over. A side that is bowled out is
    treated as having faced its full quota of balls. Matches without a result are excluded.
    """

    def get_effective_balls(prefix: str) -> Column:
        is_all_out = col(f"{prefix}wickets") >= ALL_OUT
        return when(is_all_out, ball_limit(col("format"))).otherwise(
            col(f"{prefix}balls")
        )

    def get_run_rate(runs_col: str, balls_col: str) -> Column:
        return try_divide(BALLS_PER_OVER * col(runs_col), balls_col)

    has_result = col("outcome").isin("won", "lost", "tied")
    is_eligible = (
        has_result & col("match_date").isNotNull() & is_limited_overs(col("format"))
    )
    return (
        paired_innings.filter(is_eligible)
        .groupBy(_season(), "format", "team")
        .agg(
            count("*").alias("matches"),
            F.sum("runs").alias("runs_for"),
            F.sum(get_effective_balls("")).alias("balls_faced"),
            F.sum("opponent_runs").alias("runs_against"),
            F.sum(get_effective_balls("opponent_")).alias("balls_bowled"),
        )
        .withColumn(
            "net_run_rate",
            get_run_rate("runs_for", "balls_faced")
            - get_run_rate("runs_against", "balls_bowled"),
        )
    )


def biggest_wins(staged: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest wins for each format and margin unit (runs, wickets or innings)."""
    wins = staged.withColumn("win_margin", extract_win_margin("status")).select(
        match_format("matchtype").alias("format"),
        margin_unit("win_margin").alias("margin_unit"),
        margin_size("win_margin").alias("margin"),
        "match_id",
        "status",
        "match_date",
    )
    key_cols = ["format", "margin_unit"]
    order_cols = [desc("margin"), asc("match_id")]
    ranked = top_per_key(
        wins.filter(col("margin_unit").isNotNull()), key_cols, order_cols, top_n
    )
    return ranked.select(
        *key_cols,
        "place",
        "match_id",
        extract_winner("status").alias("winner"),
        "margin",
        "match_date",
    )


def home_advantage(results: DataFrame) -> DataFrame:
    """Compute the home win rate per format over decided matches with exactly one home side.

    The feed does not identify the home side, so a team's home is inferred as its most frequent
    venue, with ties going to the venue that sorts last. Venues are keyed by name and city, and
    matches with a null venue name are excluded.
    """
    venue_results = results.filter(col("venue_name").isNotNull())
    venue_results = materialize(
        venue_results.select(
            "match_id", "team", "venue_name", "city", "format", "outcome"
        ),
        "placed-results",
    )
    home_venues = greatest_per_key(
        venue_results.groupBy("team", "venue_name", "city").count(), ["team"], ["count"]
    ).drop("count")
    return (
        semi_join(
            venue_results.filter(_has_outcome("won") | _has_outcome("lost")),
            home_venues,
        )
        .groupBy("match_id", "format")
        .agg(
            count("*").alias("sides_at_home"), bool_or(_has_outcome("won")).alias("won")
        )
        .filter(col("sides_at_home") == 1)
        .groupBy("format")
        .agg(count("*").alias("matches"), count_if("won").alias("home_wins"))
        .withColumn("home_win_share", col("home_wins") / col("matches"))
    )


def find_team_circuits(results: DataFrame) -> DataFrame:
    """Assign each team to a circuit: a connected component of the match graph, labelled by its minimum team name."""
    pair_counts = materialize(
        deduplicate_by_match(results).groupBy("team", "opponent").count(), "meetings"
    )
    components = connected_components(pair_counts.select("team", "opponent")).toDF(
        "team", "component"
    )
    # Count each match once, under the team that sorts first; both teams are in the same component.
    match_counts = pair_counts.groupBy("team").agg(F.sum("count").alias("matches"))
    circuit_totals = (
        components.join(match_counts, "team", "left")
        .groupBy("component")
        .agg(
            F.min("team").alias("circuit"),
            count("*").alias("circuit_teams"),
            F.sum("matches").alias("circuit_matches"),
        )
    )
    return null_safe_join(components, circuit_totals, ["component"]).drop("component")
