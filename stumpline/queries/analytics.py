"""Team, venue and live-play analytics over a dataset's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stumpline.analytics import (
    dashboard,
    identities,
    play,
    ratings,
    sketches,
    teams,
    venues,
)
from stumpline.models.facts import match_facts
from stumpline.models.sides import INNINGS_COLUMNS, RESULT_COLUMNS, paired_innings
from stumpline.models.sightings import distinct_observations, extract_observations
from stumpline.queries.workspace import (
    BASE_AS_OF,
    load_main_innings,
    create_warehouse,
    load_side_results,
    load_staged_matches,
)
from stumpline.schemas import MATCHES
from stumpline.sources.dataset import Dataset
from stumpline.sources.scratch import save


def local_start_calendar(
    spark: SparkSession, sf_dir: str, zone: str = "Australia/Melbourne"
) -> DataFrame:
    """Return the match calendar in the given time zone."""
    return dashboard.build_match_calendar(Dataset(spark, sf_dir).matches, zone)


def dashboard_by_load_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a snapshot of the dashboard counts after each staged day's load."""
    data = Dataset(spark, sf_dir)
    return dashboard.summarize_by_load_day(data.matches, data.staged(MATCHES))


def results_cube(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_AS_OF
) -> DataFrame:
    """Aggregate the dashboard counts by country, format and month, with all subtotals."""
    return dashboard.build_results_cube(
        match_facts(load_staged_matches(spark, sf_dir), as_of),
        Dataset(spark, sf_dir).geography,
    )


def match_status_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each match's status history, with the validity interval of each status."""
    return play.build_status_history(
        distinct_observations(Dataset(spark, sf_dir).polls)
    )


def innings_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the change in each innings between consecutive polls, and flag decreases."""
    return play.compute_innings_progress(
        extract_observations(Dataset(spark, sf_dir).polls)
    )


def chase_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the state of every limited-overs chase at each poll."""
    return play.compute_chase_states(extract_observations(Dataset(spark, sf_dir).polls))


def toss_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how often the toss winner won the match, by format and toss decision."""
    return play.toss_outcomes(extract_observations(Dataset(spark, sf_dir).polls))


def team_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one result row per team for every finished match."""
    return load_side_results(spark, sf_dir).select(*RESULT_COLUMNS)


def team_main_innings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's main innings in every match, regardless of the innings label."""
    return load_main_innings(spark, sf_dir).select(*INNINGS_COLUMNS)


def team_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the team standings for each season and format."""
    return teams.compute_standings(load_side_results(spark, sf_dir))


def head_to_head(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the head-to-head record for each pair of teams that have played each other."""
    return teams.head_to_head(load_side_results(spark, sf_dir))


def team_form_and_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's last five outcomes and its winning streaks."""
    return teams.compute_form_and_streaks(load_side_results(spark, sf_dir))


def net_run_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's net run rate by season and limited-overs format."""
    return teams.net_run_rates(
        paired_innings(
            load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
        )
    )


def biggest_wins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten largest winning margins per format and margin type."""
    return teams.biggest_wins(load_staged_matches(spark, sf_dir))


def home_advantage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the home win rate by format, treating a team's usual venue as its home."""
    return teams.home_advantage(load_side_results(spark, sf_dir))


def team_circuits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group teams into circuits: the connected components of the graph of teams linked by matches."""
    return teams.find_team_circuits(load_side_results(spark, sf_dir))


def team_elo_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's Elo rating after every quarter in which it played."""
    return ratings.elo_by_quarter(load_side_results(spark, sf_dir))


def team_strengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each team's opponent-adjusted strength over the full match history."""
    return ratings.strengths(load_side_results(spark, sf_dir))


def resolve_team_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each side of every match to a stable team identity."""
    return identities.team_identities(
        load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
    )


def venue_format_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three highest innings totals per venue and format."""
    return venues.rank_highest_innings(load_main_innings(spark, sf_dir))


def venue_chase_record(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the results of batting first and chasing at each venue."""
    return venues.compute_chase_stats(
        load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
    )


def venue_batting_order_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each venue's mean first- and second-innings totals, using the actual batting order."""
    return venues.compute_batting_order_averages(
        paired_innings(
            load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
        )
    )


def venue_trailing_par(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every innings with its venue's rolling par score over the preceding year."""
    return venues.compute_rolling_par(load_main_innings(spark, sf_dir))


def venue_pitch_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each venue's effect on scoring, controlling for the batting team."""
    return venues.fit_pitch_effects(load_main_innings(spark, sf_dir))


def venue_alias_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each spelling of a venue to its canonical name."""
    return venues.group_venue_aliases(load_staged_matches(spark, sf_dir))


def approx_coverage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct city, venue and format counts per month and overall, from stored monthly sketches."""
    path = create_warehouse(Dataset(spark, sf_dir)).path("summaries/monthly_coverage")
    return sketches.estimate_coverage(
        save(
            sketches.build_monthly_coverage_sketches(
                load_staged_matches(spark, sf_dir)
            ),
            path,
        )
    )


def approx_score_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of innings totals by country and format."""
    return sketches.compute_score_percentiles(
        load_main_innings(spark, sf_dir), Dataset(spark, sf_dir).geography
    )


def approx_most_listed_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which teams appear most frequently in the polled feed."""
    return sketches.find_frequent_teams(
        distinct_observations(Dataset(spark, sf_dir).polls)
    )


def approx_active_teams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate active team and venue counts over a rolling 90-day window ending on each match day."""
    return sketches.estimate_rolling_activity(load_staged_matches(spark, sf_dir))
