"""Venue records and scoring conditions. ``innings`` always refers to the output of `main_innings`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    lower,
    struct,
    try_divide,
    unix_date,
    when,
)

from stumpline.functions.results import margin_unit, extract_win_margin, extract_winner
from stumpline.functions.scores import is_limited_overs, match_format
from stumpline.functions.text import name_key
from stumpline.models.sides import longest_innings
from stumpline.operators.components import connected_components
from stumpline.operators.joins import null_safe_join
from stumpline.operators.near_names import link_names_within_one_edit
from stumpline.operators.pairwise_fit import PairLoss, fit_pairwise_effects
from stumpline.operators.ranking import top_per_key
from stumpline.sources.scratch import materialize

VENUE_KEY = ("venue_name", "city")
_VENUE_FORMAT_KEY = (*VENUE_KEY, "format")


def rank_highest_innings(innings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` highest innings per named venue and format, breaking ties by fewest balls faced."""
    venue_innings = innings.filter(col("venue_name").isNotNull())
    order_cols = [desc("runs"), asc("balls"), asc("match_id"), asc("team")]
    ranked = top_per_key(venue_innings, _VENUE_FORMAT_KEY, order_cols, top_n)
    return ranked.select(
        *_VENUE_FORMAT_KEY, "place", "match_id", "team", "runs", "wickets", "balls"
    )


def compute_chase_stats(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """Count defended and chased totals per named venue and limited-overs format.

    The result also includes the chase win rate, highest successful chase and lowest defended total.
    """
    side_1 = name_key("team_1")
    side_2 = name_key("team_2")
    winner = lower(extract_winner("status"))
    wins = staged.select(
        "match_id",
        *VENUE_KEY,
        match_format("matchtype").alias("format"),
        margin_unit(extract_win_margin("status")).alias("unit"),
        when((side_1 != side_2) & winner.isin(side_1, side_2), winner).alias("team"),
    ).filter(
        col("venue_name").isNotNull()
        & is_limited_overs(col("format"))
        & col("unit").isin("runs", "wickets")
    )
    is_chase_win = col("unit") == "wickets"
    return (
        wins.join(longest_innings(scores), ["match_id", "team"], "left")
        .groupBy(*_VENUE_FORMAT_KEY)
        .agg(
            count_if(~is_chase_win).alias("defended"),
            count_if(is_chase_win).alias("chased"),
            (count_if(is_chase_win) / F.count("*")).alias("chase_share"),
            F.max(when(is_chase_win, col("runs"))).alias("highest_chase"),
            F.min(when(~is_chase_win, col("runs"))).alias("lowest_defended"),
        )
    )


def compute_batting_order_averages(paired_innings: DataFrame) -> DataFrame:
    """Compute average totals batting first and second, per named venue and limited-overs format.

    The venue mart's averages use alphabetically assigned innings numbers. Here batting order is
    inferred from the result: a side that won by runs batted first, and one that won by wickets batted second.
    """
    winners = paired_innings.withColumn(
        "unit", margin_unit(extract_win_margin("status"))
    ).filter(
        (col("outcome") == "won")
        & col("unit").isin("runs", "wickets")
        & is_limited_overs(col("format"))
    )

    def compute_avg_runs(winning_unit: str) -> Column:
        return avg(
            when(col("unit") == winning_unit, col("runs")).otherwise(
                col("opponent_runs")
            )
        )

    return (
        winners.filter(col("venue_name").isNotNull())
        .groupBy(*_VENUE_FORMAT_KEY)
        .agg(
            F.count("*").alias("matches"),
            compute_avg_runs("runs").alias("avg_batting_first"),
            compute_avg_runs("wickets").alias("avg_batting_second"),
        )
    )


def compute_rolling_par(innings: DataFrame, window_days: int = 365) -> DataFrame:
    """Return each dated innings with the average score for its venue and format over the preceding ``window_days``.

    The window excludes the innings' own date. It runs over daily aggregates, so even the busiest
    venue contributes only one row per day to each window partition.
    """
    valid_innings = innings.dropna(subset=["venue_name", "match_date"])
    valid_innings = materialize(
        valid_innings.select(
            "match_id", "team", *_VENUE_FORMAT_KEY, "match_date", "runs"
        ),
        "placed-innings",
    )
    trailing_window = (
        Window.partitionBy(*_VENUE_FORMAT_KEY)
        .orderBy(unix_date("match_date"))
        .rangeBetween(-window_days, -1)
    )
    daily_totals = valid_innings.groupBy(*_VENUE_FORMAT_KEY, "match_date").agg(
        F.count("*").alias("count"), F.sum("runs").alias("total")
    )
    par_scores = daily_totals.select(
        *_VENUE_FORMAT_KEY,
        "match_date",
        coalesce(F.sum("count").over(trailing_window), lit(0)).alias("prior_innings"),
        (
            F.sum("total").over(trailing_window) / F.sum("count").over(trailing_window)
        ).alias("par_runs"),
    )
    return null_safe_join(
        valid_innings, par_scores, [*_VENUE_FORMAT_KEY, "match_date"]
    ).drop(*_VENUE_FORMAT_KEY)


def aggregate_scoring_totals(innings: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Aggregate limited-overs innings at known venues by venue and ``extra_key_cols``.

    An innings' scoring index is its runs divided by the format mean, which makes formats comparable.
    The result has ``innings_count``, ``index_total`` and ``wicket_total``.
    """
    key_cols = [*VENUE_KEY, *extra_key_cols]
    format_totals = (
        innings.filter(is_limited_overs(col("format")))
        .dropna(subset=list(VENUE_KEY))
        .groupBy(*key_cols, "format")
        .agg(
            F.count("*").alias("count"),
            F.sum("runs").alias("runs"),
            F.sum("wickets").alias("wickets"),
        )
    )
    format_totals = materialize(format_totals, "venue-scoring")
    format_means = format_totals.groupBy("format").agg(
        (F.sum("runs") / F.sum("count")).alias("format_mean")
    )
    # Safe to broadcast: there is one row for each of the three limited-overs formats.
    return (
        format_totals.join(broadcast(format_means), "format")
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("innings_count"),
            F.sum(coalesce(try_divide("runs", "format_mean"), "count")).alias(
                "index_total"
            ),
            F.sum("wickets").alias("wicket_total"),
        )
    )


def _index_loss(venue: Column, team: Column) -> PairLoss:
    """Return half the squared error of a team's innings at a venue, up to an additive constant."""
    count = col("innings_count")
    residual = 1 + venue + team - col("index_total") / count
    return PairLoss(
        count * residual * residual / 2,
        count * residual,
        count * residual,
        count.cast("double"),
    )


def fit_pitch_effects(
    innings: DataFrame, shrinkage: float = 5.0, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each venue's effect on scoring, controlling for batting team strength.

    Ridge regression models an innings' scoring index as one plus a venue effect plus a team effect.
    ``pitch_factor`` is one plus the venue effect, within ``tolerance`` of the optimum.
    """

    def build_node(kind: str, name_col: str, city: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), col(name_col).alias("name"), city.alias("city")
        )

    venue_node = build_node("venue", "venue_name", col("city"))
    team_node = build_node("team", "team", lit(""))
    totals = aggregate_scoring_totals(innings, "team").withColumns(
        {"a": venue_node, "b": team_node}
    )
    pairs = materialize(
        totals.select("a", "b", "innings_count", "index_total"), "venue-team-pairs"
    )
    venues = pairs.groupBy(col("a").alias("node")).agg(
        F.sum("innings_count").alias("innings_count"),
        (F.sum("index_total") / F.sum("innings_count")).alias("raw_index"),
    )
    return venues.join(
        fit_pairwise_effects(pairs, _index_loss, shrinkage, tolerance), "node"
    ).select(
        col("node.name").alias("venue_name"),
        "node.city",
        "innings_count",
        "raw_index",
        (1 + col("effect")).alias("pitch_factor"),
    )


def group_venue_aliases(staged: DataFrame) -> DataFrame:
    """Cluster venue spellings, using the most frequent spelling in each cluster as the canonical name.

    Two spellings are linked if their cities match and their names are within an edit distance of
    one, ignoring case and leading or trailing spaces. Links are transitive.
    """

    def build_node(name_col: str) -> Column:
        return struct("city_key", col(name_col).alias("name_key"))

    venue_counts = (
        staged.dropna(subset=list(VENUE_KEY))
        .groupBy(*VENUE_KEY)
        .agg(F.count("*").alias("matches"))
    )
    normalized = venue_counts.withColumns(
        {"city_key": name_key("city"), "name_key": name_key("venue_name")}
    )
    spellings = materialize(normalized, "venue-spellings")
    links = link_names_within_one_edit(spellings, ["city_key"], "name_key").select(
        build_node("name_key"), build_node("near_name")
    )
    clustered = (
        spellings.withColumn("node", build_node("name_key"))
        .join(connected_components(links), "node", "left")
        .select(*VENUE_KEY, "matches", coalesce("component", "node").alias("group"))
    )
    most_frequent = F.min(struct(-col("matches"), *VENUE_KEY))
    canonical_venues = clustered.groupBy("group").agg(
        most_frequent["venue_name"].alias("canonical_venue"),
        most_frequent["city"].alias("canonical_city"),
        F.sum("matches").alias("group_matches"),
    )
    return null_safe_join(clustered, canonical_venues, ["group"]).drop("group")
