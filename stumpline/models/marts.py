"""The three dashboard marts: match cards, venue statistics and summary counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from stumpline.functions.results import ABANDONED, COMPLETED, LIVE, NO_RESULT, TIED
from stumpline.functions.scores import displayed_runs
from stumpline.functions.text import name_key
from stumpline.models.facts import with_scorecard_columns
from stumpline.models.locations import with_location
from stumpline.operators.joins import null_safe_join
from stumpline.schemas import VENUE_MART, VENUE_METRICS

SIDES = ("team_1", "team_2")
NO_RECORD = "N/A"

# Maps each dashboard match count to the result types it includes. Outdated matches are excluded.
RESULT_COUNTS = {
    "live_matches": (LIVE,),
    "completed_matches": (COMPLETED, TIED),
    "abandoned_matches": (ABANDONED,),
    "no_result_matches": (NO_RESULT,),
}
# Maps each dashboard distinct count to its source column.
COVERAGE_COUNTS = {
    "cities_ingested": "city",
    "venues_registered": "venue_name",
    "match_formats": "matchtype",
}

# The `VENUE_METRICS` fields that can be summed across matches.
ADDITIVE_VENUE_METRICS = [
    name for name in VENUE_METRICS.fieldNames() if name != "best_innings"
]

_AVERAGED_INNINGS = (1, 2)


def _card_aggregates() -> list[Column]:
    """Build aggregates for each side's maximum score, overs and run rate, and the highest-numbered innings' overs.

    The three maximums are independent, and scores compare as strings, so ``99/9`` ranks above ``250/10``.
    """
    side_aggs = [
        F.max(when(name_key("team_name") == col(side), col(metric))).alias(
            f"{side}_{metric}"
        )
        for side in SIDES
        for metric in ("score", "overs", "run_rate")
    ]
    progress = when(
        col("innings").isNotNull() & col("overs").isNotNull(),
        struct("innings_order", "overs"),
    )
    return [*side_aggs, F.max(progress)["overs"].alias("current_overs")]


def _venue_metric_aggregates() -> list[Column]:
    """Build aggregates for a match's `VENUE_METRICS`.

    The minimum ``best_innings`` struct has the most runs, then the fewest overs, with nulls last.
    """
    runs = displayed_runs(col("runs"), col("wickets"))
    totals = [
        agg_func(when(col("innings_order") == number, runs)).alias(
            f"innings_{number}_{name}"
        )
        for number in _AVERAGED_INNINGS
        for name, agg_func in (("runs", F.sum), ("count", count))
    ]
    sort_key = struct(
        coalesce(-runs, lit(1)).alias("negated_runs"),
        col("overs").isNull().alias("no_overs"),
        "overs",
        col("team_name").isNull().alias("no_team"),
        "team_name",
        "score",
    )
    return [
        *totals,
        F.min(when(col("score").isNotNull(), sort_key)).alias("best_innings"),
    ]


def match_cards(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Build one card per match with both sides' metrics, followed by the match's `VENUE_METRICS`.

    An innings belongs to the side whose name equals its label, ignoring case and surrounding spaces.
    """
    sides = facts.select("match_id", *(name_key(side).alias(side) for side in SIDES))
    innings = with_scorecard_columns(null_safe_join(scores, sides, ["match_id"]))
    return facts.join(
        innings.groupBy("match_id").agg(
            *_card_aggregates(), *_venue_metric_aggregates()
        ),
        "match_id",
        "left",
    )


def venue_metrics_per_match(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each match's venue and `VENUE_METRICS`, for building the venue mart without the match cards."""
    match_metrics = (
        with_scorecard_columns(scores)
        .groupBy("match_id")
        .agg(*_venue_metric_aggregates())
    )
    return staged.select("match_id", *VENUE_MART.key).join(
        match_metrics, "match_id", "left"
    )


def venue_totals(match_metrics: DataFrame) -> DataFrame:
    """Aggregate `match_cards` or `venue_metrics_per_match` into ``matches_played`` and `VENUE_METRICS` per venue."""
    return match_metrics.groupBy(*VENUE_MART.key).agg(
        count("*").alias("matches_played"),
        *(F.sum(name).alias(name) for name in ADDITIVE_VENUE_METRICS),
        F.min("best_innings").alias("best_innings"),
    )


def venue_stats(totals: DataFrame, geography: DataFrame) -> DataFrame:
    """Add average scores, highest score and location to `venue_totals`. Venue names are not normalised.

    All formats are combined and unfinished innings are included. A venue with a null name or city
    gets counts and averages, but no highest score.
    """
    best_innings = when(
        col("venue_name").isNotNull() & col("city").isNotNull(), col("best_innings")
    )
    averages = {
        f"avg_innings_{number}_score": coalesce(
            F.round(try_divide(f"innings_{number}_runs", f"innings_{number}_count")),
            lit(0),
        ).cast("long")
        for number in _AVERAGED_INNINGS
    }
    high_score_cols = {
        "highest_score": coalesce(best_innings["score"], lit(NO_RECORD)),
        "highest_scorer_team": coalesce(best_innings["team_name"], lit(NO_RECORD)),
    }
    return with_location(totals.withColumns(averages | high_score_cols), geography)


def match_counts() -> list[Column]:
    """Build aggregates for ``total_matches`` and each of the `RESULT_COUNTS`."""
    by_result = [
        count_if(col("result_type").isin(*labels)).alias(name)
        for name, labels in RESULT_COUNTS.items()
    ]
    return [count("*").alias("total_matches"), *by_result]


def dashboard_summary(facts: DataFrame) -> DataFrame:
    """Aggregate match facts or match cards into exactly one row of summary counts."""
    distinct_counts = (
        count_distinct(column).alias(name) for name, column in COVERAGE_COUNTS.items()
    )
    return facts.agg(*match_counts(), *distinct_counts)
