"""Rank scorecards by how likely they are to be feed errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    log,
    percentile_approx,
    sort_array,
    sqrt,
    try_divide,
)

from stumpline.analytics.venues import VENUE_KEY
from stumpline.audits.tables import find_margin_mismatches
from stumpline.functions.scores import (
    ALL_OUT,
    BALLS_PER_OVER,
    UNKNOWN_FORMAT,
    ball_limit,
    balls_bowled,
    batting_side,
    match_format,
)
from stumpline.functions.text import matching_labels, spelling_key
from stumpline.models.marts import SIDES
from stumpline.operators.joins import null_safe_join
from stumpline.operators.ranking import with_rank
from stumpline.sources.scratch import Scratch, materialize

# Prior strength, in runs, for shrinking a venue's run rate towards its formats' baseline.
VENUE_PRIOR_RUNS = 1000.0
# Minimum absolute robust z-score for a total to be flagged as an outlier.
OUTLIER_Z_THRESHOLD = 4.0
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826

_SCORECARD_KEY = ("match_id", *VENUE_KEY, "format")


def detect_scorecard_anomalies(staged_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Return matches with anomalous scorecards, with ``reasons``, a ``suspicion`` score and its rank.

    ``suspicion`` sums the anomaly score of each reason. Rule violations are scored by their rarity
    among the format's innings, so rare violations rank above routine data quality issues. Outlier
    totals are scored by their deviation from the expected total for the length, format and venue.
    """
    matches = staged_df.withColumn("format", match_format("matchtype")).select(
        *_SCORECARD_KEY, *SIDES
    )
    matches = matches.join(
        find_margin_mismatches(staged_df, scores).select("match_id", "stated_margin"),
        "match_id",
        "left",
    )
    distinct_innings = scores.groupBy(
        "match_id", "team_name", "runs", "wickets", "overs"
    ).count()
    checked_df = (
        null_safe_join(distinct_innings, matches, ["match_id"])
        .withColumn("balls", balls_bowled(col("overs")))
        .select(*_SCORECARD_KEY, "runs", "balls", _rule_violations().alias("faults"))
    )
    with Scratch(staged_df.sparkSession) as scratch:
        innings = scratch.save(checked_df, "innings")
        anomalies = (
            _score_violations(innings)
            .unionByName(
                _find_outlier_totals(
                    scratch.save(_compute_residuals(innings), "misses")
                )
            )
            .groupBy(*_SCORECARD_KEY, "reason")
            .agg(F.max("surprise").alias("surprise"))
            .groupBy(*_SCORECARD_KEY)
            .agg(
                array_join(sort_array(collect_set("reason")), "; ").alias("reasons"),
                F.round(F.sum("surprise"), 2).alias("suspicion"),
            )
        )
        return with_rank(
            materialize(anomalies, "suspects"), [], "suspicion", "suspicion_rank"
        )


def _approx_median(column: Column | str) -> Column:
    """Approximate the median. Low accuracy is sufficient and keeps per-task sketches cheap to merge."""
    return percentile_approx(column, 0.5, accuracy=200)


def _rule_violations() -> Column:
    """Return the names of the validation rules that an innings violates."""
    runs, wickets, overs, balls = map(col, ("runs", "wickets", "overs", "balls"))
    return matching_labels(
        {
            "missing figure": runs.isNull() | wickets.isNull() | overs.isNull(),
            "negative figure": least(runs, wickets, overs) < 0,
            "more than ten wickets": wickets > ALL_OUT,
            "more than six balls in an over": F.round(overs % 1, 1)
            > BALLS_PER_OVER / 10,
            "longer than the format allows": balls > ball_limit(col("format")),
            "runs without balls": (balls == 0) & (runs > BALLS_PER_OVER),
            "innings stored twice": col("count") > 1,
            "label names neither side": ~batting_side(spelling_key("team_name")).isin(
                *map(spelling_key, SIDES)
            ),
            "margin disagrees with the scores": col("stated_margin").isNotNull(),
        }
    )


def _score_violations(innings: DataFrame) -> DataFrame:
    """Score each violation by the negative log of its frequency among the format's innings."""
    violations = innings.select(*_SCORECARD_KEY, explode("faults").alias("reason"))
    innings_counts = innings.groupBy("format").agg(count("*").alias("innings"))
    violation_counts = (
        violations.groupBy("format", "reason").count().join(innings_counts, "format")
    )
    weights = violation_counts.select(
        "format", "reason", log((col("innings") + 1) / col("count")).alias("surprise")
    )
    return null_safe_join(violations, weights, ["format", "reason"])


def _compute_residuals(innings: DataFrame) -> DataFrame:
    """Compute each total's absolute residual against balls * the format's median run rate * the venue factor.

    Super overs, innings that have barely started and unknown formats are excluded: they have no usable baseline rate.
    """
    runs = col("runs")
    expected_runs = col("balls") * col("pace")
    eligible_innings = innings.filter(
        (runs >= 0)
        & (col("balls") > BALLS_PER_OVER)
        & (col("format") != UNKNOWN_FORMAT)
    )
    median_rates = eligible_innings.groupBy("format").agg(
        _approx_median(runs / col("balls")).alias("pace")
    )
    innings_with_rates = null_safe_join(eligible_innings, median_rates, ["format"])
    # Cap each total so an extreme outlier cannot mask itself by inflating its venue's factor.
    venue_factor = (F.sum(least(runs, 2 * expected_runs)) + VENUE_PRIOR_RUNS) / (
        F.sum(expected_runs) + VENUE_PRIOR_RUNS
    )
    venues = innings_with_rates.groupBy(*VENUE_KEY).agg(venue_factor.alias("factor"))
    # The square-root transform roughly stabilises variance across short and long innings.
    residual = F.abs(sqrt(runs) - sqrt(expected_runs * col("factor")))
    return null_safe_join(innings_with_rates, venues, VENUE_KEY).select(
        *_SCORECARD_KEY, residual.alias("miss")
    )


def _find_outlier_totals(residuals: DataFrame) -> DataFrame:
    """Find outlier totals by per-format robust z-score. Scores start low because genuine batting collapses occur."""
    robust_stddevs = residuals.groupBy("format").agg(
        (_MAD_TO_STDDEV * _approx_median("miss")).alias("spread")
    )
    z_score = try_divide("miss", "spread")
    return (
        null_safe_join(residuals, robust_stddevs, ["format"])
        .filter(z_score >= OUTLIER_Z_THRESHOLD)
        .select(
            *_SCORECARD_KEY,
            lit("unusual total").alias("reason"),
            z_score.alias("surprise")
        )
    )
