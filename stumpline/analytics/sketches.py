"""Approximate aggregations using fixed-size, mergeable sketches that keep shuffles small."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from stumpline.functions.dates import month_label
from stumpline.functions.text import name_key
from stumpline.models.locations import with_country
from stumpline.models.marts import COVERAGE_COUNTS, SIDES

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_sketch(value: Column) -> Column:
    # Hash values first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)


def build_monthly_coverage_sketches(staged: DataFrame) -> DataFrame:
    """Build monthly match counts and HLL sketches of distinct cities, venues and formats."""
    return staged.groupBy(month_label("match_date").alias("match_month")).agg(
        count("*").alias("total_matches"),
        *(
            _distinct_sketch(col(column)).alias(name)
            for name, column in COVERAGE_COUNTS.items()
        ),
    )


def estimate_coverage(monthly_sketches: DataFrame) -> DataFrame:
    """Return monthly coverage estimates plus an overall ``all`` row, which is present even for empty input."""
    estimates = [
        coalesce(F.sum("total_matches"), lit(0)).alias("total_matches"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in COVERAGE_COUNTS
        ),
    ]
    overall = monthly_sketches.agg(lit("all").alias("match_month"), *estimates)
    return monthly_sketches.groupBy("match_month").agg(*estimates).unionByName(overall)


def compute_score_percentiles(innings: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute approximate percentiles of main innings totals by country and format."""
    estimates = percentile_approx(
        "runs", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_country(innings.select("city", "format", "runs"), geography)
        .groupBy("country", "format")
        .agg(
            count("*").alias("innings_count"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def find_frequent_teams(
    observations: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find teams with an estimated share of mentions of at least ``min_share``, using a frequent-items sketch.

    The sketch is sized so that each count's error is at most ``min_share / 4`` of total mentions.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(14 / min_share)
    mentions = observations.select(
        explode(array(*map(name_key, SIDES))).alias("team")
    ).dropna()
    summary = mentions.agg(
        call_function(
            "approx_top_k", col("team"), lit(top_k), lit(max_items_tracked)
        ).alias("leaders"),
        count("*").alias("total_mentions"),
    )
    top_teams = summary.select(
        inline("leaders").alias("team", "mentions"), "total_mentions"
    )
    return top_teams.filter(col("mentions") >= min_share * col("total_mentions"))


def estimate_rolling_activity(staged: DataFrame, window_days: int = 90) -> DataFrame:
    """Count matches and estimate distinct teams and venues over the ``window_days`` ending on each match date.

    Each day is sketched once, and only the sketches are replicated to the windows containing that day.
    """
    daily_sketches = (
        staged.filter(col("match_date").isNotNull())
        .groupBy("match_date")
        .agg(
            count("*").alias("matches"),
            hll_union(*(_distinct_sketch(name_key(side)) for side in SIDES)).alias(
                "active_teams"
            ),
            _distinct_sketch(name_key("venue_name")).alias("active_venues"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("match_date", "age").alias("match_date"))
        .agg(
            F.min("age").alias("days_idle"),
            F.sum("matches").alias("matches"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("active_teams", "active_venues")
            ),
        )
        .filter(col("days_idle") == 0)
        .drop("days_idle")
    )
