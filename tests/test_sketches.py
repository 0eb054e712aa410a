"""Test sketch-based estimates against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, date_add, floor, format_string, lit, sqrt

from stumpline.analytics.sketches import (
    estimate_coverage,
    build_monthly_coverage_sketches,
    find_frequent_teams,
)
from stumpline.models.locations import with_country
from stumpline.queries import analytics, ingest, models
from stumpline.sources.dataset import Dataset
from tests.rows import july, collect_as_dicts, values


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def names(rows, *columns):
    return [
        row[column].strip(" ").lower()
        for row in rows
        for column in columns
        if row[column] is not None
    ]


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {team for team, _, _ in actual} >= {
        team for team, count in exact_counts.items() if count >= 0.002 * total
    }
    for team, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[team] >= 0.001 * total >= abs(estimate - exact_counts[team])


def test_coverage_counts(spark, tables):
    rows_by_period = defaultdict(list)
    for row in collect_as_dicts(models.stg_matches(spark, tables)):
        rows_by_period[
            f"{row['match_date']:%Y-%m}" if row["match_date"] else "undated"
        ].append(row)
        rows_by_period["all"].append(row)
    columns = ("city", "venue_name", "matchtype")
    assert values(analytics.approx_coverage_counts(spark, tables)) == [
        (
            period,
            len(rows),
            *(
                approx_count(len({row[column] for row in rows} - {None}))
                for column in columns
            ),
        )
        for period, rows in sorted(rows_by_period.items())
    ]


def test_coverage_counts_when_cardinality_exceeds_sketch_exact_range(spark):
    staged_df = spark.range(600_000).select(
        date_add(lit(july(1)), (col("id") % 61).cast("int")).alias("match_date"),
        (col("id") % 200_000).cast("string").alias("venue_name"),
        lit("").alias("city"),
        lit(None).cast("string").alias("matchtype"),
    )
    overall_df = estimate_coverage(build_monthly_coverage_sketches(staged_df)).filter(
        "match_month = 'all'"
    )
    assert values(overall_df) == [("all", 600_000, 1, approx_count(200_000), 0)]


def test_active_teams(spark, tables):
    dated_matches = collect_as_dicts(
        models.stg_matches(spark, tables).filter("match_date IS NOT NULL")
    )
    expected = []
    for day in sorted({row["match_date"] for row in dated_matches}):
        window_rows = [
            row for row in dated_matches if 0 <= (day - row["match_date"]).days < 90
        ]
        teams = set(names(window_rows, "team_1", "team_2"))
        venues = set(names(window_rows, "venue_name"))
        expected.append(
            (day, len(window_rows), approx_count(len(teams)), approx_count(len(venues)))
        )
    assert values(analytics.approx_active_teams(spark, tables)) == expected


def test_score_percentiles(spark, tables):
    runs_by_group = defaultdict(list)
    innings_df = with_country(
        analytics.team_main_innings(spark, tables), Dataset(spark, tables).geography
    )
    for country, format_name, runs in values(innings_df, "country", "format", "runs"):
        runs_by_group[country, format_name].append(runs)
    actual = values(analytics.approx_score_percentiles(spark, tables))
    assert [row[:3] for row in actual] == [
        (*key, len(runs)) for key, runs in runs_by_group.items()
    ]
    for country, format_name, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                estimate in runs_by_group[country, format_name][min_rank - 1 : max_rank]
            )


def test_most_listed_teams(spark, tables):
    exact_counts = Counter(
        names(
            collect_as_dicts(ingest.match_sightings(spark, tables)), "team_1", "team_2"
        )
    )
    assert_heavy_hitters(
        values(analytics.approx_most_listed_teams(spark, tables)), exact_counts
    )


def test_most_listed_teams_when_cardinality_exceeds_sketch_capacity(spark):
    frequent_team = format_string("top %d", floor(sqrt("id")) % 400)
    sightings_df = spark.range(200_000).select(
        col("id").cast("string").alias("team_1"), frequent_team.alias("team_2")
    )
    actual = values(find_frequent_teams(sightings_df))
    assert actual
    assert_heavy_hitters(
        actual, Counter(names(collect_as_dicts(sightings_df), "team_1", "team_2"))
    )
