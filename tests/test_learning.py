"""Tests for the ML models: output rows, predictive performance and absence of target leakage."""

import random
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, date_sub, get, lit, pmod, when, xxhash64

from stumpline.functions.scores import BALL_LIMITS
from stumpline.learning.fitting import evaluate_predictions, append_model_report
from stumpline.learning.formats import FORMATS, infer_formats
from stumpline.learning.grounds import venue_groups
from stumpline.learning.in_play import predict_chase_probabilities, project_totals
from stumpline.learning.suspects import detect_scorecard_anomalies
from stumpline.learning.winners import forecast_fixtures, predict_winners
from stumpline.models.sides import main_innings, side_results
from stumpline.models.sightings import distinct_observations, extract_observations
from stumpline.models.staging import stage_matches
from stumpline.queries import analytics, learning
from stumpline.queries.learning import HISTORY_CUTOFF, POLL_CUTOFF
from stumpline.queries.workspace import (
    load_main_innings,
    load_side_results,
    load_staged_matches,
)
from stumpline.sources.dataset import Dataset
from tests.rows import (
    NOON,
    innings,
    listing,
    match,
    make_matches_df,
    payload,
    poll,
    make_polls_df,
    collect_as_dicts,
    make_scores_df,
    values,
    make_won_match,
)


def is_held_out():
    return col("match_date") >= lit(HISTORY_CUTOFF)


def get_held_out_histories(polls_df):
    """Return the observations, in fetch order, for each match first observed on or after the cutoff."""
    histories = defaultdict(list)
    for row in sorted(
        collect_as_dicts(distinct_observations(polls_df)),
        key=lambda row: (row["fetched_at"], row["poll_id"]),
    ):
        histories[row["match_id"]].append(row)
    return {
        match_id: rows
        for match_id, rows in histories.items()
        if rows[0]["fetched_at"].date() >= POLL_CUTOFF
    }


def test_winner_predictions_beat_random_baseline_without_target_leakage(
    spark, sample_tables
):
    results_df = load_side_results(spark, sample_tables)
    evaluation = predict_winners(results_df, HISTORY_CUTOFF)
    winners = values(
        results_df.where(is_held_out() & (col("outcome") == "won")),
        "match_id",
        "team",
        "opponent",
    )
    expected = [
        (match_id, *sorted([team, opponent]), team < opponent)
        for match_id, team, opponent in winners
    ]
    assert values(evaluation.predictions.drop("p_a_wins")) == expected
    assert evaluation.value <= 0.66

    flipped_df = results_df.where(is_held_out()).replace(
        {"won": "lost", "lost": "won"}, subset=["outcome"]
    )
    rerun_df = predict_winners(
        results_df.where(~is_held_out()).union(flipped_df), HISTORY_CUTOFF
    ).predictions
    probabilities = dict(values(evaluation.predictions, "match_id", "p_a_wins"))
    assert dict(values(rerun_df, "match_id", "p_a_wins")) == pytest.approx(
        probabilities
    )
    assert all(0 < probability < 1 for probability in probabilities.values())


def test_teams_unseen_in_training_get_equal_win_probability(spark):
    training_time = NOON.replace(year=2024)
    training = [
        make_won_match(f"{team}{i}", team, "M", training_time)
        for team in "AZ"
        for i in range(20)
    ]
    held_out = [
        make_won_match("known", "M", "A", venue_name=None),
        make_won_match("unknown", "X", "Y"),
        make_won_match("undated", "A", "M", None),
    ]
    evaluation = predict_winners(
        side_results(stage_matches(make_matches_df(spark, *training, *held_out))),
        HISTORY_CUTOFF,
    )
    probabilities = dict(values(evaluation.predictions, "match_id", "p_a_wins"))
    assert probabilities.pop("known") > 0.8
    assert probabilities == {"unknown": 0.5}


def test_forecasts_equal_held_out_predictions_for_same_matches(spark, sample_tables):
    decided_df = load_side_results(spark, sample_tables).where(
        "outcome = 'won' AND match_date IS NOT NULL"
    )
    staged_df = load_staged_matches(spark, sample_tables).join(
        decided_df, "match_id", "left_semi"
    )
    status_columns = ("status", "matchstarted", "matchended")
    unplayed_df = staged_df.withColumns(
        {name: when(~is_held_out(), col(name)) for name in status_columns}
    )
    expected = dict(
        values(
            learning.predict_match_winner(spark, sample_tables), "match_id", "p_a_wins"
        )
    )
    assert dict(
        values(forecast_fixtures(unplayed_df, HISTORY_CUTOFF), "match_id", "p_a_wins")
    ) == pytest.approx(expected)


def test_forecasts_exclude_started_matches(spark):
    matches = [
        match("ahead", matchstarted=False),
        match("unsaid"),
        match("on", status="Stumps", matchstarted=True),
    ]
    forecasts_df = forecast_fixtures(
        stage_matches(make_matches_df(spark, *matches)), NOON.date()
    )
    assert values(forecasts_df, "match_id") == [("ahead",), ("unsaid",)]


def test_held_out_metrics_are_stored(spark, warehouse):
    append_model_report(
        warehouse,
        "guess",
        evaluate_predictions(None, spark.range(5), "mean", col("id")),
    )
    assert values(warehouse.model_reports.read().drop("load")) == [
        ("guess", False, "mean", 2.0)
    ]


def test_projected_totals_beat_run_rate_baseline(spark, sample_tables):
    polls_df = Dataset(spark, sample_tables).polls
    expected, baseline_errors = [], []
    for match_id, history in get_held_out_histories(polls_df).items():
        latest_innings = history[-1]["innings"]
        total = latest_innings[0]["runs"] if len(latest_innings) >= 2 else None
        for row in history:
            ball_limit = BALL_LIMITS.get((row["matchtype"] or "").strip(" ").lower(), 0)
            if row["matchended"] or len(row["innings"]) != 1:
                continue
            runs, wickets, balls = (
                row["innings"][0][name] for name in ("runs", "wickets", "balls")
            )
            if (
                None not in (runs, wickets, balls, total)
                and min(runs, total) >= 0
                and 0 < balls < ball_limit
            ):
                expected.append((row["poll_id"], match_id, runs, wickets, balls, total))
                baseline_errors.append(abs(runs * ball_limit / balls - total))

    evaluation = project_totals(extract_observations(polls_df), POLL_CUTOFF)
    assert values(evaluation.predictions.drop("projected_runs")) == sorted(expected)
    assert evaluation.predictions.where("projected_runs < runs").isEmpty()
    assert evaluation.value < mean(baseline_errors)


def test_format_unseen_in_training_falls_back_to_run_rate_baseline(spark):
    polls = []
    for i, (format_name, day, total) in enumerate(
        [("odi", 0, 250), ("odi", 1, 280), ("t10", 9, 99)]
    ):
        for minute, score in enumerate(
            ([("A", 50, 1, 5)], [("A", total, 5, 10), ("B", 0, 0, 0)])
        ):
            body = payload(listing(f"m{i}", *score, matchType=format_name))
            polls.append(poll(len(polls), day * 1440 + minute, body))
    evaluation = project_totals(
        distinct_observations(make_polls_df(spark, *polls)), POLL_CUTOFF
    )
    assert values(evaluation.predictions, "match_id", "projected_runs") == [
        ("m2", 100.0)
    ]


def test_chase_probabilities_beat_random_baseline_without_target_leakage(
    spark, sample_tables
):
    polls_df = Dataset(spark, sample_tables).polls
    histories = get_held_out_histories(polls_df)
    labels = {}
    for match_id, history in histories.items():
        margin, _, unit = (
            (history[-1]["status"] or "").lower().partition("won by ")[2].partition(" ")
        )
        if margin.isdigit() and unit.startswith(("run", "wkt", "wicket")):
            labels[match_id] = unit.startswith("w")
    columns = ("poll_id", "match_id", "runs_needed", "balls_left", "wickets_left")
    states = values(analytics.chase_timeline(spark, sample_tables), *columns)

    evaluation = predict_chase_probabilities(
        extract_observations(polls_df), POLL_CUTOFF
    )
    actual = values(evaluation.predictions)
    assert [row[:-1] for row in actual] == [
        (*row, labels[row[1]]) for row in states if row[1] in labels
    ]
    assert evaluation.value <= 0.2

    fake_status = when(col("match_id").isin(*labels), "X won by 1 run").otherwise(
        col("status")
    )
    rerun = predict_chase_probabilities(
        extract_observations(polls_df).withColumn("status", fake_status), POLL_CUTOFF
    )
    assert [row[-1] for row in values(rerun.predictions)] == pytest.approx(
        [row[-1] for row in actual]
    )


def test_formats_are_inferred_from_scores_without_target_leakage(spark, sample_tables):
    innings_df = load_main_innings(spark, sample_tables)
    evaluation = infer_formats(innings_df, HISTORY_CUTOFF)
    is_predicted = (is_held_out() & col("format").isin(*FORMATS)) | (
        col("format") == "unknown"
    )
    expected_df = innings_df.where(is_predicted).select("match_id", "format").distinct()
    assert values(evaluation.predictions, "match_id", "format") == values(expected_df)
    assert evaluation.value >= 0.9

    masked_df = innings_df.withColumn(
        "format", when(is_predicted, "unknown").otherwise(col("format"))
    )
    predicted = values(evaluation.predictions.drop("format"))
    assert (
        values(infer_formats(masked_df, HISTORY_CUTOFF).predictions.drop("format"))
        == predicted
    )
    assert {format_name for _, format_name in predicted} == set(FORMATS)


def test_inferred_formats_do_not_depend_on_partitioning(spark, configure):
    def pseudorandom_int(seed, upper_bound):
        return pmod(xxhash64("id", lit(seed)), lit(upper_bound)).cast("int")

    innings_df = spark.range(24_000).select(
        col("id").cast("string").alias("match_id"),
        get(lit(list(FORMATS)), pseudorandom_int(0, 4)).alias("format"),
        date_sub(lit(HISTORY_CUTOFF), pseudorandom_int(1, 10)).alias("match_date"),
        lit("").alias("status"),
        *(
            pseudorandom_int(seed, 300).alias(name)
            for seed, name in enumerate(("runs", "wickets", "balls"), 2)
        ),
    )
    expected = values(infer_formats(innings_df, HISTORY_CUTOFF).predictions)
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert values(infer_formats(innings_df, HISTORY_CUTOFF).predictions) == expected


def test_venue_clusters_are_compact_and_ordered_by_scoring_index(spark, sample_tables):
    venues = learning.cluster_venues(spark, sample_tables).toArrow().to_pandas()
    features = venues[["scoring_index", "mean_wickets"]]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(venues.venue_group).transform("mean")
    assert (residuals**2).sum().sum() <= 0.55 * (scaled**2).sum().sum()
    cluster_means = venues.groupby("venue_group").scoring_index.mean()
    assert list(cluster_means.sort_values().index) == [1, 2, 3]
    assert venues.innings_count.min() >= 10


@pytest.mark.parametrize(
    ("totals", "groups"),
    [([0], [1]), ([90, 90, 200], [1, 1, 2]), ([200, 90, 91, 90, 90], [3, 1, 2, 1, 1])],
)
def test_venue_cluster_count_drops_only_with_too_few_distinct_points(
    spark, totals, groups
):
    rows = [
        (f"{venue}-{i}", str(venue), runs)
        for venue, runs in enumerate(totals)
        for i in range(10)
    ]
    staged_df = stage_matches(
        make_matches_df(
            spark, *(match(match_id, venue_name=venue) for match_id, venue, _ in rows)
        )
    )
    scores_df = make_scores_df(
        spark, *(innings(match_id, 1, "Ashby", runs) for match_id, _, runs in rows)
    )
    actual = values(
        venue_groups(main_innings(staged_df, scores_df)), "venue_name", "venue_group"
    )
    assert [group for _, group in actual] == groups


def test_injected_anomalies_outrank_common_errors_and_high_scoring_venue_is_not_flagged(
    spark,
):
    # Synthetic scorecards; the last few are deliberately corrupted.
    rng = random.Random(4)
    normal = [
        innings(f"plain {i}", 1, "Ashby", rng.randint(135, 165)) for i in range(300)
    ]
    high_scoring = [
        innings(f"fast {i}", 1, "Ashby", rng.randint(235, 255)) for i in range(100)
    ]
    incomplete = [
        innings(f"sloppy {i}", 1, "Ashby", 150, wickets=None) for i in range(40)
    ]
    injected = [
        innings("extra digit", 1, "Ashby", 1500),
        innings("wickets", 1, "Ashby", 150, wickets=15),
    ]
    scores = [
        *normal,
        *high_scoring,
        *incomplete,
        *injected,
        innings("no format", 1, "Ashby", 400, overs=140.0),
    ]
    overrides = {"fast": {"venue_name": "Quick Park"}, "no": {"matchtype": None}}
    matches = (
        match(score["match_id"], **overrides.get(score["match_id"].split()[0], {}))
        for score in scores
    )

    anomalies_df = detect_scorecard_anomalies(
        stage_matches(make_matches_df(spark, *matches)), make_scores_df(spark, *scores)
    )
    assert values(anomalies_df, "suspicion_rank", "match_id", "reasons") == [
        (1, "extra digit", "unusual total"),
        (2, "wickets", "more than ten wickets"),
        *sorted((3, score["match_id"], "missing figure") for score in incomplete),
    ]


@pytest.mark.parametrize(
    "query",
    [
        learning.predict_match_winner,
        learning.forecast_upcoming_matches,
        learning.project_innings_total,
        learning.chase_win_probability,
        learning.infer_missing_formats,
        learning.cluster_venues,
        learning.flag_suspect_scorecards,
    ],
)
def test_models_return_non_null_predictions_on_messy_data(spark, messy_tables, query):
    result_df = query(spark, messy_tables)
    assert result_df.dropna(subset=result_df.columns[-1:]).count() == result_df.count()
