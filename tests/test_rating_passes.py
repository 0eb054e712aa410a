"""Tests that rating iterations never broadcast a table through the driver. All teams and results are synthetic."""

import pytest

from stumpline.analytics import ratings
from stumpline.models.sides import side_results
from stumpline.models.staging import stage_matches
from tests.events import capture_spark_events
from tests.rows import NOON, make_matches_df, make_won_match


@pytest.fixture
def plans_of(spark, tmp_path):
    """Provide a function that captures a rating's initial and adaptive plans on a few matches in different quarters."""
    matches = (
        make_won_match(str(i), *pair, NOON.replace(year=2020 + i))
        for i, pair in enumerate(["ab", "bc", "ac"])
    )
    results_df = side_results(stage_matches(make_matches_df(spark, *matches)))

    def capture_plans(rating_fn):
        events = capture_spark_events(lambda: rating_fn(results_df), spark, tmp_path)
        return [
            event["physicalPlanDescription"]
            for event in events
            if "physicalPlanDescription" in event
        ]

    return capture_plans


def test_quarterly_elo_updates_do_not_broadcast_ratings(plans_of):
    quarter_plans = [
        plan for plan in plans_of(ratings.elo_by_quarter) if "surprise" in plan
    ]
    assert quarter_plans and not any(
        "BroadcastExchange" in plan for plan in quarter_plans
    )


def test_fit_iterations_do_not_broadcast_strengths(plans_of):
    iteration_plans = [
        plan for plan in plans_of(ratings.strengths) if "_effect_a" in plan
    ]
    assert iteration_plans and not any(
        "BroadcastExchange" in plan for plan in iteration_plans
    )
