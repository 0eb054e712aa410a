"""Edge case tests for queries, using small synthetic inputs and hand-computed expected values."""

from datetime import datetime, timedelta

import pytest

from stumpline.queries.catalog import QUERIES
from tests.messy_tables import write_tables
from tests.rows import (
    NOON,
    innings,
    july,
    listing,
    match,
    payload,
    poll,
    values,
    make_won_match,
)

# The test session's time zone skips from 02:00 to 03:00 on this date.
DST_TRANSITION = datetime(2026, 3, 8)
TEAMS = ("Ashby", "Brill")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the selected columns (all by default)."""
    return lambda name, *columns, **tables: values(
        QUERIES[name](spark, write_tables(tmp_path, tables)), *columns
    )


def hours_after_transition(hours):
    return DST_TRANSITION + timedelta(hours=hours)


def make_polls_at(*hours):
    minute_offsets = (
        (hours_after_transition(hour) - NOON) / timedelta(minutes=1) for hour in hours
    )
    return [
        poll(poll_id, minutes, payload(listing("m")))
        for poll_id, minutes in enumerate(minute_offsets)
    ]


def test_duplicate_fixtures_are_detected_across_dst_transition(run):
    matches = [
        match("a", hours_after_transition(2.5) - timedelta(hours=5.5)),
        match("b", hours_after_transition(1) - timedelta(hours=5.5)),
    ]
    assert run("duplicate_fixtures", "minutes_apart", cricket_matches=matches) == [
        (90,)
    ]


def test_reschedule_shift_is_unaffected_by_dst_transition(run):
    staged = [
        match("m", hours_after_transition(1.5), run_date=july(1)),
        match("m", hours_after_transition(2.5), run_date=july(2)),
    ]
    staged.append(
        match(
            "m", hours_after_transition(2.5) - timedelta(seconds=119), run_date=july(3)
        )
    )
    assert run("rescheduled_matches", "shift_minutes", staged_matches=staged) == [
        (-1,),
        (60,),
    ]


def test_poll_gap_is_unaffected_by_dst_transition(run):
    assert run(
        "feed_health_daily", "longest_gap_seconds", feed_polls=make_polls_at(1.5, 2.5)
    ) == [(3600,)]


def test_dst_transition_does_not_trigger_stall_warning(run):
    assert run("stream_stalled_matches", feed_polls=make_polls_at(1, 2.5)) == []


def test_status_templates_mask_team_names_on_word_boundaries(run):
    statuses = [
        "Ban won by 5 runs",
        " Old Sponsor (W)  won by 12 runs",
        "Match abandoned",
        "Match tied (Elsewhere XI won the super over)",
        "Ban A lead Ban",
        "Won by default",
    ]
    matches = [
        match(status, team_1="Ban", team_2="BAN  A", status=status)
        for status in statuses
    ]
    assert run("status_phrases", "phrase", "matches", cricket_matches=matches) == [
        ("TEAM lead TEAM", 1),
        ("TEAM won by N runs", 2),
        ("match abandoned", 1),
        ("match tied (TEAM won the super over)", 1),
        ("won by default", 1),
    ]


def test_home_advantage_distinguishes_same_name_venues_by_city(run):
    results = [
        ("Ashby", "Brill", "Leeds"),
        ("Ashby", "Cove", "Leeds"),
        ("Ashby", "Brill", "York"),
    ]
    results += [
        ("Brill", "Cove", "York"),
        ("Cove", "Dale", None),
        ("Cove", "Dale", None),
    ]
    matches = [
        make_won_match(f"m{i}", winner, loser, venue_name="County Ground", city=city)
        for i, (winner, loser, city) in enumerate(results)
    ]
    # Cove and Dale share a home venue, so their two matches are excluded. Of the other four, only the third is a home loss.
    assert run("home_advantage", cricket_matches=matches) == [("t20", 4, 3, 0.75)]


def test_finds_misparsed_results(run):
    matches = [
        make_won_match("inside a word", "Northern Counties", "Brill"),
        match("true tie", status="Match tied"),
        match(
            "cut name",
            team_1="St. Kitts",
            status="Match tied (St. Kitts won the super over)",
        ),
    ]
    actual = run("misread_results", "match_id", "problem", cricket_matches=matches)
    assert actual == [("cut name", "stray winner"), ("inside a word", "false tie")]


def test_finds_unattributed_innings(run):
    labels = [" ASHBY ", "Brill Inning 1", "Brill Inning 1", "Guests", None]
    scores = [
        *(innings("m", order, label, 10) for order, label in enumerate(labels, 1)),
        innings("orphan", 1, "X", 1),
    ]
    actual = run(
        "uncredited_innings", cricket_matches=[match("m")], cricket_score=scores
    )
    assert actual == [
        ("m", None, 1, None),
        ("m", "Brill Inning 1", 2, "Brill"),
        ("m", "Guests", 1, None),
    ]


def test_fixtures_within_120_minutes_are_grouped_transitively(run):
    matches = [
        match(match_id, NOON + timedelta(minutes=minutes))
        for match_id, minutes in zip("cbad", (0, 120, 240, 361))
    ]
    assert run("duplicate_fixture_groups", cricket_matches=matches) == [
        (match_id, "a", 3) for match_id in "abc"
    ]


def test_batting_order_is_inferred_from_result(run):
    matches = [
        match("defended", status="Brill won by 20 runs"),
        make_won_match("chased", "Brill", "Ashby"),
        match("open"),
    ]
    totals = {"defended": (160, 180), "chased": (100, 101), "open": (1, 2)}
    scores = [
        innings(match_id, i + 1, team, runs[i])
        for match_id, runs in totals.items()
        for i, team in enumerate(TEAMS)
    ]
    actual = run(
        "venue_batting_order_averages", cricket_matches=matches, cricket_score=scores
    )
    assert actual == [("Mill Field", "Leeds", "t20", 2, 140.0, 130.5)]


def test_dashboard_by_load_day_excludes_later_loads(run):
    base = [match("idle", city="York"), match("moves")]
    staged = [
        match("new", NOON + timedelta(9), run_date=july(2)),
        make_won_match("moves", *TEAMS, city="Hull", run_date=july(3)),
    ]
    staged.append(match("refused", city="x" * 101, run_date=july(4)))
    columns = (
        "run_date",
        "total_matches",
        "live_matches",
        "completed_matches",
        "cities_ingested",
    )
    actual = run(
        "dashboard_by_load_day", *columns, cricket_matches=base, staged_matches=staged
    )
    assert actual == [
        (july(2), 3, 3, 0, 2),
        (july(3), 3, 1, 1, 3),
        (july(4), 3, 1, 1, 3),
    ]


def test_row_is_unchanged_only_if_equal_to_all_existing_rows_with_same_key(run):
    base = [innings("same", 1, "A", None)] * 2 + [
        innings("mixed", 1, "A", 10),
        innings("mixed", 1, "A", 11),
    ]
    first_day = [
        ("same", "A", None),
        ("mixed", "A", 11),
        ("new", "A", 5),
        ("new", "A", 6),
        ("long", "x" * 101, 1),
    ]
    staged = [
        innings(match_id, 1, team, runs, run_date=july(1))
        for match_id, team, runs in first_day
    ]
    staged.append(innings("new", 1, "A", 6, run_date=july(2)))
    assert run("merge_change_counts", cricket_score=base, staged_scores=staged) == [
        ("cricket_score", july(1), 5, 1, 1, 1, 1, 1),
        ("cricket_score", july(2), 1, 0, 0, 0, 0, 1),
    ]


def test_toss_outcomes_use_first_toss_and_latest_status(run):
    histories = {
        "won": ["Ashby opt to bat", "Brill opt to bowl", " ASHBY won by 5 runs"],
        "lost": ["Ashby Opt To Bat", "Brill won by 1 wkt"],
        "reopened": ["Brill opt to bowl", "Brill won by 1 wkt", "Innings Break"],
        "no toss": ["Ashby opt to bat first"],
    }
    listings = [
        listing(match_id, status=status)
        for match_id, statuses in histories.items()
        for status in statuses
    ]
    polls = [poll(i, i, payload(entry)) for i, entry in enumerate(listings)]
    assert run("toss_outcomes", feed_polls=polls) == [
        ("t20", "bat", 2, 2, 1, 0.5),
        ("t20", "bowl", 1, 0, 0, None),
    ]


def test_net_run_rate_uses_full_over_quota_for_all_out_team(run):
    innings_stats = ((1, "Ashby", 105, 5, 10.3), (2, "Brill", 100, 10, 15.0))
    scores = [
        innings(match_id, *stats)
        for match_id in ("played", "rained off")
        for stats in innings_stats
    ]
    matches = [
        make_won_match("played", *TEAMS),
        match("rained off", status="No result"),
    ]
    assert run("net_run_rates", cricket_matches=matches, cricket_score=scores) == [
        (2026, "t20", "ashby", 1, 105, 63, 100, 120, 5.0),
        (2026, "t20", "brill", 1, 100, 120, 105, 63, -5.0),
    ]


def test_par_window_covers_previous_365_days_excluding_current_day(run):
    offsets_and_runs = {
        "a": (-366, 1000),
        "b": (-365, 100),
        "c": (-1, 200),
        "d": (0, 7),
        "e": (0, 9),
    }
    matches = [
        match(match_id, NOON + timedelta(days), city=None)
        for match_id, (days, _) in offsets_and_runs.items()
    ]
    scores = [
        innings(match_id, 1, "Ashby", runs)
        for match_id, (_, runs) in offsets_and_runs.items()
    ]
    columns = "match_id", "prior_innings", "par_runs"
    actual = run(
        "venue_trailing_par", *columns, cricket_matches=matches, cricket_score=scores
    )
    assert actual == [
        ("a", 0, None),
        ("b", 1, 1000.0),
        ("c", 2, 550.0),
        ("d", 2, 150.0),
        ("e", 2, 150.0),
    ]
