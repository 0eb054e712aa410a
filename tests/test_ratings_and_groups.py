"""Test iterative analytics against slow, exact reference implementations. Inline teams and results are synthetic."""

import itertools
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import collect_set, sort_array

from stumpline.analytics.identities import team_identities
from stumpline.analytics.ratings import strengths
from stumpline.models.sides import side_results
from stumpline.models.staging import stage_matches
from stumpline.queries import analytics, models
from tests.brute_force import components, within_one_edit
from tests.rows import (
    NOON,
    to_multiset,
    innings,
    make_matches_df,
    collect_as_dicts,
    make_scores_df,
    values,
    make_won_match,
)


def compute_exact_strengths(wins: Counter) -> dict[str, float]:
    """Fit team strengths from (winner, loser) counts using damped Newton steps on a dense design matrix."""
    teams = sorted({team for pair in wins for team in pair})
    design = np.array(
        [
            [(team == winner) - (team == loser) for team in teams]
            for winner, loser in wins
        ],
        dtype=float,
    )
    counts = np.array(list(wins.values()))
    log_strengths = np.zeros(len(teams))
    for _ in range(100):
        win_prob = 1 / (1 + np.exp(-design @ log_strengths))
        hessian = design.T * (counts * win_prob * (1 - win_prob)) @ design + np.eye(
            len(teams)
        )
        log_strengths += 0.5 * np.linalg.solve(
            hessian, design.T @ (counts * (1 - win_prob)) - log_strengths
        )
    return dict(zip(teams, np.exp(log_strengths), strict=True))


def test_elo_ratings(spark, tables):
    points = {"won": 1, "tied": 0.5, "lost": 0}
    rows_by_quarter = defaultdict(list)
    for row in collect_as_dicts(analytics.team_results(spark, tables)):
        if (day := row["match_date"]) and row["outcome"] in points:
            rows_by_quarter[date(day.year, (day.month - 1) // 3 * 3 + 1, 1)].append(row)
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for quarter in sorted(rows_by_quarter):
        residuals_by_team = defaultdict(list)
        for row in rows_by_quarter[quarter]:
            win_prob = 1 / (
                1 + 10 ** ((ratings[row["opponent"]] - ratings[row["team"]]) / 400)
            )
            residuals_by_team[row["team"]].append(points[row["outcome"]] - win_prob)
        for team, residuals in residuals_by_team.items():
            ratings[team] += 32 * mean(residuals)
            expected[team, quarter, len(residuals)] = ratings[team]
    assert {
        row[:3]: row[3] for row in values(analytics.team_elo_ratings(spark, tables))
    } == pytest.approx(expected)


def test_strengths(spark, tables):
    wins = values(
        analytics.team_results(spark, tables).where("outcome = 'won'"),
        "team",
        "opponent",
    )
    win_counts = Counter(team for team, _ in wins)
    loss_counts = Counter(team for _, team in wins)
    expected = {
        (team, win_counts[team], loss_counts[team]): value
        for team, value in compute_exact_strengths(Counter(wins)).items()
    }
    actual = {
        row[:3]: row[3] for row in values(analytics.team_strengths(spark, tables))
    }
    assert actual == pytest.approx(expected, rel=0.02)


def test_strengths_for_high_volume_unbeaten_and_disconnected_teams(spark):
    wins = Counter(
        {
            ("a", "b"): 6000,
            ("b", "a"): 4000,
            ("a", "c"): 30,
            ("c", "d"): 900,
            ("x", "y"): 1,
        }
    )
    matches_df = make_matches_df(
        spark,
        *(make_won_match(str(i), *pair) for i, pair in enumerate(wins.elements())),
    )
    actual = dict(
        values(strengths(side_results(stage_matches(matches_df))), "team", "strength")
    )
    assert actual == pytest.approx(compute_exact_strengths(wins), rel=0.02)


def test_pitch_effects(spark, tables):
    limited_overs_df = analytics.team_main_innings(spark, tables).where(
        "format IN ('t10', 't20', 'odi')"
    )
    innings_pdf = (
        limited_overs_df.dropna(subset=["venue_name", "city"]).toArrow().to_pandas()
    )
    innings_pdf["index"] = (
        innings_pdf.runs / innings_pdf.groupby("format").runs.transform("mean")
    ).fillna(1)
    by_venue = innings_pdf.groupby(["venue_name", "city"])
    design = np.hstack(
        [
            np.eye(groups.ngroups)[groups.ngroup()]
            for groups in (by_venue, innings_pdf.groupby("team"))
        ]
    )
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (innings_pdf["index"] - 1),
    )

    actual = values(analytics.venue_pitch_effects(spark, tables))
    assert [row[:3] for row in actual] == [
        (*venue, count) for venue, count in by_venue.size().items()
    ]
    assert [row[3] for row in actual] == pytest.approx(list(by_venue["index"].mean()))
    assert [row[4] for row in actual] == pytest.approx(
        1 + effects[: by_venue.ngroups], rel=0.01
    )


def test_circuits(spark, tables):
    results = values(
        analytics.team_results(spark, tables), "team", "opponent", "match_id"
    )
    expected = []
    for circuit in components(row[:2] for row in results):
        match_ids = {match_id for team, _, match_id in results if team in circuit}
        expected += [
            (team, min(circuit), len(circuit), len(match_ids)) for team in circuit
        ]
    assert values(analytics.team_circuits(spark, tables)) == sorted(expected)


def test_venue_aliases(spark, tables):
    match_counts = Counter(
        values(models.stg_matches(spark, tables).select("venue_name", "city").dropna())
    )
    keys = {
        venue: [text.strip(" ").lower() for text in venue] for venue in match_counts
    }
    pairs = itertools.combinations_with_replacement(match_counts, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if keys[a][1] == keys[b][1] and within_one_edit(keys[a][0], keys[b][0])
    ]
    expected = []
    for group in components(edges):
        canonical = min(group, key=lambda venue: (-match_counts[venue], venue))
        expected += [
            (*venue, match_counts[venue], *canonical, sum(map(match_counts.get, group)))
            for venue in group
        ]
    assert to_multiset(
        values(analytics.venue_alias_groups(spark, tables))
    ) == to_multiset(expected)


def test_team_identities(spark):
    schedule = [
        *((day, "Ashby Owls", "Brill Bears", "North Cup") for day in range(10)),
        (11, " ASHBY  OWLS", "Bril Bears", "North Cup"),
        (12, "Zorex Ashby Owls", "Brill Bears", "North Cup"),
        (13, "Old Brill Bears", "Brill Bears", "North Cup"),
        (14, "New Ashby Owls", "Cove Crabs", "South Cup"),
        *((day, "Guest XI", "Brill Bears", "North Cup") for day in (20, 21)),
        *((day, "Guest XI", "Cove Crabs", "South Cup") for day in (20, 21)),
        (22, "Guest XI", "Cove Crabs", None),
        (23, None, "", "South Cup"),
    ]
    matches = [
        make_won_match(
            f"m{i}",
            a,
            b,
            NOON + timedelta(day),
            match_name=cup and f"{a} vs {b}, Match 1, {cup} 2026 - delayed",
        )
        for i, (day, a, b, cup) in enumerate(schedule)
    ]
    scores_df = make_scores_df(spark, innings("m10", 1, "Ashby Owls Inning 1", 99))
    resolved_sides = collect_as_dicts(
        team_identities(stage_matches(make_matches_df(spark, *matches)), scores_df)
    )

    name_counts_by_team = defaultdict(Counter)
    for side in resolved_sides:
        name_counts_by_team[side["team_id"], side["first_name"], side["competition"]][
            side["team_name"]
        ] += 1
    assert len({team_id for team_id, _, _ in name_counts_by_team}) == len(
        name_counts_by_team
    )
    assert {
        key[1:]: dict(name_counts) for key, name_counts in name_counts_by_team.items()
    } == {
        ("ashby owls", None): {
            "Ashby Owls": 10,
            " ASHBY  OWLS": 1,
            "Zorex Ashby Owls": 1,
        },
        ("brill bears", None): {"Brill Bears": 14, "Bril Bears": 1},
        ("old brill bears", None): {"Old Brill Bears": 1},
        ("new ashby owls", None): {"New Ashby Owls": 1},
        ("cove crabs", None): {"Cove Crabs": 4},
        ("guest xi", "north cup"): {"Guest XI": 2},
        ("guest xi", "south cup"): {"Guest XI": 3},
    }
    assert [
        (side["match_id"], side["side"])
        for side in resolved_sides
        if side["innings_rows"]
    ] == [("m10", 1)]


def test_team_identities_separate_opponents_merge_typos_and_allow_missing_competition(
    spark,
):
    schedule = [
        *((day, "Cove A", "Cove B", "South Cup") for day in range(20)),
        (21, "cove p", "Dale", "South Cup"),
        *((day, "Ashby Owls", "Brill Bears", "North Cup") for day in range(10)),
        *(
            (11, name, "Brill Bears", "North Cup")
            for name in ("Ashby Owlx", "Ashby Owly", "Ashby Owlz")
        ),
        (12, "Zorex Brill Bears", "Ashby Owls", "North Cup"),
        (13, "Zorex Brill Bears", "Quix Brill Bears", "North Cup"),
        *((day, "Eden Hawks", "Fell Rams", None) for day in range(10)),
        *((11, name, "Fell Rams", None) for name in ("Eden Hawkz", "Zorex Eden Hawks")),
    ]
    titled_schedule = [
        (day, a, b, f"{a} vs {b}, 3rd T20" + (f", {cup} 2026" if cup else ""))
        for day, a, b, cup in schedule
    ]
    matches = [
        make_won_match(f"m{i}", a, b, NOON + timedelta(day), match_name=name)
        for i, (day, a, b, name) in enumerate(titled_schedule)
    ]
    unrelated_match = make_won_match(
        "far", "Eden Hawkx", "Gale", venue_name="Far Ground"
    )
    resolved_df = team_identities(
        stage_matches(make_matches_df(spark, *matches, unrelated_match)),
        make_scores_df(spark),
    )
    teams_df = resolved_df.groupBy("team_id").agg(
        sort_array(collect_set("team_name")).alias("names")
    )
    assert sorted(
        names for (names,) in values(teams_df, "names") if len(names) > 1
    ) == [
        ["Ashby Owls", "Ashby Owlx", "Ashby Owly", "Ashby Owlz"],
        ["Brill Bears", "Zorex Brill Bears"],
        ["Cove A", "cove p"],
        ["Eden Hawks", "Eden Hawkz", "Zorex Eden Hawks"],
    ]
