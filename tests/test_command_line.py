"""End-to-end CLI tests using two synthetic daily documents and hand-computed expected results."""

import pytest

from stumpline.cli import main
from stumpline.plans.building import register_warehouse_views
from stumpline.queries.catalog import QUERIES
from stumpline.schemas import MATCHES
from stumpline.sources.dataset import Dataset
from stumpline.sources.warehouse import Warehouse
from tests.rows import (
    july,
    listing,
    payload,
    poll,
    make_polls_df,
    collect_as_dicts,
    values,
)


def make_match_listing(
    match_id, teams, match_type, status, start, venue, city, ended, *score
):
    details = {
        "teams": teams,
        "name": " vs ".join(teams),
        "matchType": match_type,
        "status": status,
    }
    schedule = {"dateTimeGMT": f"2026-{start}:00", "venue": venue, "city": city}
    return listing(match_id, *score, **details, **schedule, matchEnded=ended)


def make_oval_match(status, ended, *score):
    teams = ["India", "Australia"]
    return make_match_listing(
        "m1",
        teams,
        "t20",
        status,
        "07-02T14:00",
        "Kennington Oval",
        "London",
        ended,
        *score,
    )


def make_lakeside_match(start):
    return make_match_listing(
        "m3",
        ["Sweden", "Finland"],
        "t20",
        "Match not started",
        start,
        "Lakeside Park",
        None,
        False,
    )


TEST_MATCH_INNINGS = [
    ("Sri Lanka", 250, 10, 80),
    ("England", 300, 10, 90),
    ("Sri Lanka", 99, 9, 30),
    ("England", 120, 3, 20),
]
RAINED_OFF_MATCH = (
    "No result - rain",
    "07-03T13:00",
    "Lakeside Park",
    None,
    True,
    ("Jamaica", 41, 1, 8),
)
DOCUMENTS = {
    "2026-07-02": payload(
        make_oval_match("India opt to bat", False, ("India", 90, 2, 10)),
        make_match_listing(
            "m2",
            ["England", "Sri Lanka"],
            "test",
            "Match drawn",
            "06-28T04:30",
            "Fort",
            "Galle",
            True,
            *TEST_MATCH_INNINGS,
        ),
        make_lakeside_match("07-02T10:00"),
        listing(None, ("X", 1, 0, 1)),
    ),
    "2026-07-03": payload(
        make_oval_match(
            "Australia won by 6 wkts",
            True,
            ("India", 180, 6, 20),
            ("Australia", 181, 4, 19.4),
        ),
        make_lakeside_match("07-03T18:30"),
        make_match_listing("m4", ["Jamaica", "Antigua"], "odi", *RAINED_OFF_MATCH),
    ),
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse, loading day one with `refresh` and day two with the equivalent individual commands."""
    root = str(tmp_path_factory.mktemp("warehouse"))
    commands = [["setup"]]
    for (day, document), steps in zip(
        DOCUMENTS.items(), (["refresh"], ["clean", "load", "renew"]), strict=True
    ):
        input_dir = tmp_path_factory.mktemp("delivery")
        (input_dir / day).mkdir()
        (input_dir / day / "matches.json").write_text(document)
        options = {"clean": ["--run-date", day], "load": []}
        commands += [
            ["land-files", str(input_dir)],
            *([step, *options.get(step, ["--as-of", day])] for step in steps),
        ]
    for command in [*commands, ["compact"]]:
        assert main(["--root", root, *command]) == 0
    return Warehouse(spark, root)


def test_base_tables(built):
    assert [row[0] for row in values(built.matches.read(), "match_id")] == [
        "m1",
        "m2",
        "m3",
        "m3",
        "m4",
    ]
    assert values(
        built.scores.read().filter("match_id = 'm1'"), "innings_order", "team_name"
    ) == [
        (1, "Australia"),
        (2, "India"),
    ]


def test_setup_requires_replace_flag_to_overwrite_loaded_tables(built):
    with pytest.raises(SystemExit, match="--replace"):
        main(["--root", built.root, "setup"])
    assert built.scores.read().count() == 7


def test_scorecard_order(spark, built):
    register_warehouse_views(built, july(3))
    scores = [row["score"] for row in collect_as_dicts(spark.table("fact_match_score"))]
    assert scores == ["41/1", "181/4", "180/6", "300/10", "120/3", "250/10", "99/9"]


def test_match_cards(built):
    cards_df = built.match_mart.read()
    assert values(
        cards_df, "match_id", "match_date", "match_time", "result_type", "winner"
    ) == [
        ("m1", july(2), "19:30", "Completed", "Australia"),
        ("m2", july(1).replace(month=6, day=28), "10:00", "Match Tied", None),
        ("m3", july(4), "00:00", "Live", None),
        ("m4", july(3), "18:30", "No Result", None),
    ]
    assert values(cards_df, "match_id", *cards_df.columns[-7:]) == [
        ("m1", "180/6", 20.0, 9.0, "181/4", 19.4, 9.33, 20.0),
        ("m2", "300/10", 90.0, 6.0, "99/9", 80.0, 3.3, 30.0),
        ("m3", None, None, None, None, None, None, None),
        ("m4", "41/1", 8.0, 5.13, None, None, None, 8.0),
    ]


def test_venue_statistics(built):
    assert values(built.venue_mart.read()) == [
        (
            "Fort",
            "Galle",
            1,
            300,
            120,
            "300/10",
            "England",
            "Sri Lanka",
            "lk",
            6.0535,
            80.221,
            282,
            190,
        ),
        (
            "Kennington Oval",
            "London",
            1,
            181,
            180,
            "181/4",
            "Australia",
            "England",
            "gb",
            51.5074,
            -0.1278,
            125,
            85,
        ),
        (
            "Lakeside Park",
            None,
            2,
            41,
            0,
            "N/A",
            "N/A",
            "Unknown",
            "un",
            0.0,
            0.0,
            250,
            150,
        ),
    ]


def test_sql_command_queries_dashboard(spark, built, tmp_path):
    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "--root",
                built.root,
                "sql",
                "SELECT * FROM mart_dashboard_summary",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path)) == [(4, 1, 2, 0, 1, 2, 3, 3)]


def test_catalog_queries_read_from_warehouse(spark, built):
    assert values(QUERIES["biggest_wins"](spark, built.root), "winner", "margin") == [
        ("Australia", 6)
    ]
    assert values(
        QUERIES["rescheduled_matches"](spark, built.root), "match_id", "shift_minutes"
    ) == [("m3", 1950)]
    assert (
        QUERIES["feed_field_profile"](spark, built.root).filter("NOT is_read").isEmpty()
    )


def test_failed_data_test_returns_nonzero_exit_code(spark, warehouse, tmp_path):
    polls_path = str(tmp_path / "polls")
    make_polls_df(
        spark, poll(1, 0, payload(listing("m", teams=["Solo"])))
    ).write.parquet(polls_path)
    assert main(["--root", warehouse.root, "refresh", "--polls", polls_path]) == 1
    assert warehouse.match_mart.read().count() == 1


@pytest.mark.parametrize(
    ("command", "output"),
    [
        (["land"], "raw"),
        (["ingest"], "tables/cricket_score"),
        (["history"], "history/innings_sightings"),
        (["stream", "land"], "raw"),
        (["stream", "ingest"], "tables/cricket_matches"),
        (["stream", "refresh"], "marts/mart_venue_stats"),
        (["stream", "scoreboard"], "changes/scoreboard"),
        (["stream", "stalled_matches"], "state/final_stretches"),
    ],
)
def test_commands_accept_polls(spark, warehouse, tmp_path, command, output):
    polls_path = str(tmp_path / "polls")
    make_polls_df(
        spark, poll(1, 0, payload(listing("m", ("Ashby", 10, 0, 1))))
    ).write.parquet(polls_path)
    assert main(["--root", warehouse.root, *command, polls_path]) == 0
    assert (
        spark.read.load(
            warehouse.path(output), "json" if output == "raw" else "parquet"
        ).count()
        == 1
    )


@pytest.mark.parametrize("command", ["clean", "stream-clean"])
def test_commands_accept_document_files(warehouse, tmp_path, command):
    (tmp_path / "files" / "2026-07-02").mkdir(parents=True)
    (tmp_path / "files" / "2026-07-02" / "feed_id=7.json").write_text(
        payload(listing("m"))
    )
    assert (
        main(["--root", warehouse.root, command, "--files", str(tmp_path / "files")])
        == 0
    )
    assert values(
        warehouse.clean(MATCHES).read(), "feed_id", "run_date", "match_id"
    ) == [(7, july(2), "m")]


def test_import(warehouse, sample_tables):
    assert main(["--root", warehouse.root, "import", sample_tables]) == 0
    assert values(warehouse.scores.read()) == values(
        Dataset(warehouse.spark, sample_tables).scores
    )
