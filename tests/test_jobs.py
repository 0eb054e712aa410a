"""Tests for batch job reruns, late data and failure recovery. Payloads are synthetic, some deliberately malformed."""

from datetime import timedelta
from pathlib import Path

import pytest

from stumpline.plans import building, cleaning, loading, progress, renewing
from stumpline.plans.building import build_and_test, build_marts, store_failing_rows
from stumpline.plans.cleaning import clean_day
from stumpline.plans.history import append_match_history
from stumpline.plans.ingesting import ingest_polls
from stumpline.plans.landing import land_polls
from stumpline.plans.loading import Backlog, compact, import_base_table, load_clean_days
from stumpline.plans.refreshing import (
    refresh_from_clean,
    refresh_from_documents,
    refresh_from_polls,
)
from stumpline.plans.renewing import refresh_marts
from stumpline.schemas import MATCH_MART, MATCHES, RAW_DOCUMENT, SCORES, VENUE_MART
from stumpline.sources.folders import PartitionedFolder
from stumpline.sources.tables import KeyedTable
from tests.rows import (
    NOON,
    make_df,
    innings,
    july,
    listing,
    match,
    make_matches_df,
    payload,
    poll,
    make_polls_df,
    make_scores_df,
    make_staged_df,
    values,
)


class SimulatedFailure(Exception):
    pass


def stop(*_args):
    raise SimulatedFailure


def write_staged_rows(warehouse, spec, day, *rows):
    dated_rows = ({**row, "run_date": july(day)} for row in rows)
    warehouse.clean(spec).replace(
        make_staged_df(warehouse.spark, spec, *dated_rows), [july(day)]
    )


def write_raw_document(warehouse, day, body):
    document = {"feed_id": 1, "run_date": july(day), "payload": body}
    warehouse.raw.replace(
        make_df(warehouse.spark, RAW_DOCUMENT, [document]), [july(day)]
    )


def marts(warehouse):
    return [
        values(table.read()) for table in (*warehouse.marts, warehouse.value_tallies)
    ]


def test_landing_rerun_replaces_only_older_documents_of_same_feed(spark, warehouse):
    special_chars_payload = '{"note": "é\\u00e9 😀  ",\r\n\t"data": []} '
    land_polls(
        warehouse,
        make_polls_df(
            spark, *(poll(feed_id, 30.00001, "{}", feed_id) for feed_id in (1, 2, 3, 4))
        ),
    )
    second_batch = [
        poll(5, 60, special_chars_payload, feed_id=1),
        poll(6, 0, '{"late": 1}', feed_id=2),
        poll(7, 90, "<html>", feed_id=3),
    ]
    assert land_polls(warehouse, make_polls_df(spark, *second_batch)) == [july(2)]
    assert values(warehouse.raw.read(), "feed_id", "payload") == [
        (1, special_chars_payload),
        (2, "{}"),
        (3, "{}"),
        (4, "{}"),
    ]
    assert values(warehouse.raw.read().filter("feed_id = 4"), "fetched_at") == [
        (NOON + timedelta(minutes=30.00001),)
    ]
    assert values(warehouse.rejected_polls.read(), "poll_id", "payload", "reason") == [
        (7, "<html>", "malformed JSON")
    ]


def test_landing_raises_when_write_verification_fails(spark, warehouse, monkeypatch):
    monkeypatch.setattr(PartitionedFolder, "replace", lambda *_args: None)
    with pytest.raises(OSError, match="1 raw documents"):
        land_polls(warehouse, make_polls_df(spark, poll(1, 0, "{}")))


def test_cleaning_overwrites_partition_even_with_no_rows(warehouse, monkeypatch):
    monkeypatch.setattr(cleaning, "today", lambda: july(2))
    for day in (1, 2):
        write_staged_rows(warehouse, MATCHES, day, match(f"day {day}"))
        write_staged_rows(warehouse, SCORES, day, innings(f"day {day}", 1, "Ashby", 10))
    write_raw_document(warehouse, 2, payload(listing("scoreless")))
    assert clean_day(warehouse)
    assert values(warehouse.clean(MATCHES).read(), "match_id") == [
        ("day 1",),
        ("scoreless",),
    ]
    assert values(warehouse.clean(SCORES).read(), "match_id") == [("day 1",)]


def test_cleaning_day_without_valid_document_writes_nothing(warehouse, caplog):
    write_staged_rows(warehouse, MATCHES, 2, match("kept"))
    write_raw_document(warehouse, 2, '{"data": [')
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    assert not clean_day(warehouse, july(2))
    assert not clean_day(warehouse, july(3))
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before
    assert "nothing was written" in caplog.text


def test_skipped_documents_are_reported_until_they_are_repaired(warehouse):
    for day, body in enumerate([payload(), "{}", "{"], 1):
        write_raw_document(warehouse, day, body)
    assert cleaning.clean_days(warehouse) == [july(1)]
    assert values(warehouse.skipped_documents.read(), "reason") == [
        ("malformed JSON",),
        ("no data array",),
    ]
    write_raw_document(warehouse, 3, payload())
    clean_day(warehouse, july(3))
    assert values(warehouse.skipped_documents.read(), "run_date") == [(july(2),)]


def test_upsert_ignores_older_run_date_but_applies_same_day_correction(warehouse):
    def load_score(day, runs):
        write_staged_rows(warehouse, SCORES, day, innings("m", 1, "Ashby", runs))
        load_clean_days(warehouse)
        return values(warehouse.scores.read(), "runs")

    assert load_score(5, 100) == [(100,)]
    assert load_score(4, 200) == [(100,)]
    assert load_score(5, None) == [(None,)]
    assert not Backlog.find(warehouse, SCORES).receipts


def test_overlong_rows_are_quarantined_untruncated_and_reload_is_idempotent(
    spark, warehouse
):
    valid_listing = listing("m", city="é" * 100)
    overlong_listing = listing("m", city="é" * 101)
    polls_df = make_polls_df(
        spark,
        poll(1, 0, payload(valid_listing)),
        poll(2, 30, payload(overlong_listing)),
    )
    for _ in range(2):
        ingest_polls(warehouse, polls_df, [MATCHES], load="backlog")
        assert values(warehouse.matches.read(), "city") == [("é" * 100,)]
        assert values(warehouse.refused(MATCHES).read(), "poll_id", "city") == [
            (2, "é" * 101)
        ]


def test_landed_document_supersedes_only_earlier_polls_of_same_day(spark, warehouse):
    def make_poll(poll_id, minutes, status, runs, *match_ids):
        listings = (
            listing(match_id, ("Ashby", runs, 0, 5), status=status)
            for match_id in match_ids
        )
        return poll(poll_id, minutes, payload(*listings))

    ingested_polls = [
        make_poll(1, 0, "Brill opt to bat", 10, "early"),
        make_poll(3, 300, "Abandoned", 30, "late"),
    ]
    ingest_polls(warehouse, make_polls_df(spark, *ingested_polls), land=False)
    land_polls(
        warehouse,
        make_polls_df(
            spark, make_poll(2, 200, "Ashby won by 5 runs", 20, "early", "late")
        ),
    )
    clean_day(warehouse, july(2))
    load_clean_days(warehouse)
    assert values(warehouse.matches.read(), "status") == [
        ("Abandoned",),
        ("Ashby won by 5 runs",),
    ]
    assert values(warehouse.scores.read(), "match_id", "runs") == [
        ("early", 20),
        ("late", 30),
    ]


def test_refresh_from_polls_rerun_does_not_duplicate_log_rows(
    spark, warehouse, geography
):
    polls_df = make_polls_df(
        spark,
        poll(1, 0, payload(listing("m"), listing("n", city="x" * 101))),
        poll(2, 30, "<html>"),
    )
    for _ in range(2):
        refresh_from_polls(warehouse, polls_df, geography, july(2))
    logs = (
        warehouse.polled(MATCHES),
        warehouse.rejected_polls,
        warehouse.refused(MATCHES),
        warehouse.arrivals,
    )
    assert [log.read().count() for log in logs] == [2, 1, 1, 1]


def test_refresh_processes_new_and_replaced_documents_and_rerun_rewrites_no_data(
    warehouse, geography
):
    def list_data_files():
        return {
            file
            for layer in ("clean", "tables", "marts")
            for file in Path(warehouse.path(layer)).rglob("*.parquet")
        }

    write_raw_document(warehouse, 1, payload(listing("m", status="Toss")))
    assert refresh_from_documents(warehouse, geography, july(2)).passed
    write_raw_document(
        warehouse,
        1,
        payload(listing("m", status="Ashby won by 5 runs", teams=["Ashby"])),
    )
    write_raw_document(warehouse, 2, "{")
    assert refresh_from_documents(warehouse, geography, july(2)).failed_tests == 1
    assert values(warehouse.match_mart.read(), "winner") == [("Ashby",)]
    assert values(warehouse.skipped_documents.read(), "run_date") == [(july(2),)]
    files_before = list_data_files()
    assert refresh_from_documents(warehouse, geography, july(2)).failed_tests == 1
    assert list_data_files() == files_before


def test_history_appends_late_polls_and_skips_duplicates(spark, warehouse):
    polls = [
        poll(poll_id, minutes, payload(listing("m")))
        for poll_id, minutes in enumerate([0, 1440, 30, -30])
    ]
    append_match_history(warehouse, make_polls_df(spark, *polls[:3]))
    history_df = append_match_history(warehouse, make_polls_df(spark, *polls[2:]))
    assert values(history_df, "poll_id") == [(0,), (1,), (2,), (3,)]


def test_compaction_is_idempotent(spark, warehouse):
    rows = [
        match("m", None, status="a"),
        match("m", None, status="b"),
        match("m"),
        match("m"),
    ]
    import_base_table(warehouse, MATCHES, make_matches_df(spark, *rows))
    for _ in range(2):
        compact(warehouse)
        assert values(warehouse.matches.read(), "fetch_date", "status") == [
            (None, "b"),
            (july(2), None),
        ]


def test_refresh_resumes_at_scores_after_failure_between_loads(
    warehouse, geography, monkeypatch
):
    write_staged_rows(warehouse, MATCHES, 2, match("m"))
    write_staged_rows(warehouse, SCORES, 2, innings("m", 1, "Ashby", 150))
    original_upsert = loading.upsert
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            loading,
            "upsert",
            lambda *args: stop() if args[1] == SCORES else original_upsert(*args),
        )
        refresh_from_clean(warehouse, geography, july(2))
    assert (warehouse.matches.read().count(), warehouse.scores.read().count()) == (1, 0)
    assert [
        list(Backlog.find(warehouse, spec).receipts) for spec in (MATCHES, SCORES)
    ] == [[], [july(2)]]

    assert refresh_from_clean(warehouse, geography, july(2)).passed
    assert values(warehouse.match_mart.read(), "match_id", "team_1_score") == [
        ("m", "150/5")
    ]


def test_failed_data_tests_fail_run_without_rollback(spark, warehouse, geography):
    import_base_table(
        warehouse, MATCHES, make_matches_df(spark, match("m", None, team_2=None))
    )
    result = build_and_test(warehouse, geography, july(2))
    assert (result.passed, result.failed_tests, result.report.count()) == (False, 2, 5)
    assert (
        spark.table("mart_matches").count()
        == spark.table("stg_cricket_matches").count()
        == 1
    )
    assert store_failing_rows(warehouse, spark.table("stg_matches")).count() == 2
    assert (
        store_failing_rows(warehouse, spark.table("stg_matches").limit(0)).count() == 0
    )


def test_data_tests_are_skipped_if_a_model_fails_to_build(
    warehouse, geography, monkeypatch
):
    monkeypatch.setattr(building, "venue_stats", stop)
    with pytest.raises(SimulatedFailure):
        build_and_test(warehouse, geography, july(2))
    assert warehouse.quality_reports.loads() == []


@pytest.fixture
def loaded_after_build(spark, warehouse, geography):
    """Build the marts as of 2 July, then load a venue change and a correction to a venue's highest score."""
    matches = [
        match("moves", venue_name="Old Ground"),
        match("record"),
        match("idle", venue_name=None),
    ]
    import_base_table(warehouse, MATCHES, make_matches_df(spark, *matches))
    import_base_table(
        warehouse, SCORES, make_scores_df(spark, innings("record", 1, "Ashby", 999))
    )
    build_marts(warehouse, geography, july(2))
    write_staged_rows(warehouse, MATCHES, 3, match("moves", venue_name="New Ground"))
    write_staged_rows(warehouse, SCORES, 3, innings("record", 1, "Ashby", 99))
    load_clean_days(warehouse)
    return warehouse


@pytest.mark.parametrize(
    "stop_at",
    [
        None,
        (renewing, "_revise_dashboard"),
        (KeyedTable, "update"),
        (progress, "note_position"),
    ],
)
def test_incremental_refresh_matches_full_rebuild(
    loaded_after_build, geography, monkeypatch, stop_at
):
    warehouse = loaded_after_build
    if stop_at:
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(*stop_at, stop)
            refresh_marts(warehouse, geography, july(3), "third")
    refresh_marts(warehouse, geography, july(3), "third")

    assert values(
        warehouse.changes(VENUE_MART.name).read(),
        "change_type",
        "venue_name",
        "highest_score",
    ) == [
        ("delete", "Old Ground", "N/A"),
        ("insert", "New Ground", "N/A"),
        ("update", "Mill Field", "99/5"),
    ]
    # The "idle" match was not in the load, but its row changes because its match date is now in the past.
    assert values(warehouse.changes(MATCH_MART.name).read(), "match_id") == [
        ("idle",),
        ("moves",),
        ("record",),
    ]
    refreshed_marts = marts(warehouse)
    build_marts(warehouse, geography, july(3))
    assert refreshed_marts == marts(warehouse)


def test_incremental_refresh_does_not_rewrite_files_of_old_matches(
    spark, warehouse, geography
):
    old_match = match("old", NOON.replace(year=2021), matchended=True)
    import_base_table(
        warehouse, MATCHES, make_matches_df(spark, old_match, match("playing"))
    )
    build_marts(warehouse, geography, july(2))
    files_before = set(warehouse.match_mart.read().inputFiles())
    write_staged_rows(warehouse, SCORES, 2, innings("playing", 1, "Ashby", 10))
    load_clean_days(warehouse)
    refresh_marts(warehouse, geography, july(2))
    unchanged_files = files_before.intersection(
        warehouse.match_mart.read().inputFiles()
    )
    assert values(spark.read.parquet(*unchanged_files), "match_id") == [("old",)]


def test_incremental_refresh_completes_rebuild_that_failed_after_match_mart(
    loaded_after_build, geography, monkeypatch
):
    warehouse = loaded_after_build
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(building, "venue_stats", stop)
        build_marts(warehouse, geography, july(3))
    assert values(warehouse.venue_mart.read(), "venue_name") == [
        (None,),
        ("Mill Field",),
        ("Old Ground",),
    ]
    refresh_marts(warehouse, geography, july(3))
    assert values(warehouse.venue_mart.read(), "venue_name") == [
        (None,),
        ("Mill Field",),
        ("New Ground",),
    ]


def test_incremental_refresh_rebuilds_after_base_table_is_replaced(
    spark, loaded_after_build, geography
):
    import_base_table(
        loaded_after_build, MATCHES, make_matches_df(spark, match("only"))
    )
    refresh_marts(loaded_after_build, geography, july(3))
    assert values(loaded_after_build.match_mart.read(), "match_id") == [("only",)]
