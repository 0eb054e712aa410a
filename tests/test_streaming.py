"""Test streaming queries with late polls, duplicates and replayed micro-batches. All payloads are synthetic."""

import os
from functools import partial
from pathlib import Path

import pytest

from stumpline.plans.cleaning import clean_day
from stumpline.plans.landing import land_files, land_polls
from stumpline.plans.loading import load_clean_days
from stumpline.schemas import MATCHES
from stumpline.sources.documents import stream_document_files, stream_landed_documents
from stumpline.streaming import live, stalls
from stumpline.streaming.loads import start_cleaning, start_ingest, start_refresh
from stumpline.streaming.runner import read_poll_stream
from tests.rows import july, listing, payload, poll, make_polls_df, values


@pytest.fixture
def deliver(spark, warehouse):
    """Return a helper that appends polls to the inbox and runs a stream from its checkpoint until caught up."""

    def run(start_query, *polls):
        if polls:
            make_polls_df(spark, *polls).write.mode("append").parquet(
                warehouse.path("inbox")
            )
        start_query(
            warehouse, read_poll_stream(spark, warehouse.path("inbox"))
        ).awaitTermination()

    return run


def seen(poll_id, minutes, *score, **fields):
    return poll(poll_id, minutes, payload(listing("m", *score, **fields)))


def delete_last_checkpoint_commit(warehouse):
    """Delete each checkpoint's latest commit to simulate a crash between a micro-batch's writes and its commit."""
    for commits_dir in Path(warehouse.path("checkpoints")).glob("*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_poll_inserts_new_keys_without_overwriting_newer_rows(warehouse, deliver):
    deliver(start_ingest, seen(2, 60, ("Ashby", 80, 1, 9), status="new"))
    deliver(
        start_ingest,
        seen(1, 0, ("Ashby", 10, 0, 1), ("Brill", 5, 0, 1), status="old"),
        poll(3, 90, ""),
    )
    delete_last_checkpoint_commit(warehouse)
    deliver(start_ingest)
    assert values(warehouse.matches.read(), "status") == [("new",)]
    assert values(warehouse.scores.read(), "innings_order", "runs") == [(1, 80), (2, 5)]
    assert values(warehouse.rejected_polls.read(), "poll_id") == [(3,)]


def test_refresh_continues_after_failed_quality_checks_and_reports_each_batch(
    warehouse, geography, deliver
):
    refresh = partial(start_refresh, geography=geography, as_of=july(2), every=None)
    deliver(refresh, seen(1, 0, teams=["Ashby"]))
    assert values(
        warehouse.dashboard_mart.read(), "live_matches", "completed_matches"
    ) == [(1, 0)]
    deliver(refresh, seen(2, 30, status="Ashby won by 5 runs"))
    delete_last_checkpoint_commit(warehouse)
    deliver(refresh)
    assert values(
        warehouse.dashboard_mart.read(), "live_matches", "completed_matches"
    ) == [(0, 1)]
    failures_df = warehouse.quality_reports.read().groupBy("load").sum("failures")
    assert values(failures_df) == [("refresh-000000000", 1), ("refresh-000000001", 0)]
    assert values(
        warehouse.changes("mart_matches").read(), "change_type", "winner"
    ) == [("update", "Ashby")]
    assert values(warehouse.raw.read(), "poll_id") == [(2,)]


def test_result_alert_is_emitted_once_and_corrected_only_by_earlier_poll(
    warehouse, deliver
):
    start_query = live.RESULT_ALERTS.start
    first_poll = seen(2, 60, status="Ashby won by 5 runs", matchEnded=True)
    deliver(start_query, first_poll)
    deliver(
        start_query,
        first_poll,
        seen(3, 90, status="Brill won by 1 wkt", matchEnded=True),
        seen(4, 99, matchEnded=False),
    )
    deliver(start_query, seen(9, 30, status="Match tied", matchEnded="true"))
    delete_last_checkpoint_commit(warehouse)
    deliver(start_query)
    changes_df = warehouse.changes(live.RESULT_ALERTS.name).read()
    assert values(changes_df, "load", "result_type") == [
        (0, "Completed"),
        (2, "Match Tied"),
    ]
    assert values(live.RESULT_ALERTS.current(warehouse), "status", "winner") == [
        ("Match tied", None)
    ]


def test_wicket_alerts_are_not_retracted_or_duplicated(warehouse, deliver):
    for i, wickets in enumerate([2, 1, 3]):
        deliver(live.WICKET_ALERTS.start, seen(i, i, ("Ashby", 10 * i, wickets, 5)))
    changes_df = warehouse.changes(live.WICKET_ALERTS.name).read()
    assert values(changes_df, "load", "wicket_no", "runs") == [
        (0, 1, 0),
        (0, 2, 0),
        (2, 3, 20),
    ]


def test_scoreboard_ignores_late_polls_and_does_not_forward_fill(warehouse, deliver):
    deliver(
        live.SCOREBOARD.start, seen(1, 30, ("Ashby", 150, 5, 20), ("Brill", 20, 1, 3))
    )
    deliver(live.SCOREBOARD.start, seen(2, 0, ("Ashby", 90, 2, 11)))
    deliver(live.SCOREBOARD.start, seen(3, 60))
    changes_df = warehouse.changes(live.SCOREBOARD.name).read()
    assert values(changes_df, "load", "innings_count", "batting_team") == [
        (0, 2, "Brill"),
        (2, 0, None),
    ]


def test_stall_warning_is_emitted_then_retracted_by_late_score_change(
    warehouse, deliver
):
    stalled_score = ("Ashby", 50, 1, 6)
    deliver(
        stalls.start_stall_watch,
        seen(1, 0, stalled_score),
        seen(2, 119.9, stalled_score),
    )
    deliver(stalls.start_stall_watch, seen(3, 120, stalled_score))
    deliver(stalls.start_stall_watch, seen(4, 60, ("Ashby", 49, 1, 6)))
    delete_last_checkpoint_commit(warehouse)
    deliver(stalls.start_stall_watch)
    assert values(warehouse.changes(stalls.NAME).read(), "load", "change_type") == [
        (1, "insert"),
        (2, "delete"),
    ]
    assert stalls.get_open_warnings(warehouse).isEmpty()


def test_max_bytes_splits_backlog_into_micro_batches(spark, warehouse):
    for i in range(3):
        polls_df = make_polls_df(spark, poll(i, 0, payload(listing(f"m{i}"))))
        polls_df.coalesce(1).write.mode("append").parquet(warehouse.path("inbox"))
    live.SCOREBOARD.start(
        warehouse, read_poll_stream(spark, warehouse.path("inbox"), max_bytes=1)
    ).awaitTermination()
    assert values(warehouse.changes(live.SCOREBOARD.name).read(), "load") == [
        (0,),
        (1,),
        (2,),
    ]


def test_stream_with_trigger_interval_stays_active(spark, warehouse):
    make_polls_df(spark, seen(1, 0)).write.parquet(warehouse.path("inbox"))
    query = live.FAILURE_RATES.start(
        warehouse,
        read_poll_stream(spark, warehouse.path("inbox")),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        make_polls_df(spark, seen(1, 0), poll(2, 10, "")).write.mode("append").parquet(
            warehouse.path("inbox")
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(live.FAILURE_RATES.current(warehouse), "polls", "failure_share") == [
        (2, 0.5),
        (2, 0.5),
    ]


def test_document_files_are_cleaned_exactly_once_and_can_be_loaded(
    spark, warehouse, tmp_path
):
    def land_and_clean(relative_path=None, body=""):
        if relative_path:
            (tmp_path / "files" / relative_path).parent.mkdir(parents=True)
            (tmp_path / "files" / relative_path).write_text(body)
        for query in start_cleaning(
            warehouse, stream_document_files(spark, str(tmp_path / "files"))
        ):
            query.awaitTermination()

    land_and_clean(
        "2026-07-02/feed_id=7/matches.json", payload(listing("a", ("Ashby", 1, 0, 1)))
    )
    land_and_clean(
        "2026-07-02/feed_id=8/matches.json",
        '{"error": null, "data": [{"id": "hidden"}]}',
    )
    land_and_clean("2026-07-01/matches.json", payload(listing("b")))
    delete_last_checkpoint_commit(warehouse)
    land_and_clean()

    cleaned_rows = values(
        warehouse.clean(MATCHES).read(), "feed_id", "run_date", "match_id"
    )
    assert cleaned_rows == [(0, july(1), "b"), (7, july(2), "a")]
    assert values(warehouse.skipped_documents.read()) == [
        (8, july(2), "Unknown feed error")
    ]
    load_clean_days(warehouse)
    assert (warehouse.matches.read().count(), warehouse.scores.read().count()) == (2, 1)
    land_files(warehouse, str(tmp_path / "files"))
    with pytest.raises(RuntimeError, match="written by a stream"):
        clean_day(warehouse, july(2))


def test_load_prefers_latest_file_for_same_run_date(spark, warehouse, tmp_path):
    (tmp_path / "2026-07-02").mkdir()
    for mtime_offset, (status, runs) in enumerate(
        [("Brill opt to bat", 90), ("Ashby won by 5 runs", 80)]
    ):
        file = tmp_path / "2026-07-02" / f"{runs}.json"
        file.write_text(payload(listing("m", ("Ashby", runs, 0, 9), status=status)))
        os.utime(file, (1_900_000_000 + mtime_offset,) * 2)
    for query in start_cleaning(
        warehouse, stream_document_files(spark, str(tmp_path / "2026-07-02"))
    ):
        query.awaitTermination()
    load_clean_days(warehouse)
    assert values(warehouse.matches.read(), "status") == [("Ashby won by 5 runs",)]
    assert values(warehouse.scores.read(), "runs") == [(80,)]


def test_cleaning_starts_on_empty_source_and_processes_each_landed_document_once(
    spark, warehouse
):
    queries = start_cleaning(
        warehouse, stream_landed_documents(warehouse), every="200 milliseconds"
    )
    first_poll, second_poll = (
        poll(feed, 0, payload(listing(f"m{feed}")), feed_id=feed) for feed in (1, 2)
    )
    try:
        for polls in ([first_poll], [first_poll, second_poll]):
            land_polls(warehouse, make_polls_df(spark, *polls))
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(warehouse.clean(MATCHES).read(), "run_date", "match_id") == [
        (july(2), "m1"),
        (july(2), "m2"),
    ]
