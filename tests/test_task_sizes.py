"""Test that no single task reads back highly compressible payloads at full size. All payloads are synthetic."""

import pytest

from stumpline.plans.ingesting import ingest_polls
from stumpline.plans.landing import land_polls
from stumpline.plans.refreshing import refresh_from_documents, refresh_from_polls
from stumpline.schemas import MATCHES, RAW_DOCUMENT, SCORES
from stumpline.sources.scratch import save
from tests.events import capture_spark_events, input_per_task
from tests.rows import make_df, july, listing, payload, poll, make_polls_df, values

NUM_PAYLOADS = 400
LARGE_PAYLOAD = payload(
    listing("m", ("Ashby", 7, 0, 1)), listing(None, name="long " * 4000)
)


@pytest.fixture
def largest_read(spark, tmp_path):
    """Return a helper that measures a job's largest per-task read as a fraction of the total payload size."""
    return lambda job: max(
        input_per_task(capture_spark_events(job, spark, tmp_path), "Bytes Read")
    ) / (NUM_PAYLOADS * len(LARGE_PAYLOAD))


def test_refresh_from_documents_limits_task_input_size(
    spark, warehouse, geography, largest_read
):
    documents = (
        {"feed_id": feed, "run_date": july(2), "payload": LARGE_PAYLOAD}
        for feed in range(NUM_PAYLOADS)
    )
    warehouse.raw.overwrite(make_df(spark, RAW_DOCUMENT, documents).coalesce(1))
    assert (
        largest_read(lambda: refresh_from_documents(warehouse, geography, july(2)))
        < 0.1
    )
    assert values(warehouse.match_mart.read(), "match_id", "team_1_score") == [
        ("m", "7/0")
    ]


@pytest.fixture
def polls(spark, tmp_path):
    poll_log_df = make_polls_df(
        spark, *(poll(i, i, LARGE_PAYLOAD) for i in range(NUM_PAYLOADS))
    )
    return save(poll_log_df.coalesce(1), str(tmp_path / "polls"))


def test_refresh_from_polls_limits_task_input_size(
    warehouse, geography, polls, largest_read
):
    assert (
        largest_read(lambda: refresh_from_polls(warehouse, polls, geography, july(2)))
        < 0.1
    )
    assert values(warehouse.match_mart.read(), "match_id", "team_1_score") == [
        ("m", "7/0")
    ]


def test_match_ingestion_limits_task_input_size(warehouse, polls, largest_read):
    assert largest_read(lambda: ingest_polls(warehouse, polls, [MATCHES])) < 0.1
    assert values(warehouse.matches.read(), "match_id") == [("m",)]


def test_score_ingestion_limits_task_input_size(warehouse, polls, largest_read):
    assert (
        largest_read(lambda: ingest_polls(warehouse, polls, [SCORES], land=False)) < 0.1
    )
    assert values(warehouse.scores.read(), "match_id", "runs") == [("m", 7)]


def test_landing_mostly_rejected_polls_limits_task_input_size(
    spark, tmp_path, warehouse, largest_read
):
    # Synthetic data: every response except the first is truncated, each at a different offset.
    bodies = [LARGE_PAYLOAD[: len(LARGE_PAYLOAD) - i] for i in range(NUM_PAYLOADS)]
    poll_log_df = make_polls_df(
        spark, *(poll(i, i, body) for i, body in enumerate(bodies))
    )
    polls_df = save(poll_log_df.coalesce(1), str(tmp_path / "polls"))
    assert largest_read(lambda: land_polls(warehouse, polls_df)) < 0.1
    assert values(warehouse.raw.read(), "poll_id", "payload") == [(0, LARGE_PAYLOAD)]
    assert (
        values(warehouse.rejected_polls.read(), "poll_id", "payload")
        == list(enumerate(bodies))[1:]
    )
