"""Tests that incremental warehouse updates produce the same result as a single full load."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, pmod, timestamp_seconds, xxhash64
from stumpline.plans.building import build_marts
from stumpline.plans.ingesting import ingest_polls
from stumpline.plans.loading import import_base_table
from stumpline.plans.refreshing import refresh_marts_and_test
from stumpline.schemas import MATCHES, SCORES
from stumpline.sources.dataset import Dataset
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming.replay import replay_polls
from stumpline.streaming.stalls import get_open_warnings, start_stall_watch
from tests.events import capture_spark_events, input_per_task
from tests.rows import to_multiset, july, listing, payload, poll, make_polls_df, values
from tests.sql import run_statement


@pytest.fixture(autouse=True)
def many_segments(monkeypatch):
    """Close every segment immediately to simulate large loads."""
    monkeypatch.setattr("stumpline.sources.tables.OPEN_SEGMENT_BYTES", 1)


def count_input_rows(action, spark, log_dir):
    """Count the rows that `action` reads from files or the cache, using an event log of only its tasks."""
    return sum(
        input_per_task(capture_spark_events(action, spark, log_dir), "Records Read")
    )


def test_rows_read_per_poll_do_not_grow_with_history(spark, tmp_path, geography):
    def measure_rows_read(num_segments):
        warehouse = Warehouse(spark, str(tmp_path / str(num_segments)))
        ids_df = spark.range(
            0, 500 * num_segments, numPartitions=num_segments
        ).withColumn("match_id", md5(F.hex("id")))
        match_columns = {
            "venue_name": col("match_id"),
            "city": col("match_id"),
            "matchended": lit(True),
        }
        import_base_table(
            warehouse, MATCHES, ids_df.withColumns(match_columns).to(MATCHES.schema)
        )
        import_base_table(
            warehouse,
            SCORES,
            ids_df.withColumn("innings_order", lit(1)).to(SCORES.schema),
        )
        build_marts(warehouse, geography, july(2))

        def run_incremental_load():
            ingest_polls(
                warehouse,
                make_polls_df(
                    spark, poll(1, 0, payload(listing("8", ("A", 9, 0, 1), venue="8")))
                ),
            )
            assert (
                refresh_marts_and_test(warehouse, geography, july(2)).failed_tests == 3
            )

        rows_read = count_input_rows(run_incremental_load, spark, Path(warehouse.root))
        summary = warehouse.dashboard_mart.read().first()
        assert (
            summary.total_matches == summary.venues_registered == 500 * num_segments + 1
        )
        return rows_read

    assert 0 < measure_rows_read(10) <= 1.2 * measure_rows_read(1) < 500


def test_stall_warnings_handle_out_of_order_polls(spark, sample_tables, warehouse):
    random_arrival = timestamp_seconds(pmod(xxhash64("poll_id"), lit(1000))).cast(
        "timestamp_ntz"
    )
    polls_df = Dataset(spark, sample_tables).polls.withColumn(
        "arrived_at", random_arrival
    )
    replay_polls(
        warehouse,
        polls_df,
        lambda stream: start_stall_watch(warehouse, stream),
        increments=5,
    )
    assert to_multiset(values(get_open_warnings(warehouse))) == to_multiset(
        run_statement("stream_stalled_matches", sample_tables)[1]
    )
