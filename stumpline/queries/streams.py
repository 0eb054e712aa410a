"""Replay a dataset's backlogs through the streaming jobs, restarting them after each increment."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stumpline.audits.loads import with_clean_counts
from stumpline.plans.cleaning import clean_days
from stumpline.queries.workspace import BACKLOG_AS_OF, create_warehouse
from stumpline.schemas import BASE_TABLES, MATCHES, PROVENANCE, SCORES, TableSpec
from stumpline.sources.dataset import Dataset
from stumpline.streaming import live
from stumpline.streaming.loads import (
    start_cleaning,
    start_ingest,
    start_landing,
    start_refresh,
)
from stumpline.streaming.replay import replay_documents, replay_polls
from stumpline.streaming.stalls import get_open_warnings, start_stall_watch


def stream_clean_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay raw documents through the cleaning stream and return the cleaned match rows."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data)
    replay_documents(warehouse, data.documents, partial(start_cleaning, warehouse))
    return warehouse.clean(MATCHES).read().drop(*PROVENANCE.fieldNames())


def stream_land_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay polls through the landing stream and return the raw documents with their cleaned row counts."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data)
    replay_polls(warehouse, data.polls, partial(start_landing, warehouse))
    clean_days(warehouse)
    clean_dfs = (warehouse.clean(spec).read() for spec in BASE_TABLES)
    return with_clean_counts(warehouse.raw.read(), *clean_dfs).drop("total_runs")


def _stream_upsert_and_read(data: Dataset, spec: TableSpec) -> DataFrame:
    warehouse = create_warehouse(data, [spec])
    replay_polls(warehouse, data.polls, partial(start_ingest, warehouse, tables=[spec]))
    return warehouse.table(spec).read()


def stream_upsert_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert polls in arrival order and return the resulting match table."""
    return _stream_upsert_and_read(Dataset(spark, sf_dir), MATCHES)


def stream_upsert_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert polls in arrival order and return the resulting innings table."""
    return _stream_upsert_and_read(Dataset(spark, sf_dir), SCORES)


def stream_refresh_marts(
    spark: SparkSession, sf_dir: str, as_of: date = BACKLOG_AS_OF
) -> DataFrame:
    """Refresh tables, marts and data tests for each increment of polls and return the dashboard summary."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data, BASE_TABLES)
    start_query = partial(
        start_refresh, warehouse, geography=data.geography, as_of=as_of, every=None
    )
    replay_polls(warehouse, data.polls, start_query)
    return warehouse.dashboard_mart.read()


def _replay_live_view(data: Dataset, view: live.LiveView) -> DataFrame:
    warehouse = create_warehouse(data)
    replay_polls(warehouse, data.polls, partial(view.start, warehouse))
    return view.current(warehouse)


def stream_live_scoreboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest published status and current innings for each match."""
    return _replay_live_view(Dataset(spark, sf_dir), live.SCOREBOARD)


def stream_result_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each match that the feed has reported as ended."""
    return _replay_live_view(Dataset(spark, sf_dir), live.RESULT_ALERTS)


def stream_wicket_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each wicket detected in the live scores."""
    return _replay_live_view(Dataset(spark, sf_dir), live.WICKET_ALERTS)


def stream_feed_failure_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest published poll rejection rate for each one-hour sliding window."""
    return _replay_live_view(Dataset(spark, sf_dir), live.FAILURE_RATES)


def stream_stalled_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warnings for stalled live matches that remain open after the last increment."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data)
    replay_polls(warehouse, data.polls, partial(start_stall_watch, warehouse))
    return get_open_warnings(warehouse)
