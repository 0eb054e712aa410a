"""Build the models and marts from a dataset's base tables, or refresh them from its backlogs."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from stumpline.analytics.dashboard import get_open_matches
from stumpline.models.facts import match_facts, scorecard
from stumpline.models.marts import (
    dashboard_summary,
    match_cards,
    venue_metrics_per_match,
    venue_stats,
    venue_totals,
)
from stumpline.models.staging import stage_matches
from stumpline.plans import building, refreshing
from stumpline.plans.landing import land_documents
from stumpline.plans.loading import load_clean_days
from stumpline.plans.renewing import (
    read_published_changes,
    refresh_marts,
    refresh_match_mart,
)
from stumpline.queries.workspace import (
    BACKLOG_AS_OF,
    BASE_AS_OF,
    create_warehouse,
    load_staged_matches,
)
from stumpline.schemas import BASE_TABLES, MATCH_MART, MATCHES, SCORES, VENUE_MART
from stumpline.sources.dataset import Dataset
from stumpline.sources.tables import KeyedTable
from stumpline.sources.warehouse import Warehouse

# Last date processed by the first run in queries that simulate two runs.
STOPPED_ON = date(2026, 7, 7)


def _register_view(name: str, df: DataFrame) -> DataFrame:
    building.publish({name: df})
    return df


def _rebuild_and_register(mart: KeyedTable, df: DataFrame) -> DataFrame:
    mart.rebuild(df)
    return _register_view(mart.spec.name, mart.read())


def stg_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each match, with its start date and time in India time."""
    return _register_view(building.STAGING_VIEW, load_staged_matches(spark, sf_dir))


def fact_matches(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_AS_OF
) -> DataFrame:
    """Return every match with its winner, result type and winning margin."""
    return _register_view(
        building.FACTS_VIEW, match_facts(load_staged_matches(spark, sf_dir), as_of)
    )


def fact_match_score(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_AS_OF
) -> DataFrame:
    """Return the sorted scorecard, with one row per innings."""
    data = Dataset(spark, sf_dir)
    return _register_view(
        building.SCORECARD_VIEW,
        scorecard(match_facts(stage_matches(data.matches), as_of), data.scores),
    )


def mart_matches(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_AS_OF
) -> DataFrame:
    """Materialize and return the match mart: one card per match, with both teams' scores, overs and run rates."""
    data = Dataset(spark, sf_dir)
    cards = match_cards(match_facts(stage_matches(data.matches), as_of), data.scores)
    return _rebuild_and_register(create_warehouse(data).match_mart, cards)


def mart_venue_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize and return the venue mart: each venue's statistics, record score and location."""
    data = Dataset(spark, sf_dir)
    venues = venue_stats(
        venue_totals(venue_metrics_per_match(stage_matches(data.matches), data.scores)),
        data.geography,
    )
    return _rebuild_and_register(create_warehouse(data).venue_mart, venues)


def mart_dashboard_summary(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_AS_OF
) -> DataFrame:
    """Materialize and return the dashboard mart: a single row of summary counts."""
    data = Dataset(spark, sf_dir)
    summary = dashboard_summary(match_facts(stage_matches(data.matches), as_of))
    return _rebuild_and_register(create_warehouse(data).dashboard_mart, summary)


def staging_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the five data tests on the staging model and return the report."""
    data = Dataset(spark, sf_dir)
    return building.run_data_tests(
        create_warehouse(data), stage_matches(data.matches)
    ).report


def staging_failing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the matches that fail each not-null test."""
    data = Dataset(spark, sf_dir)
    return building.store_failing_rows(
        create_warehouse(data), stage_matches(data.matches)
    )


def build_and_test_models(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_AS_OF
) -> DataFrame:
    """Build and test all models, and return the row count and failed test count of each registered model."""
    data = Dataset(spark, sf_dir)
    test_result = building.build_and_test(
        create_warehouse(data, BASE_TABLES), data.geography, as_of
    )
    summaries = (
        spark.table(model).agg(
            lit(model).alias("model"),
            lit(materialized).alias("materialized"),
            count("*").alias("row_count"),
            lit(
                test_result.failed_tests if model == building.STAGING_VIEW else 0
            ).alias("failed_tests"),
        )
        for model, materialized in building.MODELS.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def sql_open_matches(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_AS_OF
) -> DataFrame:
    """Register all tables and models as views, and query the unfinished matches with Spark SQL."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data, BASE_TABLES)
    building.build_marts(warehouse, data.geography, as_of)
    building.register_warehouse_views(warehouse, as_of)
    return get_open_matches(spark, as_of)


def full_refresh(
    spark: SparkSession, sf_dir: str, as_of: date = BACKLOG_AS_OF
) -> DataFrame:
    """Run the pipeline from the poll log through to the marts and data tests, and return the match mart."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data, BASE_TABLES)
    refreshing.refresh_from_polls(warehouse, data.polls, data.geography, as_of)
    return warehouse.match_mart.read()


def refresh_from_documents(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = BACKLOG_AS_OF,
    first_run_on: date = STOPPED_ON,
) -> DataFrame:
    """Run two successive refreshes, each over the newly landed raw documents, and return the match mart."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data, BASE_TABLES)
    is_first_batch = col("run_date") <= lit(first_run_on)
    for batch_filter in (is_first_batch, ~is_first_batch):
        land_documents(warehouse, data.documents.filter(batch_filter))
        refreshing.refresh_from_documents(warehouse, data.geography, as_of)
    return warehouse.match_mart.read()


def resume_stopped_refresh(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = BACKLOG_AS_OF,
    stopped_on: date = STOPPED_ON,
) -> DataFrame:
    """Resume a refresh interrupted between one day's match and score loads, and return the venue mart."""
    data = Dataset(spark, sf_dir)
    interrupted_warehouse = create_warehouse(data, BASE_TABLES, clean=BASE_TABLES)
    load_clean_days(interrupted_warehouse, [MATCHES], through=stopped_on)
    load_clean_days(
        interrupted_warehouse, [SCORES], through=stopped_on - timedelta(days=1)
    )
    building.register_base_tables(interrupted_warehouse)

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    refreshing.refresh_from_clean(resumed_warehouse, data.geography, as_of)
    return resumed_warehouse.venue_mart.read()


def incremental_match_cards(
    spark: SparkSession, sf_dir: str, as_of: date = BACKLOG_AS_OF
) -> DataFrame:
    """Incrementally refresh the match mart for the staged days, and return the inserted and updated cards."""
    warehouse = create_warehouse(Dataset(spark, sf_dir), BASE_TABLES, clean=BASE_TABLES)
    building.build_match_mart(warehouse, as_of)
    load_clean_days(warehouse)
    refresh_match_mart(warehouse, as_of)
    return read_published_changes(warehouse, MATCH_MART)


def incremental_venue_stats(
    spark: SparkSession, sf_dir: str, as_of: date = BACKLOG_AS_OF
) -> DataFrame:
    """Incrementally refresh the marts for the staged days, and return the inserted, updated and deleted venues."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data, BASE_TABLES, clean=BASE_TABLES)
    building.build_marts(warehouse, data.geography, as_of)
    load_clean_days(warehouse)
    refresh_marts(warehouse, data.geography, as_of)
    return read_published_changes(warehouse, VENUE_MART)
