"""End-to-end refreshes: from new input through the base tables to marts and data tests.

Each resolves its as-of date once and stops at the first step that raises. Rerunning after a
failure gives the same result as an uninterrupted run.
"""

from datetime import date

from pyspark.sql import DataFrame

from stumpline.functions.dates import today
from stumpline.plans.building import (
    DataTestResult,
    build_and_test,
    register_warehouse_views,
    report_failures,
)
from stumpline.plans.cleaning import clean_pending_days
from stumpline.plans.ingesting import ingest_polls
from stumpline.plans.landing import derive_load_name
from stumpline.plans.loading import load_clean_days
from stumpline.plans.renewing import refresh_marts
from stumpline.sources.warehouse import Warehouse, new_load_name


def refresh_from_polls(
    warehouse: Warehouse,
    polls: DataFrame,
    geography: DataFrame,
    as_of: date | None = None,
) -> DataTestResult:
    """Ingest a batch of polls, rebuild all models and run the data tests."""
    as_of = as_of or today()
    load = derive_load_name(polls)
    ingest_polls(warehouse, polls, load=load)
    return build_and_test(warehouse, geography, as_of, load)


def refresh_from_documents(
    warehouse: Warehouse, geography: DataFrame, as_of: date | None = None
) -> DataTestResult:
    """Clean and load the documents landed since the last run, refresh all models and run the data tests."""
    as_of = as_of or today()
    clean_pending_days(warehouse)
    load_clean_days(warehouse)
    test_result = refresh_marts_and_test(warehouse, geography, as_of)
    register_warehouse_views(warehouse, as_of)
    return test_result


def refresh_from_clean(
    warehouse: Warehouse, geography: DataFrame, as_of: date | None = None
) -> DataTestResult:
    """Load the pending clean partitions, rebuild all models and run the data tests."""
    as_of = as_of or today()
    load_clean_days(warehouse)
    return build_and_test(warehouse, geography, as_of)


def refresh_marts_and_test(
    warehouse: Warehouse,
    geography: DataFrame,
    as_of: date | None = None,
    load: str | None = None,
) -> DataTestResult:
    """Refresh the mart rows affected by loads since the last build, and run the data tests.

    Match cards map one-to-one to staged rows. Only the refreshed cards are tested, and their
    new failure counts replace their previous ones in the totals.
    """
    load = load or new_load_name()
    refresh_marts(warehouse, geography, as_of or today(), load)
    return report_failures(
        warehouse, warehouse.dashboard_mart.read_with_bookkeeping(), load
    )
