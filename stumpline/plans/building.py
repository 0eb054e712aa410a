"""The model job: register the views, rebuild the marts and run the data tests."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from stumpline.functions.dates import today
from stumpline.functions.results import LIVE
from stumpline.models.facts import match_facts, scorecard
from stumpline.models.marts import match_cards, venue_stats, venue_totals
from stumpline.models.quality import failing_rows, failure_counts, quality_report
from stumpline.models.staging import stage_matches
from stumpline.models.totals import (
    apply_dashboard_deltas,
    with_sign,
    compute_value_count_deltas,
)
from stumpline.plans.progress import catching_up, reset_checkpoints
from stumpline.schemas import BASE_TABLES, DASHBOARD_MART, MATCH_MART, VENUE_MART
from stumpline.session import run_concurrently
from stumpline.sources.folders import empty_dataframe
from stumpline.sources.scratch import save
from stumpline.sources.warehouse import Warehouse, new_load_name

log = logging.getLogger(__name__)

# Feeds keep listing a match for a while after it starts.
RECENT_DAYS = 30

STAGING_VIEW = "stg_matches"
FACTS_VIEW = "fact_matches"
SCORECARD_VIEW = "fact_match_score"

# The models in dependency order, with their materialization types.
MODELS = {
    STAGING_VIEW: "view",
    FACTS_VIEW: "view",
    SCORECARD_VIEW: "view",
    MATCH_MART.name: "table",
    VENUE_MART.name: "table",
    DASHBOARD_MART.name: "table",
}
# Aliases that SQL queries can use for the same views.
VIEW_ALIASES = {STAGING_VIEW: "stg_cricket_matches", FACTS_VIEW: "fact_cricket_matches"}


@dataclass(frozen=True)
class DataTestResult:
    """The stored report and the number of failed tests for one data test run."""

    report: DataFrame
    failed_tests: int

    @property
    def passed(self) -> bool:
        return self.failed_tests == 0


def publish(models: Mapping[str, DataFrame]) -> None:
    """Register tables and models as temporary views under their names and aliases."""
    for name, df in models.items():
        for view_name in {name, VIEW_ALIASES.get(name, name)}:
            df.createOrReplaceTempView(view_name)


def register_base_tables(warehouse: Warehouse) -> None:
    """Register both base tables as views. A view snapshots the file listing, so register again after a load."""
    publish({spec.name: warehouse.table(spec).read() for spec in BASE_TABLES})


def register_warehouse_views(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Register both base tables, the three derived views and the three marts as currently stored."""
    register_base_tables(warehouse)
    staged = stage_matches(warehouse.matches.read())
    facts = match_facts(staged, as_of or today())
    publish(
        {
            STAGING_VIEW: staged,
            FACTS_VIEW: facts,
            SCORECARD_VIEW: scorecard(facts, warehouse.scores.read()),
        }
    )
    publish({mart.spec.name: mart.read() for mart in warehouse.marts})


def build_match_mart(warehouse: Warehouse, as_of: date) -> None:
    """Rebuild the match cards, storing live and recent ones separately as upcoming loads are likely to change them."""
    cards = match_cards(
        match_facts(stage_matches(warehouse.matches.read()), as_of),
        warehouse.scores.read(),
    )
    is_recent = (col("result_type") == LIVE) | (
        datediff(lit(as_of), "match_date") <= RECENT_DAYS
    )
    reset_checkpoints(warehouse)
    with catching_up(warehouse, [warehouse.match_mart], as_of):
        warehouse.match_mart.rebuild(cards, is_recent=is_recent)


def build_dashboard_mart(warehouse: Warehouse) -> None:
    """Rebuild the value counts and the dashboard row by aggregating the stored match cards."""
    cards = with_sign(warehouse.match_mart.read(), 1)
    warehouse.value_tallies.rebuild(compute_value_count_deltas(cards))
    empty_dashboard = empty_dataframe(warehouse.spark, warehouse.dashboard_mart.schema)
    warehouse.dashboard_mart.rebuild(
        apply_dashboard_deltas(
            empty_dashboard, cards, with_sign(warehouse.value_tallies.read(), 1)
        )
    )


def build_marts(warehouse: Warehouse, geography: DataFrame, as_of: date) -> None:
    """Rebuild all three marts. Only the match mart joins the base tables; the other two aggregate it."""
    with catching_up(
        warehouse, [warehouse.venue_mart, warehouse.dashboard_mart], as_of
    ):
        build_match_mart(warehouse, as_of)
        venues = venue_stats(
            venue_totals(warehouse.match_mart.read_with_bookkeeping()), geography
        )
        steps = [
            partial(warehouse.venue_mart.rebuild, venues),
            partial(build_dashboard_mart, warehouse),
        ]
        run_concurrently(warehouse.spark, steps)


def run_data_tests(
    warehouse: Warehouse, staged: DataFrame, load: str | None = None
) -> DataTestResult:
    """Run all data tests, write the report and log any failures. Nothing is rolled back."""
    return report_failures(warehouse, failure_counts(staged), load)


def report_failures(
    warehouse: Warehouse, counts: DataFrame, load: str | None = None
) -> DataTestResult:
    """Write the quality report for a `failure_counts` row and log the failed tests."""
    report = warehouse.quality_reports.write(
        quality_report(counts), load or new_load_name()
    )
    failed_tests = report.filter(~col("passed")).collect()
    for test in failed_tests:
        log.warning(
            "data test %s(%s) failed for %d rows",
            test.check_name,
            test.column_name,
            test.failures,
        )
    return DataTestResult(report, len(failed_tests))


def store_failing_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Write the matches that failed the not-null tests, overwriting the previous run's output."""
    return save(failing_rows(staged), warehouse.path("reports/failing_rows"))


def build_and_test(
    warehouse: Warehouse,
    geography: DataFrame,
    as_of: date | None = None,
    load: str | None = None,
) -> DataTestResult:
    """Build and register all six models, then test them. A build failure raises before any test runs."""
    as_of = as_of or today()
    build_marts(warehouse, geography, as_of)
    register_warehouse_views(warehouse, as_of)
    return run_data_tests(warehouse, stage_matches(warehouse.matches.read()), load)
