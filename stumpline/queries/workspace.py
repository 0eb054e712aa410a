"""Shared query helpers: default as-of dates and warehouse setup from the input tables."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stumpline.models.sides import main_innings, side_results
from stumpline.models.staging import stage_matches
from stumpline.plans.loading import import_base_table
from stumpline.schemas import BASE_TABLES, TableSpec
from stumpline.session import run_concurrently
from stumpline.sources.dataset import Dataset
from stumpline.sources.scratch import new_scratch_path
from stumpline.sources.warehouse import Warehouse

# The last load date of the base tables, and the end date of the subsequent backlogs.
BASE_AS_OF = date(2026, 6, 30)
BACKLOG_AS_OF = date(2026, 7, 14)


def create_warehouse(
    dataset: Dataset, tables: Iterable[TableSpec] = (), clean: Iterable[TableSpec] = ()
) -> Warehouse:
    """Create a scratch warehouse seeded with the dataset's base ``tables`` and its staged rows for ``clean``."""
    warehouse = Warehouse(dataset.spark, new_scratch_path(dataset.spark, "warehouse"))
    import_steps = [
        partial(import_base_table, warehouse, spec, dataset.base(spec))
        for spec in tables
    ]
    staging_steps = [
        partial(warehouse.clean(spec).overwrite, dataset.staged(spec)) for spec in clean
    ]
    run_concurrently(dataset.spark, import_steps + staging_steps)
    return warehouse


def load_staged_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a dataset's match table and apply the staging model."""
    return stage_matches(Dataset(spark, sf_dir).matches)


def load_side_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each side's results from a dataset's match table."""
    return side_results(load_staged_matches(spark, sf_dir))


def load_main_innings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each side's main innings from a dataset's base tables."""
    return main_innings(
        load_staged_matches(spark, sf_dir), Dataset(spark, sf_dir).scores
    )


def union_table_reports(
    build_report: Callable[[TableSpec], DataFrame],
    table_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the reports for the match and innings tables, adding a leading ``table_name`` column."""
    report_dfs = (
        build_report(spec).select(
            lit(table_names[spec.name] if table_names else spec.name).alias(
                "table_name"
            ),
            "*",
        )
        for spec in BASE_TABLES
    )
    return reduce(DataFrame.unionByName, report_dfs)
