"""Run the fetch, clean and load jobs over a dataset's backlogs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from stumpline.audits.loads import reconcile_load_totals
from stumpline.models.feed import poll_validation_results
from stumpline.plans.building import register_base_tables
from stumpline.plans.cleaning import clean_day, clean_days
from stumpline.plans.history import append_innings_history, append_match_history
from stumpline.plans.ingesting import ingest_polls
from stumpline.plans.landing import land_polls
from stumpline.plans.loading import compact, create_base_tables, load_clean_days
from stumpline.queries.workspace import union_table_reports, create_warehouse
from stumpline.schemas import BASE_TABLES, MATCHES, PROVENANCE, SCORES, TableSpec
from stumpline.sources.dataset import Dataset

# One backlog date run twice, followed by a later date.
RERUN_DATES = (date(2026, 7, 8), date(2026, 7, 8), date(2026, 7, 15))


def validate_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each poll's validation result, rejection reason (if any) and match count."""
    return poll_validation_results(Dataset(spark, sf_dir).polls).select(
        "poll_id", "feed_id", "is_valid", "reason", "listed"
    )


def land_daily_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land each feed's latest valid payload per day (India time), and read the documents back."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data)
    land_polls(warehouse, data.polls)
    return warehouse.raw.read()


def _clean_and_read(data: Dataset, spec: TableSpec) -> DataFrame:
    warehouse = create_warehouse(data)
    warehouse.raw.overwrite(data.documents)
    clean_days(warehouse, tables=[spec])
    return warehouse.clean(spec).read().drop(*PROVENANCE.fieldNames())


def clean_daily_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the raw documents into typed match rows partitioned by date, and read them back."""
    return _clean_and_read(Dataset(spark, sf_dir), MATCHES)


def clean_daily_innings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the raw documents into numbered innings rows partitioned by date, and read them back."""
    return _clean_and_read(Dataset(spark, sf_dir), SCORES)


def rerun_clean_day(
    spark: SparkSession, sf_dir: str, run_dates: Iterable[date] = RERUN_DATES
) -> DataFrame:
    """Rerun the clean job for the given dates over partitions seeded with the staged rows, and return daily totals."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data, clean=BASE_TABLES)
    warehouse.raw.overwrite(data.documents)
    for run_date in run_dates:
        clean_day(warehouse, run_date)
    clean_rows = (
        warehouse.clean(MATCHES)
        .read()
        .unionByName(warehouse.clean(SCORES).read(), allowMissingColumns=True)
    )
    return clean_rows.groupBy("run_date").agg(
        count_if(col("innings_order").isNull()).alias("match_rows"),
        count("innings_order").alias("innings_rows"),
        coalesce(F.sum("runs"), lit(0)).alias("total_runs"),
    )


def bootstrap_base_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create both base tables, load the staged rows, and count the rows read, rejected and stored."""
    warehouse = create_warehouse(Dataset(spark, sf_dir), clean=BASE_TABLES)
    create_base_tables(warehouse)
    load_clean_days(warehouse)
    register_base_tables(warehouse)
    return union_table_reports(
        lambda spec: reconcile_load_totals(
            warehouse.clean(spec).read(), spark.table(spec.name), spec
        )
    )


def _merge_and_read(data: Dataset, spec: TableSpec) -> DataFrame:
    warehouse = create_warehouse(data, tables=[spec], clean=[spec])
    load_clean_days(warehouse, [spec])
    return warehouse.table(spec).read()


def merge_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all staged days into the match table and read it back."""
    return _merge_and_read(Dataset(spark, sf_dir), MATCHES)


def merge_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all staged days into the innings table and read it back."""
    return _merge_and_read(Dataset(spark, sf_dir), SCORES)


def ingest_polls_to_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate, land, clean and upsert the full poll log, and return the match table."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data, [MATCHES])
    ingest_polls(warehouse, data.polls, [MATCHES])
    return warehouse.matches.read()


def ingest_polls_to_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate, clean and upsert the full poll log, and return the innings table."""
    data = Dataset(spark, sf_dir)
    warehouse = create_warehouse(data, [SCORES])
    ingest_polls(warehouse, data.polls, [SCORES], land=False)
    return warehouse.scores.read()


def compact_match_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the match table to one row per merge key and read it back."""
    warehouse = create_warehouse(Dataset(spark, sf_dir), [MATCHES])
    compact(warehouse)
    return warehouse.matches.read()


def match_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the history of match observations from every poll."""
    data = Dataset(spark, sf_dir)
    return append_match_history(create_warehouse(data), data.polls)


def innings_sightings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the history of innings observations from every poll, with batting order and ball counts."""
    data = Dataset(spark, sf_dir)
    return append_innings_history(create_warehouse(data), data.polls)
