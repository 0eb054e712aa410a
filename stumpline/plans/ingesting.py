"""The ingest job: load a batch of polls directly into the base tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from stumpline.functions.payloads import FEED_MATCH_SCHEMA
from stumpline.models.feed import flatten
from stumpline.plans.landing import (
    validate_polls,
    land_last_polls,
    derive_load_name,
    quarantine_rejected_polls,
)
from stumpline.plans.loading import upsert
from stumpline.schemas import BASE_TABLES, LINEAGE_COLUMNS, TableSpec
from stumpline.session import run_concurrently
from stumpline.sources.scratch import Scratch
from stumpline.sources.warehouse import Warehouse


def ingest_polls(
    warehouse: Warehouse,
    polls: DataFrame,
    tables: Iterable[TableSpec] = BASE_TABLES,
    load: str | None = None,
    land: bool = True,
) -> None:
    """Validate, land, clean and upsert any number of polls, parsing each payload once.

    Every valid poll is loaded, not just the latest per day, with the same result as loading them one
    by one in fetch order. Reports and clean rows are written under the name ``load``. By default it is
    derived from the polls, so ingesting the same polls again is idempotent.
    """
    load, tables = load or derive_load_name(polls), list(tables)
    with Scratch(warehouse.spark) as scratch:
        # Parsed payloads are far larger than their files. Materialize them to get new input splits and column pruning.
        parsed = scratch.save(validate_polls(polls, FEED_MATCH_SCHEMA), "parsed")

        def write_clean_rows(spec: TableSpec) -> DataFrame:
            return warehouse.polled(spec).write(
                flatten(parsed.filter("is_valid"), spec, LINEAGE_COLUMNS),
                load,
                ["run_date"],
            )

        quarantine_rejected_polls(warehouse, parsed, load)
        landing_steps = (
            [partial(land_last_polls, warehouse, polls, parsed)] if land else []
        )
        results = run_concurrently(
            warehouse.spark,
            [*(partial(write_clean_rows, spec) for spec in tables), *landing_steps],
        )
    for spec, rows in zip(tables, results, strict=False):
        upsert(warehouse, spec, rows, load)
