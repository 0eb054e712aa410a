"""The load jobs: set up the base tables and upsert clean rows into them."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from stumpline.functions.dates import day_start_utc
from stumpline.operators.merging import (
    exceeds_length_limit,
    get_latest_per_key,
    resolve_upsert_rows,
)
from stumpline.operators.ranking import greatest_per_key
from stumpline.plans.progress import reset_checkpoints, get_last_upsert_id
from stumpline.schemas import BASE_TABLES, DATE, MATCHES, TableSpec, make_struct
from stumpline.session import run_concurrently
from stumpline.sources import files
from stumpline.sources.folders import empty_dataframe, load_by_name
from stumpline.sources.tables import LookupKeys
from stumpline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_base_tables(warehouse: Warehouse) -> None:
    """Create both base tables empty, overwriting any existing ones."""
    for spec in BASE_TABLES:
        import_base_table(
            warehouse, spec, empty_dataframe(warehouse.spark, spec.schema)
        )


def import_base_table(warehouse: Warehouse, spec: TableSpec, rows: DataFrame) -> None:
    """Overwrite a base table with rows from an external export, as is and without deduplication."""
    reset_checkpoints(warehouse)
    warehouse.table(spec).overwrite(rows)


def read_clean_files(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read the distinct rows of each ``run_date=`` partition under a path, conformed to a base table's schema.

    Files from other writers may have a different schema: see `load_by_name` for how columns are matched.
    """
    return load_by_name(spark, path, make_struct(spec.schema, run_date=DATE)).distinct()


def upsert(warehouse: Warehouse, spec: TableSpec, rows: DataFrame, load: str) -> None:
    """Upsert rows that include the `LINEAGE_COLUMNS` into a base table.

    Rows that exceed a text length limit are quarantined without truncation. Of the rest, the latest row
    per key replaces all existing rows for that key, even with nulls, unless the existing row is newer.
    Keys are never deleted, and the merge is idempotent.
    """
    is_rejected = exceeds_length_limit(spec)
    upsert_id = get_last_upsert_id(warehouse, spec) + 1
    write_rejected = partial(
        warehouse.refused(spec).write, rows.filter(is_rejected), load
    )
    write_latest = partial(
        warehouse.merged(spec).write,
        get_latest_per_key(rows.filter(~is_rejected), spec),
        upsert_id,
    )
    _, updates = run_concurrently(warehouse.spark, [write_rejected, write_latest])
    warehouse.table(spec).update(
        LookupKeys(updates.select(*spec.key)),
        lambda existing: resolve_upsert_rows(existing, updates, spec),
    )


@dataclass(frozen=True)
class Backlog:
    """The clean partitions that have not yet been loaded into a base table.

    Loading a partition writes a marker file in the table's folder, named after the partition's date and
    files. A re-cleaned day therefore becomes pending again, and a recreated table starts with no markers.
    """

    warehouse: Warehouse
    spec: TableSpec
    receipts: dict[date, str]

    @classmethod
    def find(
        cls, warehouse: Warehouse, spec: TableSpec, through: date | None = None
    ) -> Self:
        """Find the days without a marker file, up to and including ``through``."""
        processed_versions = set(
            files.list_child_names(warehouse.spark, _marker_folder(warehouse, spec))
        )
        versions = {
            date.fromisoformat(day): version
            for day, version in warehouse.clean(spec).versions().items()
        }
        pending = {
            day: version
            for day, version in versions.items()
            if version not in processed_versions and day <= (through or date.max)
        }
        return cls(warehouse, spec, pending)

    def load(self) -> None:
        """Upsert all pending days in one pass, with the same result as loading them one by one.

        If a run stops before writing its markers, the next one upserts those days again, which is idempotent.
        """
        if not self.receipts:
            return
        # Default a missing fetch time to the start of the run date, the only known lower bound.
        fetched_at = coalesce("fetched_at", day_start_utc(col("run_date")))
        rows = (
            self.warehouse.clean(self.spec)
            .read(self.receipts)
            .withColumn("fetched_at", fetched_at)
        )
        date_range = f"{min(self.receipts)}-to-{max(self.receipts)}"
        upsert(self.warehouse, self.spec, rows, date_range)
        for marker in self.receipts.values():
            files.touch(
                self.warehouse.spark,
                f"{_marker_folder(self.warehouse, self.spec)}/{marker}",
            )
        log.info("loaded %s into %s", date_range, self.spec.name)


def _marker_folder(warehouse: Warehouse, spec: TableSpec) -> str:
    return f"{warehouse.table(spec).folder.path}/_receipts"


def load_clean_days(
    warehouse: Warehouse,
    tables: Iterable[TableSpec] = BASE_TABLES,
    through: date | None = None,
) -> None:
    """Load all pending clean partitions, table by table. Safe to interrupt and rerun."""
    for spec in tables:
        Backlog.find(warehouse, spec, through).load()


def compact(warehouse: Warehouse) -> None:
    """Deduplicate the match table, keeping the greatest row per merge key, as the staging view does.

    Rows are range partitioned by fetch time, so those that loads may still update share the same segments.
    """
    deduplicated = greatest_per_key(
        warehouse.matches.read_with_bookkeeping(), MATCHES.key
    )
    warehouse.matches.rebuild(
        deduplicated.repartitionByRange("fetched_at", "fetch_date", "match_id")
    )
