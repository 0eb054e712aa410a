"""The clean job: flatten raw documents into match and innings rows, partitioned by run date."""

import logging
from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from stumpline.functions.dates import today
from stumpline.models.feed import flatten, parse_payloads, skipped_documents_report
from stumpline.schemas import BASE_TABLES, MATCHES, LINEAGE_COLUMNS, TableSpec
from stumpline.session import run_concurrently
from stumpline.sources import files
from stumpline.sources.documents import read_document_files
from stumpline.sources.scratch import Scratch
from stumpline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def clean_day(warehouse: Warehouse, run_date: date | None = None) -> bool:
    """Clean one run date, by default today in India. Returns whether it had a valid document."""
    return bool(clean_days(warehouse, [run_date or today()]))


def clean_days(
    warehouse: Warehouse,
    days: Collection[date] | None = None,
    tables: Iterable[TableSpec] = BASE_TABLES,
) -> list[date]:
    """Overwrite the clean partitions for the given days, or for all days that have raw documents.

    A document is valid if it is well-formed and has a ``data`` array; the rest are reported as skipped.
    A day without a valid document keeps its existing partitions, and if no day has one, nothing
    is written. Returns the days that were overwritten.
    """
    versions, tables = warehouse.raw.versions(days), list(tables)
    cleaned_days = _clean_documents(
        warehouse, warehouse.raw.read(days), tables, always_report=False
    )
    if cleaned_days and all(spec in tables for spec in BASE_TABLES):
        _write_markers(warehouse, versions.values())
    return cleaned_days


def clean_pending_days(warehouse: Warehouse) -> list[date]:
    """Clean the days whose raw documents were added or replaced since they were last cleaned.

    This is a no-op if the clean partitions are written by a streaming query.
    """
    processed_versions = set(
        files.list_child_names(warehouse.spark, _marker_folder(warehouse))
    )
    pending = {
        day: version
        for day, version in warehouse.raw.versions().items()
        if version not in processed_versions
    }
    if not pending or warehouse.clean(MATCHES).belongs_to_stream():
        return []
    cleaned_days = _clean_documents(
        warehouse, warehouse.raw.read(pending), BASE_TABLES, always_report=True
    )
    _write_markers(warehouse, pending.values())
    return cleaned_days


def clean_files(warehouse: Warehouse, path: str) -> list[date]:
    """Clean all days in a folder with one JSON file per document, like `clean_days` but without landing them."""
    return _clean_documents(
        warehouse,
        read_document_files(warehouse.spark, path),
        BASE_TABLES,
        always_report=True,
    )


def _clean_documents(
    warehouse: Warehouse,
    raw_documents: DataFrame,
    tables: Iterable[TableSpec],
    always_report: bool,
) -> list[date]:
    is_valid = col("data").isNotNull()
    with Scratch(warehouse.spark) as scratch:
        documents = scratch.save(
            parse_payloads(raw_documents).drop("payload"), "parsed"
        )
        count_exprs = count("*").alias("found"), count_if(is_valid).alias("usable")
        daily_counts = documents.groupBy("run_date").agg(*count_exprs).collect()
        cleaned_days = sorted(row.run_date for row in daily_counts if row.usable)
        skipped_count = sum(row.found - row.usable for row in daily_counts)
        if not cleaned_days and not always_report:
            log.warning(
                "no usable raw document (%d skipped); nothing was written",
                skipped_count,
            )
            return []
        writes = [
            partial(
                warehouse.clean(spec).replace,
                flatten(documents, spec, LINEAGE_COLUMNS),
                cleaned_days,
            )
            for spec in tables
        ]
        days = [row.run_date for row in daily_counts]
        write_report = partial(
            warehouse.skipped_documents.replace,
            skipped_documents_report(documents, is_valid),
            days,
        )
        run_concurrently(warehouse.spark, [*writes, write_report])
    log.info(
        "cleaned %d run dates and skipped %d documents",
        len(cleaned_days),
        skipped_count,
    )
    return cleaned_days


def _marker_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.clean(MATCHES).path}/_receipts"


def _write_markers(warehouse: Warehouse, versions: Iterable[str]) -> None:
    for version in versions:
        files.touch(warehouse.spark, f"{_marker_folder(warehouse)}/{version}")
