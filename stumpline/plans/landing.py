"""The fetch job: validate polled responses and land one raw document per feed and day."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64
from pyspark.sql.types import StructType

from stumpline.functions.payloads import MATCH_ID_SCHEMA
from stumpline.models.feed import parse_polls
from stumpline.models.sightings import FETCH_ORDER
from stumpline.operators.joins import semi_join, anti_join
from stumpline.operators.ranking import greatest_per_key
from stumpline.schemas import DOCUMENT_KEY, POLL, RAW_DOCUMENT
from stumpline.sources.documents import read_document_files
from stumpline.sources.scratch import Scratch
from stumpline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def land_polls(
    warehouse: Warehouse, polls: DataFrame, load: str | None = None
) -> list[date]:
    """Quarantine invalid polls and land the latest valid one per feed and day. Returns the run dates written."""
    with Scratch(warehouse.spark) as scratch:
        # In an outage most payloads are rejected and retained. Materialize them to get new input splits and column pruning.
        checked = scratch.save(
            validate_polls(polls, MATCH_ID_SCHEMA).drop("data"), "checked"
        )
        quarantine_rejected_polls(warehouse, checked, load or derive_load_name(polls))
        return land_last_polls(warehouse, polls, checked)


def land_files(warehouse: Warehouse, path: str) -> list[date]:
    """Read documents stored as one JSON file each and land them with `land_documents`."""
    with Scratch(warehouse.spark) as scratch:
        return land_documents(
            warehouse,
            scratch.save(read_document_files(warehouse.spark, path), "documents"),
        )


def land_documents(warehouse: Warehouse, documents: DataFrame) -> list[date]:
    """Upsert the latest document per feed and day, skipping unchanged payloads. Returns the run dates written.

    Documents are landed without validation; the clean job reports the invalid ones.
    """
    documents = documents.to(RAW_DOCUMENT).withColumn("hash", xxhash64("payload"))
    with Scratch(warehouse.spark) as scratch:
        updates = scratch.save(
            greatest_per_key(documents.drop("payload"), DOCUMENT_KEY, ["poll_id"]),
            "last",
        )
        if existing_days := _existing_run_dates(warehouse, updates):
            updates = scratch.save(
                anti_join(updates, _hash_payloads(warehouse.raw.read(existing_days))),
                "news",
            )
        return _write_documents(
            warehouse,
            semi_join(documents, updates),
            f"documents-{_unordered_hash(updates, updates.columns)}",
        )


def derive_load_name(polls: DataFrame) -> str:
    """Derive a deterministic load name from the polls, so that a rerun overwrites its own output."""
    return f"polls-{_unordered_hash(polls, ['feed_id', *FETCH_ORDER])}"


def validate_polls(polls: DataFrame, match_schema: StructType) -> DataFrame:
    """Run `parse_polls`, retaining the raw payload only for rejected polls so the result is small enough to store."""
    return parse_polls(polls, match_schema).withColumn(
        "payload", when(~col("is_valid"), col("payload"))
    )


def quarantine_rejected_polls(
    warehouse: Warehouse, checked: DataFrame, load: str
) -> None:
    """Quarantine invalid polls in full, along with their rejection reason."""
    warehouse.rejected_polls.write(
        checked.filter(~col("is_valid")).select(*POLL.fieldNames(), "reason"), load
    )


def get_latest_daily_polls(checked: DataFrame) -> DataFrame:
    """Return the key and fetch order of the latest valid poll per feed and day, without reading payloads."""
    return greatest_per_key(
        checked.filter("is_valid").select(*DOCUMENT_KEY, *FETCH_ORDER),
        DOCUMENT_KEY,
        FETCH_ORDER,
    )


def land_last_polls(
    warehouse: Warehouse, polls: DataFrame, checked: DataFrame
) -> list[date]:
    """Land the latest valid poll per feed and day as a raw document, unless it or a newer one is already stored.

    Only the selected polls' payloads are retrieved. Returns the run dates written.
    """
    with Scratch(warehouse.spark) as scratch:
        latest_polls = scratch.save(get_latest_daily_polls(checked), "winners")
        if existing_days := _existing_run_dates(warehouse, latest_polls):
            landed = (
                warehouse.raw.read(existing_days)
                .groupBy(*DOCUMENT_KEY)
                .agg(F.max(struct(*FETCH_ORDER)).alias("landed"))
            )
            is_newer = col("landed").isNull() | (struct(*FETCH_ORDER) > col("landed"))
            latest_polls = scratch.save(
                latest_polls.join(landed, DOCUMENT_KEY, "left")
                .filter(is_newer)
                .drop("landed"),
                "news",
            )
        return _write_documents(
            warehouse,
            polls.select("poll_id", "payload").join(latest_polls, "poll_id"),
            derive_load_name(latest_polls),
        )


def _write_documents(
    warehouse: Warehouse, documents: DataFrame, load: str
) -> list[date]:
    """Write documents to ``arrivals`` idempotently, then upsert them into the raw partitions and verify the write."""
    incoming = warehouse.arrivals.write_once(
        documents.to(RAW_DOCUMENT).distinct(), load
    )
    if days := _collect_run_dates(incoming):
        warehouse.raw.merge(
            days,
            lambda existing: anti_join(
                existing, incoming.select(*DOCUMENT_KEY)
            ).unionByName(incoming),
        )
        if mismatch_count := anti_join(
            _hash_payloads(incoming), _hash_payloads(warehouse.raw.read(days))
        ).count():
            raise OSError(
                f"{mismatch_count} raw documents could not be read back as they were written"
            )
    log.info("landed raw documents for %d run dates", len(days))
    return days


def _hash_payloads(documents: DataFrame) -> DataFrame:
    return documents.select(*DOCUMENT_KEY, xxhash64("payload").alias("hash"))


def _unordered_hash(rows: DataFrame, columns: Sequence[str]) -> str:
    """Hash the given columns across all rows, independently of row order."""
    return (
        rows.agg(F.hex(xxhash64(F.sum(xxhash64(*columns).cast("decimal(28,0)")))))
        .first()[0]
        .lower()
    )


def _collect_run_dates(documents: DataFrame) -> list[date]:
    return sorted(
        row.run_date for row in documents.select("run_date").distinct().collect()
    )


def _existing_run_dates(warehouse: Warehouse, documents: DataFrame) -> set[str]:
    """Return the documents' run dates that already have a raw partition."""
    partitions = set(warehouse.raw.partitions())
    return partitions and partitions.intersection(
        map(str, _collect_run_dates(documents))
    )
