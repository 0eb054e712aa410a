"""Warehouse storage layout shared by all jobs."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stumpline.schemas import (
    DASHBOARD_MART,
    DATE,
    LONG,
    MATCH_MART,
    MATCHES,
    PROVENANCE,
    RAW_DOCUMENT,
    SCORES,
    TEST_FAILURES,
    TEXT,
    VALUE_COUNTS,
    VENUE_MART,
    VENUE_METRICS,
    TableSpec,
    make_struct,
)
from stumpline.sources.folders import LoadLog, PartitionedFolder
from stumpline.sources.tables import KeyedTable


def new_load_name() -> str:
    """Generate a unique load name for a run's reports. Names sort chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Warehouse:
    """Stateless accessor for all datasets under one root path on shared storage."""

    spark: SparkSession
    root: str

    @property
    def raw(self) -> PartitionedFolder:
        """One raw document per feed and day, stored as JSON Lines to avoid small files."""
        return PartitionedFolder(
            self.spark, self.path("raw"), RAW_DOCUMENT, "run_date", "json"
        )

    @property
    def arrivals(self) -> LoadLog:
        """Log with one entry per landed document. Streams read this because the raw partitions are rewritten."""
        return LoadLog(self.spark, self.path("arrivals"))

    @property
    def skipped_documents(self) -> PartitionedFolder:
        """Raw documents skipped by the clean job, with the reason."""
        schema = make_struct(feed_id=LONG, run_date=DATE, reason=TEXT)
        return PartitionedFolder(
            self.spark, self.path("reports/skipped_documents"), schema, "run_date"
        )

    def clean(self, spec: TableSpec) -> PartitionedFolder:
        """Return a base table's flattened document rows, partitioned by run date, with `PROVENANCE` columns."""
        schema = make_struct(
            make_struct(feed_id=LONG, run_date=DATE), spec.schema, PROVENANCE
        )
        return PartitionedFolder(
            self.spark, self.path(f"clean/{spec.name}"), schema, "run_date"
        )

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the base table for ``spec`` (matches or scores)."""
        return KeyedTable(
            self.spark, self.path(f"tables/{spec.name}"), spec, PROVENANCE
        )

    @property
    def matches(self) -> KeyedTable:
        return self.table(MATCHES)

    @property
    def scores(self) -> KeyedTable:
        return self.table(SCORES)

    @property
    def match_mart(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(f"marts/{MATCH_MART.name}"), MATCH_MART, VENUE_METRICS
        )

    @property
    def venue_mart(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(f"marts/{VENUE_MART.name}"), VENUE_MART, VENUE_METRICS
        )

    @property
    def dashboard_mart(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path(f"marts/{DASHBOARD_MART.name}"),
            DASHBOARD_MART,
            TEST_FAILURES,
        )

    @property
    def value_tallies(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(f"state/{VALUE_COUNTS.name}"), VALUE_COUNTS
        )

    @property
    def marts(self) -> tuple[KeyedTable, ...]:
        return self.match_mart, self.venue_mart, self.dashboard_mart

    def polled(self, spec: TableSpec) -> LoadLog:
        """Return the log of flattened rows from all ingested polls for a base table, by load and day."""
        return LoadLog(self.spark, self.path(f"clean/polled_{spec.name}"))

    def merged(self, spec: TableSpec) -> LoadLog:
        """Return the log of source rows for each upsert into a base table. Upserts are numbered from 1."""
        return LoadLog(self.spark, self.path(f"merged/{spec.name}"))

    def refused(self, spec: TableSpec) -> LoadLog:
        """Return the log of rows that exceeded a base table's string length limits, stored untruncated."""
        return LoadLog(self.spark, self.path(f"reports/refused_{spec.name}"))

    @property
    def rejected_polls(self) -> LoadLog:
        return LoadLog(self.spark, self.path("reports/rejected_polls"))

    @property
    def quality_reports(self) -> LoadLog:
        return LoadLog(self.spark, self.path("reports/quality"))

    @property
    def model_reports(self) -> LoadLog:
        """Log of the held-out error of each trained model."""
        return LoadLog(self.spark, self.path("reports/models"))

    def changes(self, name: str) -> LoadLog:
        """Return the change log of a mart or live feed."""
        return LoadLog(self.spark, self.path(f"changes/{name}"))

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the warehouse root."""
        return f"{self.root.rstrip('/')}/{relative_path}"
