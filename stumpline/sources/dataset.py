"""Input tables for the built-in queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stumpline.schemas import (
    DATE,
    GEOGRAPHY,
    MATCHES,
    POLL,
    RAW_DOCUMENT,
    SCORES,
    TableSpec,
    make_struct,
)
from stumpline.sources import files
from stumpline.sources.folders import PartitionedFolder
from stumpline.sources.geography import default_geography
from stumpline.sources.warehouse import Warehouse

# Maps each base table to the staging table of cleaned rows waiting to be merged into it.
STAGED_NAMES = {MATCHES.name: "staged_matches", SCORES.name: "staged_scores"}


@dataclass(frozen=True)
class Dataset:
    """Read-only access to a folder of ``<table>.parquet`` exports or a warehouse root.

    Tables are read with explicit schemas to avoid schema inference jobs.
    """

    spark: SparkSession
    path: str

    @cached_property
    def polls(self) -> DataFrame:
        """The log of polled feed responses."""
        return self._read("feed_polls", POLL)

    @cached_property
    def documents(self) -> DataFrame:
        """The landed raw documents, one per feed and run date."""
        return self._read("raw_snapshots", RAW_DOCUMENT, self._warehouse.raw)

    @cached_property
    def matches(self) -> DataFrame:
        """The base match table."""
        return self.base(MATCHES)

    @cached_property
    def scores(self) -> DataFrame:
        """The base innings table."""
        return self.base(SCORES)

    @cached_property
    def geography(self) -> DataFrame:
        """The dataset's city lookup table, or the built-in default if it has none."""
        if files.exists(self.spark, self._export_path("city_geo")):
            return self._read("city_geo", GEOGRAPHY)
        return default_geography(self.spark)

    def base(self, spec: TableSpec) -> DataFrame:
        """Read the base table defined by ``spec``."""
        return self._read(spec.name, spec.schema, self._warehouse.table(spec).folder)

    def staged(self, spec: TableSpec) -> DataFrame:
        """Read the cleaned rows staged for a base table, including ``run_date``."""
        return self._read(
            STAGED_NAMES[spec.name],
            make_struct(spec.schema, run_date=DATE),
            self._warehouse.clean(spec),
        )

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.path)

    def _read(
        self,
        table_name: str,
        schema: StructType,
        fallback: PartitionedFolder | None = None,
    ) -> DataFrame:
        export_path = self._export_path(table_name)
        if (
            fallback
            and not files.exists(self.spark, export_path)
            and files.exists(self.spark, fallback.path)
        ):
            return fallback.read().select(*schema.fieldNames())
        return self.spark.read.schema(schema).parquet(export_path)

    def _export_path(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"
