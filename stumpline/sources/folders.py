"""Partitioned folders with idempotent writes, so retried or interrupted jobs never lose or duplicate rows."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stumpline.sources import files
from stumpline.sources.scratch import Scratch

FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy", "pathGlobFilter": "*.parquet"},
    "json": {
        "compression": "gzip",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "maxStringLen": str(2**31 - 1),
        "pathGlobFilter": "*.{json,json.gz}",
    },
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from a query plan."""
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


def load_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    subfolders: Sequence[str] | None = None,
) -> DataFrame:
    """Read a folder or selected subfolders with ``schema``, skipping files in other formats.

    Parquet columns are matched by name, regardless of case or order. Extra columns are dropped and
    missing ones are null. Returns an empty DataFrame if the folder does not exist.
    """
    paths = [path] if subfolders is None else [f"{path}/{name}" for name in subfolders]
    if not paths or not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
    )
    return reader.load(paths, basePath=path).select(*schema.fieldNames())


def _partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    name_parts = (name.partition("=") for name in files.list_child_names(spark, path))
    return [value for prefix, _, value in name_parts if prefix == column]


@dataclass(frozen=True)
class PartitionedFolder:
    """A dataset with one subfolder per value of the ``partition`` column. Supports one writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all or selected partitions. A `rewrite` interrupted after staging is read as if it had completed."""
        df = self._load(self.path, partitions)
        for staging_path in self._unfinished_stages():
            staged_df = self._load(f"{staging_path}/rows", partitions)
            df = df.filter(~self._within(self._replaced_by(staging_path))).unionByName(
                staged_df
            )
        return df

    def partitions(self) -> list[str]:
        """Return the existing partition values, sorted lexicographically."""
        return self._values_under(self.path)

    def files_by_partition(
        self, partitions: Collection | None = None
    ) -> dict[str, list[str]]:
        """Return the sorted data file names for all or selected partitions. Every write produces new names."""
        file_names = defaultdict(list)
        for file_path in sorted(self._load(self.path, partitions).inputFiles()):
            if path_match := re.search(
                rf"/{self.partition}=([^/]+)/([^/]+)$", file_path
            ):
                file_names[path_match[1]].append(path_match[2])
        return dict(file_names)

    def versions(self, partitions: Collection | None = None) -> dict[str, str]:
        """Return version IDs for all or selected partitions. An ID changes whenever its partition is written."""
        return {
            value: f"{value}-{hashlib.sha256(' '.join(file_names).encode()).hexdigest()[:16]}"
            for value, file_names in self.files_by_partition(partitions).items()
        }

    def belongs_to_stream(self) -> bool:
        """Return whether this folder is a streaming file sink, which batch jobs must not write to."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole dataset. ``df`` must not be derived from this dataset."""
        self.recover()
        self._write(df, self.path, "static")

    def replace(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite selected partitions, preserving the rest. ``df`` must not be derived from this dataset.

        A listed partition is truncated if ``df`` has no rows for it.
        """
        self.recover()
        self._swap_in(df, partitions)

    def rewrite(self, df: DataFrame, partitions: Collection) -> None:
        """Like `replace`, but atomic and safe when ``df`` is derived from this dataset.

        Rows are first written to a staging folder next to the dataset and kept until the copy
        completes, so a failure partway through the overwrite is recoverable.
        """
        self.recover()
        staging = Scratch(self.spark, self._staging_area)
        try:
            self._write(df, f"{staging.path}/rows", "static")
            replaced_partitions = {
                *map(str, partitions),
                *self._values_under(f"{staging.path}/rows"),
            }
            files.write_text(
                self.spark,
                f"{staging.path}/partitions.json",
                json.dumps(sorted(replaced_partitions)),
            )
        except Exception:
            staging.remove()
            raise
        files.touch(self.spark, f"{staging.path}/READY")
        self._copy_in(staging.path)
        staging.remove()

    def merge(
        self, partitions: Collection, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite partitions with ``merge_fn`` applied to their rows. Staging is skipped if all are new."""
        self.recover()
        merged_df = merge_fn(self.read(partitions))
        if set(self.partitions()).isdisjoint(map(str, partitions)):
            self.replace(merged_df, partitions)
        else:
            self.rewrite(merged_df, partitions)

    def recover(self) -> None:
        """Complete any `rewrite` that was interrupted after staging its rows."""
        for staging_path in self._unfinished_stages():
            self._copy_in(staging_path)

    @property
    def _staging_area(self) -> str:
        return f"{self.path}.staging"

    def _unfinished_stages(self) -> list[str]:
        """Return the staging paths whose ``READY`` marker exists and is still empty."""
        staging_paths = (
            f"{self._staging_area}/{name}"
            for name in files.list_child_names(self.spark, self._staging_area)
        )
        return [
            path
            for path in staging_paths
            if files.exists(self.spark, f"{path}/READY")
            and not files.read_text(self.spark, f"{path}/READY")
        ]

    def _replaced_by(self, staging_path: str) -> list[str]:
        return json.loads(
            files.read_text(self.spark, f"{staging_path}/partitions.json")
        )

    def _copy_in(self, staging_path: str) -> None:
        self._swap_in(
            self._load(f"{staging_path}/rows"), self._replaced_by(staging_path)
        )
        # One marker records both states, so a partially deleted staging folder never appears unfinished.
        files.write_text(self.spark, f"{staging_path}/READY", "copied")

    def _swap_in(self, df: DataFrame, partitions: Collection) -> None:
        if self.belongs_to_stream():
            raise RuntimeError(
                f"{self.path} is written by a stream; a batch job cannot replace parts of it"
            )
        old_files = self.files_by_partition(partitions)
        self._write(df, self.path, "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        if stale_partitions := [
            value
            for value, names in self.files_by_partition(old_files).items()
            if names == old_files[value]
        ]:
            self._empty(stale_partitions)

    def _empty(self, partitions: Collection) -> None:
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition)
        for (value,) in (
            self._load(self.path, partitions)
            .select(self.partition)
            .distinct()
            .collect()
        ):
            self._writer(empty_df).save(f"{self.path}/{self.partition}={value}")

    def _within(self, partitions: Iterable) -> Column:
        return (
            col(self.partition)
            .cast("string")
            .isin([str(value) for value in partitions])
        )

    def _values_under(self, path: str) -> list[str]:
        return _partition_values(self.spark, path, self.partition)

    def _load(self, path: str, partitions: Collection | None = None) -> DataFrame:
        """Read ``path``, listing only the requested partitions unless a stream's commit log defines the valid files."""
        if partitions is None:
            return load_by_name(self.spark, path, self.schema, self.file_format)
        if self.belongs_to_stream():
            return self._load(path).filter(self._within(partitions))
        values = sorted(
            set(map(str, partitions)).intersection(self._values_under(path))
        )
        subfolders = [f"{self.partition}={value}" for value in values]
        return load_by_name(self.spark, path, self.schema, self.file_format, subfolders)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {**FORMAT_OPTIONS[self.file_format], **self.write_options}
        return df.write.format(self.file_format).options(**options).mode("overwrite")

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = self._writer(df.to(self.schema))
        writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            self.partition
        ).save(path)


@dataclass(frozen=True)
class LoadLog:
    """A Parquet log with one partition per load, which makes retried loads idempotent."""

    spark: SparkSession
    path: str

    def write(
        self, df: DataFrame, load_id: str | int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a load, overwriting any previous attempt, and return the stored rows."""
        load_path = self._folder(load_id)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(load_path)
        return load_by_name(self.spark, load_path, df.schema)

    def write_once(self, df: DataFrame, load_id: str | int) -> DataFrame:
        """Write a load unless a previous attempt succeeded, and return the stored rows."""
        if files.exists(self.spark, f"{self._folder(load_id)}/_SUCCESS"):
            return load_by_name(self.spark, self._folder(load_id), df.schema)
        return self.write(df, load_id)

    def loads(self) -> list[str]:
        """Return the IDs of all loads, including partially written ones."""
        return _partition_values(self.spark, self.path, "load")

    def read(self) -> DataFrame:
        """Read all loads, including the ``load`` partition column."""
        return self.spark.read.parquet(self.path)

    def read_loads(
        self, load_ids: Iterable[str | int], schema: StructType
    ) -> DataFrame:
        """Read selected loads with ``schema``, without listing the files of other loads."""
        return load_by_name(
            self.spark,
            self.path,
            schema,
            subfolders=[f"load={load_id}" for load_id in load_ids],
        )

    def _folder(self, load_id: str | int) -> str:
        return f"{self.path}/load={load_id}"
