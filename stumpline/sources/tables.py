"""Parquet tables that support upserts by key without a full table rewrite."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when
from pyspark.sql.types import StringType, StructType

from stumpline.operators.joins import semi_join, anti_join
from stumpline.operators.sieves import split_by_bloom_filter
from stumpline.schemas import INT, TableSpec, make_struct
from stumpline.sources import files
from stumpline.sources.folders import PartitionedFolder

# A full write creates one segment per task, up to this limit; beyond it, tasks share segments.
HISTORY_SEGMENTS = 2048
# The last segment accepts updated rows until it reaches this size.
OPEN_SEGMENT_BYTES = 2**28
# A large batch of updated rows starts a new segment for each group of this many tasks.
TASKS_PER_RECENT_SEGMENT = 64
# Maximum number of keys pushed down to the Parquet Bloom filters. Above this, scanning the key column is cheaper.
PUSHED_KEYS = 1000

# Parquet sizes each row group's filter by its distinct key count, so false positives are rare even for 1,000 keys.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2**23),
    "parquet.bloom.filter.enabled#{key}": "true",
    "parquet.bloom.filter.candidates.number#{key}": "10",
    "parquet.bloom.filter.fpp#{key}": "0.000001",
}


def _history_segment(num_tasks: int) -> Column:
    return (
        spark_partition_id() / max(1, math.ceil(num_tasks / HISTORY_SEGMENTS))
    ).cast("int")


def _recent_segment(first: int) -> Column:
    return first + (spark_partition_id() / TASKS_PER_RECENT_SEGMENT).cast("int")


@dataclass(frozen=True)
class LookupKeys:
    """Keys to look up in a table. ``rows`` is evaluated several times, so it should be materialized."""

    rows: DataFrame

    @cached_property
    def count(self) -> int:
        return self.rows.count()

    @property
    def are_many(self) -> bool:
        return self.count > PUSHED_KEYS

    def found_in(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the keys, prefiltering with a Bloom filter for large key sets to reduce the shuffle."""
        return semi_join(
            (
                split_by_bloom_filter(df, self.rows, self.count)[0]
                if self.are_many
                else df
            ),
            self.rows,
        )

    @cached_property
    def pushed(self) -> Column:
        """Pushdown predicate on the first key column for Parquet row group skipping. Small sets of string keys only."""
        key_field = self.rows.schema[0]
        if not isinstance(key_field.dataType, StringType) or self.are_many:
            return lit(True)
        hex_keys = [row[0] for row in self.rows.select(F.hex(key_field.name)).collect()]
        in_list = ", ".join(
            f"string(X'{value}')" for value in sorted({*hex_keys} - {None})
        )
        predicate = (
            expr(f"`{key_field.name}` IN ({in_list})") if in_list else lit(False)
        )
        return (
            predicate | col(key_field.name).isNull() if None in hex_keys else predicate
        )


class KeyedTable:
    """A Parquet table partitioned into numbered segments in write order.

    A match is only updated for a few days. Updated rows move to the latest segments, so a load
    finds most of its keys there and leaves historical segments untouched. With hash bucketing,
    every load would touch every bucket, and innings have no date to partition by. A row's segment
    affects only the cost of an update, never its result. Files have Bloom filters on the first key
    column, so a small load reads no rows from segments that do not contain its keys.

    ``bookkeeping`` defines metadata columns for the jobs that maintain the table. They are stored
    after the declared columns and are null when missing from the input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        bookkeeping: StructType | None = None,
    ) -> None:
        self.spec = spec
        self._spark = spark
        self.schema = make_struct(spec.schema, bookkeeping or make_struct())
        options = {
            name.format(key=key): value
            for key in spec.key[:1]
            for name, value in _BLOOM_FILTER_OPTIONS.items()
        }
        self.folder = PartitionedFolder(
            spark,
            path,
            make_struct(self.schema, segment=INT),
            "segment",
            write_options=options,
        )

    def read(self) -> DataFrame:
        """Read the table's declared columns."""
        return self.folder.read().select(*self.spec.columns)

    def read_with_bookkeeping(self) -> DataFrame:
        """Read the table's declared and metadata columns."""
        return self.folder.read().drop("segment")

    def lookup(self, keys: LookupKeys) -> DataFrame:
        """Return the rows matching ``keys``, including metadata columns, reading only the relevant segments."""
        return keys.found_in(self.folder.read(self._segments_for(keys))).drop("segment")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table folder, including any metadata files. ``df`` must not read from this table."""
        self.folder.overwrite(
            self._placed(df, _history_segment(df.rdd.getNumPartitions()))
        )

    def rebuild(self, df: DataFrame, is_recent: Column | None = None) -> None:
        """Replace all rows, keeping the existing data until the new data is fully written.

        Rows matching ``is_recent`` are expected to change soon and are written to the latest segments.
        """
        segment = _history_segment(
            int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        if is_recent is not None:
            segment = when(is_recent, _recent_segment(HISTORY_SEGMENTS)).otherwise(
                segment
            )
        self.folder.recover()
        self.folder.merge(
            self.folder.partitions(), lambda _existing_df: self._placed(df, segment)
        )

    def update(
        self, keys: LookupKeys, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows matching ``keys`` with ``update_fn`` applied to them, leaving other rows unchanged.

        Only the affected segments are rewritten. A large load copies nearly all their unmatched rows
        without a shuffle, so shuffle size scales with the load rather than with the table.
        """
        affected_segments = self._segments_for(keys)
        existing_df = self.folder.read(affected_segments)
        candidates_df, passthrough_df = (
            split_by_bloom_filter(existing_df, keys.rows, keys.count)
            if keys.are_many
            else (existing_df, existing_df.limit(0))
        )
        updated_df = update_fn(semi_join(candidates_df, keys.rows).drop("segment"))
        unmatched_df = anti_join(candidates_df, keys.rows)
        # A shuffle join mixes segments across tasks; rebalance so each task does not write a small file per segment.
        unmatched_df = (
            unmatched_df.hint("rebalance", "segment")
            if len(affected_segments) > 2
            else unmatched_df
        )
        # Do not repartition updated rows: they share a segment, so the whole load would go to a single task.
        output_df = unmatched_df.unionByName(
            self._placed(updated_df, _recent_segment(affected_segments[-1]))
        )
        self.folder.rewrite(output_df.unionByName(passthrough_df), affected_segments)

    def _placed(self, df: DataFrame, segment: Column) -> DataFrame:
        if missing := {*self.spec.columns} - {name.lower() for name in df.columns}:
            raise ValueError(
                f"rows for {self.spec.name} lack the columns {sorted(missing)}"
            )
        return df.to(self.schema).withColumn("segment", segment)

    def _segments_for(self, keys: LookupKeys) -> list[int]:
        """Return the closed segments containing any of the keys, followed by the open segment."""
        self.folder.recover()
        segments = sorted(map(int, self.folder.partitions()))
        open_segment = self._open_segment(segments)
        return [
            *self._segments_holding(
                keys, [segment for segment in segments if segment < open_segment]
            ),
            open_segment,
        ]

    def _open_segment(self, segments: list[int]) -> int:
        if not segments:
            return 0
        size = files.size_in_bytes(
            self._spark, f"{self.folder.path}/segment={segments[-1]}"
        )
        return segments[-1] if size < OPEN_SEGMENT_BYTES else segments[-1] + 1

    def _segments_holding(self, keys: LookupKeys, segments: list[int]) -> list[int]:
        """Return the segments containing any of the keys. Scans only key columns and collects one ID per segment."""
        if not segments:
            return []
        segments_df = (
            keys.found_in(self.folder.read(segments).filter(keys.pushed))
            .select("segment")
            .distinct()
        )
        return [row.segment for row in segments_df.collect()]
