"""Gaps and islands over histories of any length."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

_BOUNDARY_BUCKET = -1


def collapse_runs(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    state: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Collapse each key's history into maximal runs of consecutive rows with the same state.

    ``order`` must be unique within a key; ``state`` uses null-safe equality. Returns the
    first row of each run, with four additional columns:

    * ``stretch_no``: the run's number within the key, starting at 1;
    * ``stretch_rows``: the number of rows in the run;
    * ``previous_state``: a struct with the previous run's state, null for the first run;
    * ``next_start``: a struct with the next run's first ``order`` values, null for the last run.

    A plain window would put a key's whole history into one task. Instead, the rows are range
    partitioned evenly, regardless of key boundaries. Each partition is collapsed independently,
    and only a key's first and last partial runs in each partition are merged across partitions. The
    result does not depend on the partition boundaries, and a retried task gets the same boundaries.
    """
    sort_cols = [desc(name) if descending else asc(name) for name in order]
    partition_window = Window.partitionBy(*key, "_slice").orderBy(*sort_cols)
    partitioned = rows.repartitionByRange(*key, *sort_cols).withColumns(
        {"_slice": spark_partition_id(), "_state": struct(*state)}
    )
    partial_runs = _collapse_slices(partitioned, partition_window, struct(*order))
    return (
        _merge_boundary_runs(partial_runs, key, sort_cols, struct(*order))
        .withColumn(
            "stretch_no",
            first("_lane_no").over(partition_window) + col("_piece_no") - 1,
        )
        .filter(_state_changed())
        .select(
            *rows.columns, "stretch_no", "stretch_rows", "previous_state", "next_start"
        )
    )


def _state_changed() -> Column:
    return ~col("_state").eqNullSafe(col("previous_state"))


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _collapse_slices(
    partitioned: DataFrame, partition_window: WindowSpec, start: Column
) -> DataFrame:
    """Return one row per partial run, the part of a run that lies within one range partition."""
    numbered = partitioned.withColumns(
        {
            "_row_no": row_number().over(partition_window),
            "_slice_rows": count("*").over(_with_unbounded_frame(partition_window)),
            "previous_state": lag("_state").over(partition_window),
        }
    )
    next_run_row_no = coalesce(
        lead("_row_no").over(partition_window), col("_slice_rows") + 1
    )
    return numbered.filter(_state_changed()).withColumns(
        {
            "_piece_no": row_number().over(partition_window),
            "_piece_rows": next_run_row_no - col("_row_no"),
            "next_start": lead(start).over(partition_window),
        }
    )


def _merge_boundary_runs(
    partial_runs: DataFrame,
    key: Sequence[str],
    sort_cols: Sequence[Column],
    start: Column,
) -> DataFrame:
    """Extend partial runs at a partition boundary with their continuations in the following partitions.

    Boundary runs share one bucket (``_lane``) per key, in which ``_lane_no`` is the key's cumulative run count.
    Interior runs are already complete and stay in their own partition's bucket.
    """
    is_first_in_partition = col("_piece_no") == 1
    is_boundary = is_first_in_partition | col("next_start").isNull()
    bucket_window = Window.partitionBy(*key, "_lane").orderBy(*sort_cols)
    run_window = _with_unbounded_frame(
        Window.partitionBy(*key, "_lane", "_lane_no").orderBy(*sort_cols)
    )
    new_run_count = when(is_first_in_partition, _state_changed().cast("int")).otherwise(
        col("_piece_no") - 1
    )
    return (
        partial_runs.withColumn(
            "_lane", when(is_boundary, _BOUNDARY_BUCKET).otherwise(col("_slice"))
        )
        .withColumns(
            {
                "previous_state": coalesce(
                    "previous_state", lag("_state").over(bucket_window)
                ),
                "next_start": coalesce("next_start", lead(start).over(bucket_window)),
            }
        )
        .withColumn("_lane_no", F.sum(new_run_count).over(bucket_window))
        .withColumns(
            {
                "stretch_rows": F.sum("_piece_rows").over(run_window),
                "next_start": last("next_start").over(run_window),
            }
        )
    )
