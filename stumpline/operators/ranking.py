"""Deduplicate and rank rows per key without shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from stumpline.operators.joins import null_safe_join


def _extreme_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*key, *order)]
    aggregated = rows.groupBy(*key).agg(
        agg_fn(struct(*order, *other_cols)).alias("_row")
    )
    return aggregated.select(*key, "_row.*").select(*rows.columns)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the greatest row per key by ``order``, breaking ties on the other columns. Nulls sort lowest.

    With partial aggregation, each task shuffles at most one row per key. All columns are compared,
    so the result is deterministic regardless of row order or duplicates.
    """
    return _extreme_per_key(rows, key, order, F.max)


def least_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the least row per key, using the same ordering as `greatest_per_key`."""
    return _extreme_per_key(rows, key, order, F.min)


def top_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in the ``place`` column.

    Spark plans the row number filter as a window group limit before the shuffle, so each task
    emits at most ``limit`` rows per key, even for the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def with_rank(
    rows: DataFrame, key: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank within its key by descending ``value_col``. Ties share a rank, as in SQL ``RANK``.

    The window sorts only the distinct values of each key, so this suits counts and other
    low-cardinality values in groups of any size. ``rows`` is scanned twice.
    """
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy(desc(value_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (coalesce(F.sum("count").over(preceding_window), lit(0)) + 1).cast("int")
    return null_safe_join(
        rows,
        rows.groupBy(*key, value_col)
        .count()
        .select(*key, value_col, rank.alias(rank_col)),
        [*key, value_col],
    )
