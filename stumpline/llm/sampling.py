"""Select a bounded number of rows from a table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, shiftrightunsigned

from stumpline.operators.ranking import top_per_key
from stumpline.sources.scratch import materialize


def top_k_per_key(
    df: DataFrame,
    order_by: Sequence[Column],
    level: Column,
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, with their rank in ``place``. Scans ``df`` twice.

    A naive top-k would send ``k`` rows from every task to a single task. Instead, rows are first counted
    by ``level``, a coarse bucketing of the sort order, and only buckets containing top-k rows are sorted.
    """
    bucketed = df.withColumn("level", level)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        bucketed.groupBy(*keys, "level")
        .count()
        .withColumn("before", F.sum("count").over(preceding_window))
    )
    top_buckets = materialize(
        histogram.filter(coalesce("before", lit(0)) < k), "levels"
    )
    return top_per_key(
        bucketed.join(top_buckets, [*keys, "level"], "left_semi").drop("level"),
        keys,
        order_by,
        k,
    )


def sample_rows_by_hash(
    df: DataFrame, row_hash: Column, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Sample rows with `top_k_per_key`, ordered by the 64-bit ``row_hash``, independently of partitioning."""
    sort_key = shiftrightunsigned(row_hash, 1)
    return top_k_per_key(df, [sort_key], length(F.bin(sort_key)), k, keys)
