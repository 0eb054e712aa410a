"""Data quality checks for the staging model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from stumpline.functions.text import matching_labels
from stumpline.schemas import REQUIRED_COLUMNS


def failure_counts(
    df: DataFrame,
    unique_col: str = "match_id",
    required_cols: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Count the failures of every check in a single pass and return them as one row.

    ``repeated`` counts the non-null values of ``unique_col`` that occur more than once. Each
    ``null_<column>`` counts the rows in which that required column is null.
    """
    per_value = df.groupBy(unique_col).agg(
        *failures_per_value(unique_col, required_cols)
    )
    return per_value.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in per_value.columns[1:])
    )


def failures_per_value(
    unique_col: str = "match_id", required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> list[Column]:
    """Build aggregates for the contribution of one ``unique_col`` value to `failure_counts`."""
    null_counts = (
        count_if(col(name).isNull()).alias(f"null_{name}") for name in required_cols
    )
    return [(count(unique_col) > 1).cast("long").alias("repeated"), *null_counts]


def quality_report(
    counts: DataFrame,
    unique_col: str = "match_id",
    required_cols: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Unpivot a `failure_counts` row into one row per check, with ``failures`` and ``passed`` columns."""

    def build_result(check_name: str, column_name: str, count_col: str) -> Column:
        labels = lit(check_name).alias("check_name"), lit(column_name).alias(
            "column_name"
        )
        return struct(
            *labels,
            col(count_col).alias("failures"),
            (col(count_col) == 0).alias("passed"),
        )

    not_null_results = (
        build_result("not_null", name, f"null_{name}") for name in required_cols
    )
    return counts.select(
        inline(array(build_result("unique", unique_col, "repeated"), *not_null_results))
    )


def failing_rows(
    staged: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the matches that fail the not-null checks, with one row per match and null column."""
    null_cols = matching_labels({name: col(name).isNull() for name in required_cols})
    return staged.select(
        "match_id", explode(null_cols).alias("column_name"), "match_name", "status"
    )
