"""Incrementally update the venue and dashboard totals, reading only the match cards that changed.

A *change* is a card with a ``sign``: -1 for the old version, +1 for the new one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from stumpline.models.marts import COVERAGE_COUNTS, ADDITIVE_VENUE_METRICS, match_counts
from stumpline.models.quality import failures_per_value
from stumpline.schemas import DASHBOARD_MART, TEST_FAILURES, VALUE_COUNTS, VENUE_MART


def with_sign(df: DataFrame, sign: int) -> DataFrame:
    """Add a ``sign`` column that marks the rows as additions (+1) or retractions (-1)."""
    return df.withColumn("sign", lit(sign))


def apply_venue_deltas(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to `venue_totals`, dropping venues with no remaining matches.

    ``record_fell`` flags venues whose best innings was retracted without an equal or better
    replacement. Their best innings must be recomputed from all of their cards.
    """

    def best_where(condition: Column) -> Column:
        return F.min(when(condition, col("best_innings")))

    is_change = col("match_id").isNotNull()
    is_retraction = col("sign") < 0
    is_equal_or_better = (
        best_where(is_change & ~is_retraction) <= best_where(~is_change)
    ).eqNullSafe(True)
    combined = with_sign(totals, 1).unionByName(
        changes.withColumn("matches_played", lit(1)), allowMissingColumns=True
    )
    updated = combined.groupBy(*VENUE_MART.key).agg(
        *map(_signed_sum, ["matches_played", *ADDITIVE_VENUE_METRICS]),
        best_where(~is_retraction).alias("best_innings"),
        ((best_where(is_retraction) == best_where(~is_change)) & ~is_equal_or_better)
        .eqNullSafe(True)
        .alias("record_fell"),
    )
    return updated.filter(col("matches_played") > 0)


def compute_value_count_deltas(changes: DataFrame) -> DataFrame:
    """Return the net change in ``matches`` for each `VALUE_COUNTS` key, omitting zero deltas."""
    measure_structs = (
        struct(col(column).alias("value"), lit(measure).alias("measure"))
        for measure, column in COVERAGE_COUNTS.items()
    )
    deltas = changes.select(
        inline(array(*measure_structs)), col("sign").alias("matches")
    )
    return sum_value_counts(deltas.filter(col("value").isNotNull()))


def sum_value_counts(counts: DataFrame) -> DataFrame:
    """Sum ``matches`` per `VALUE_COUNTS` key, dropping keys that sum to zero."""
    return (
        counts.groupBy(*VALUE_COUNTS.key)
        .agg(F.sum("matches").alias("matches"))
        .filter(col("matches") != 0)
    )


def apply_dashboard_deltas(
    summary: DataFrame, changes: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Apply card changes and signed ``value_counts`` to the dashboard row and its `TEST_FAILURES`.

    ``summary`` holds the previous row, or is empty. ``changes`` must include all cards for each match id it contains.
    """
    by_match = changes.groupBy("match_id", "sign").agg(
        *match_counts(), *failures_per_value()
    )
    by_value = value_counts.select(
        "sign",
        *(when(col("measure") == name, 1).alias(name) for name in COVERAGE_COUNTS),
    )
    combined = by_match.unionByName(by_value, allowMissingColumns=True)
    combined = combined.unionByName(with_sign(summary, 1), allowMissingColumns=True)
    return combined.agg(
        *map(_signed_sum, [*DASHBOARD_MART.columns, *TEST_FAILURES.fieldNames()])
    )


def _signed_sum(name: str) -> Column:
    return coalesce(F.sum(col("sign") * col(name)), lit(0)).alias(name)
