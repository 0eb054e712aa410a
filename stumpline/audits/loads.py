"""Daily load audits, computed from clean rows that include their ``run_date``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    last,
    length,
    lit,
    struct,
    when,
)

from stumpline.functions.dates import elapsed
from stumpline.operators.joins import semi_join, null_safe_join
from stumpline.operators.merging import exceeds_length_limit
from stumpline.schemas import DOCUMENT_KEY, TableSpec


def reconcile_load_totals(
    staged: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one row comparing the counts of rows read and rejected with those of rows and matches stored."""
    staged_counts = staged.agg(
        count("*").alias("rows_read"),
        count_if(exceeds_length_limit(spec)).alias("rows_refused"),
    )
    stored_counts = stored.agg(
        count("*").alias("rows_stored"),
        count_distinct("match_id").alias("matches_stored"),
    )
    combined = staged_counts.unionByName(stored_counts, allowMissingColumns=True)
    return combined.agg(*(F.sum(name).alias(name) for name in combined.columns))


def find_length_violations(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the count and maximum length of values over the length limit, per day, match and column."""
    lengths = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("max_length"),
            length(name).alias("length"),
        )
        for name, limit in spec.text_limits.items()
    ]
    return (
        staged.filter(exceeds_length_limit(spec))
        .select("run_date", "match_id", inline(array(*lengths)))
        .filter(col("length") > col("max_length"))
        .groupBy("run_date", "match_id", "column_name", "max_length")
        .agg(F.max("length").alias("longest"), count("*").alias("bad_rows"))
    )


def find_key_conflicts(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Find merge keys with conflicting rows on the same day. ``key_value`` is the second key column."""
    key_value = coalesce(col(spec.key[1]).cast("string"), lit("none")).alias(
        "key_value"
    )
    return (
        staged.groupBy("run_date", *spec.columns)
        .count()
        .groupBy("run_date", "match_id", key_value)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter(col("versions") > 1)
    )


def count_merge_changes(
    base: DataFrame, staged: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count each day's rows by merge outcome when daily loads are applied to a base table in order.

    Each row is ``refused`` for exceeding a length limit, ``superseded`` during deduplication by key and day,
    or selected and then ``inserted``, ``updated`` or ``unchanged``. No table is rewritten: the selected
    rows for each key, at most one per day, are compared with each other.
    """
    values = struct(*spec.values)
    daily = staged.groupBy(*spec.key, "run_date").agg(
        count("*").alias("rows"),
        count_if(exceeds_length_limit(spec)).alias("overlong"),
        F.max(when(~exceeds_length_limit(spec), values)).alias("winner"),
    )
    base_bounds = (
        semi_join(base, staged.select(*spec.key).distinct())
        .groupBy(*spec.key)
        .agg(F.min(values).alias("least"), F.max(values).alias("greatest"))
    )
    preceding_window = (
        Window.partitionBy(*spec.key)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = null_safe_join(
        daily.withColumn(
            "loaded", last("winner", ignorenulls=True).over(preceding_window)
        ),
        base_bounds,
        spec.key,
        "left",
    )

    def equals_stored(bound: str) -> Column:
        return col("winner") == coalesce("loaded", bound)

    change_type = (
        when(col("winner").isNull(), None)
        .when(coalesce("loaded", "least").isNull(), "inserted")
        .when(equals_stored("least") & equals_stored("greatest"), "unchanged")
        .otherwise("updated")
    )
    return history.groupBy("run_date").agg(
        F.sum("rows").alias("rows_read"),
        F.sum("overlong").alias("refused"),
        (F.sum("rows") - F.sum("overlong") - count("winner")).alias("superseded"),
        *(
            count_if(change_type == name).alias(name)
            for name in ("inserted", "updated", "unchanged")
        ),
    )


def find_rescheduled_matches(staged_matches: DataFrame) -> DataFrame:
    """Find changes in a match's start time between daily loads, ignoring loads without a start time.

    A move to an earlier UTC date sets ``leaves_stale_row``, because staging still shows the later date.
    The window processes one start time per match and day, regardless of how often the match is listed.
    """
    old_start = col("old_start")
    new_start = col("new_start")
    dated_matches = staged_matches.filter(col("datetimegmt").isNotNull())
    daily_starts = dated_matches.groupBy("match_id", "run_date").agg(
        F.max("datetimegmt").alias("new_start")
    )
    with_previous = daily_starts.withColumn(
        "old_start",
        lag(new_start).over(Window.partitionBy("match_id").orderBy("run_date")),
    )
    return with_previous.filter(old_start != new_start).select(
        "match_id",
        "run_date",
        old_start,
        new_start,
        elapsed("MINUTE", old_start, new_start).alias("shift_minutes"),
        (new_start.cast("date") < old_start.cast("date")).alias("leaves_stale_row"),
    )


def with_clean_counts(
    documents: DataFrame, matches: DataFrame, scores: DataFrame
) -> DataFrame:
    """Add ``match_rows``, ``innings_rows`` and ``total_runs`` from the clean rows for each document's feed and day."""
    combined = matches.select(*DOCUMENT_KEY, lit(1).alias("match_rows")).unionByName(
        scores.select(
            *DOCUMENT_KEY, lit(1).alias("innings_rows"), col("runs").alias("total_runs")
        ),
        allowMissingColumns=True,
    )
    count_columns = ["match_rows", "innings_rows", "total_runs"]
    totals = combined.groupBy(*DOCUMENT_KEY).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return documents.join(totals, DOCUMENT_KEY, "left").fillna(0, count_columns)


def reconcile_documents(
    documents: DataFrame, skipped: DataFrame, matches: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each document's size in ``characters``, its ``skipped`` flag and the totals from `with_clean_counts`."""
    document_sizes = documents.select(
        *DOCUMENT_KEY, length("payload").cast("long").alias("characters")
    )
    skipped_flags = skipped.select(*DOCUMENT_KEY, lit(True).alias("skipped")).distinct()
    return with_clean_counts(
        document_sizes.join(skipped_flags, DOCUMENT_KEY, "left").fillna(
            False, "skipped"
        ),
        matches,
        scores,
    )
