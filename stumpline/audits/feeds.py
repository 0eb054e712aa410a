"""Feed audits: daily health, outages and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    flatten,
    inline,
    lit,
    map_entries,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_add,
    transform,
    when,
)

from stumpline.functions.dates import elapsed, since_epoch
from stumpline.functions.payloads import (
    MATCH_ID_SCHEMA,
    FEED_INNINGS_SCHEMA,
    FEED_MATCH_SCHEMA,
    json_fields,
    json_items,
    json_members,
    json_type,
    mark_strings,
)
from stumpline.models.feed import parse_payloads
from stumpline.models.sightings import FETCH_ORDER
from stumpline.operators.stretches import collapse_runs

LATE_AFTER_MINUTES = 30

_INNINGS_PREFIX = "score."
READ_FIELDS = (
    *FEED_MATCH_SCHEMA.fieldNames(),
    *(_INNINGS_PREFIX + name for name in FEED_INNINGS_SCHEMA.fieldNames()),
)


def summarize_daily_health(validated_polls: DataFrame) -> DataFrame:
    """Summarize validation outcomes, late polls and the longest gap between usable polls per feed and day.

    Polls are pre-aggregated per second. This cannot hide a gap of a second or more, and it limits
    the window to 86,400 rows per feed and day regardless of polling frequency.
    """
    is_usable = col("listed").isNotNull()
    usable_at = when(is_usable, col("fetched_at"))
    count_conditions = {
        "polls": lit(True),
        "rejected": ~col("is_valid"),
        "without_data": col("is_valid") & ~is_usable,
        "usable": is_usable,
        "late_polls": col("arrived_at")
        > timestamp_add("MINUTE", lit(LATE_AFTER_MINUTES), "fetched_at"),
    }
    per_second = validated_polls.groupBy(
        "feed_id", "run_date", since_epoch("SECOND", "fetched_at").alias("second")
    ).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.min(usable_at).alias("first_usable_at"),
        F.max(usable_at).alias("last_usable_at"),
    )
    preceding_window = (
        Window.partitionBy("feed_id", "run_date")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = elapsed(
        "SECOND", F.max("last_usable_at").over(preceding_window), "first_usable_at"
    )
    return (
        per_second.withColumn("gap", coalesce(gap_seconds, when(col("usable") > 1, 0)))
        .groupBy("feed_id", "run_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.max("last_usable_at").alias("last_usable_at"),
            F.max("gap").alias("longest_gap_seconds"),
        )
    )


def find_outages(validated_polls: DataFrame, min_polls: int = 2) -> DataFrame:
    """Find runs of at least ``min_polls`` consecutive failures per feed, with the first reason and recovery time."""
    polls = validated_polls.select("feed_id", *FETCH_ORDER, "is_valid", "reason")
    poll_runs = collapse_runs(polls, ["feed_id"], FETCH_ORDER, ["is_valid"])
    return poll_runs.filter(
        ~col("is_valid") & (col("stretch_rows") >= min_polls)
    ).select(
        "feed_id",
        col("poll_id").alias("first_poll_id"),
        col("fetched_at").alias("started_at"),
        "reason",
        col("stretch_rows").alias("failed_polls"),
        col("next_start.fetched_at").alias("recovered_at"),
    )


def _extract_field_types(objects: Column, prefix: str) -> Column:
    """Return the name and JSON type of every field of every object in an array of marked JSON values."""

    def describe_fields(item: Column) -> Column:
        return transform(
            map_entries(json_members(item)),
            lambda entry: struct(
                concat(lit(prefix), entry["key"]).alias("field"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )

    return coalesce(
        flatten(array_compact(transform(objects, describe_fields))), array()
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Count match and innings fields by day and JSON type, and flag those that the clean job reads."""
    usable_documents = parse_payloads(documents, MATCH_ID_SCHEMA).filter(
        col("data").isNotNull()
    )
    listing = explode_outer(
        json_items(json_fields(mark_strings(col("payload")), "data")["data"])
    )
    innings = json_items(json_fields(col("listing"), "score")["score"])
    fields = concat(
        _extract_field_types(array("listing"), ""),
        _extract_field_types(innings, _INNINGS_PREFIX),
    )
    return (
        usable_documents.select("run_date", "feed_id", listing.alias("listing"))
        .select("run_date", "feed_id", inline(fields))
        .groupBy("run_date", "field", "json_type")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("feed_id").alias("documents"),
        )
        .withColumn("is_read", col("field").isin(*READ_FIELDS))
    )


def find_misnumbered_innings(match_snapshots: DataFrame) -> DataFrame:
    """Find innings whose label sort order differs from their batting order in the latest snapshot with a score."""
    scored_fetch_order = when(size("innings") > 0, struct(*FETCH_ORDER))
    latest = match_snapshots.groupBy("match_id").agg(
        max_by("innings", scored_fetch_order).alias("innings")
    )

    def to_sort_key(innings: Column) -> Column:
        return struct(
            *(
                innings[name].alias(name)
                for name in ("team_name", "batting_order", "runs")
            )
        )

    sorted_by_label = sort_array(transform("innings", to_sort_key))
    numbered = latest.select(
        "match_id", posexplode(sorted_by_label).alias("before", "entry")
    ).select(
        "match_id",
        "entry.batting_order",
        (col("before") + 1).alias("innings_order"),
        "entry.team_name",
        "entry.runs",
    )
    return numbered.filter(col("innings_order") != col("batting_order"))
