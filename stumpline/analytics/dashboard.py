"""Additional dashboard views: calendars, drill-downs, history and open matches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from stumpline.functions.dates import local_date, local_time, month_label
from stumpline.functions.results import LIVE, OUTDATED, final_result_type
from stumpline.functions.scores import match_format
from stumpline.models.locations import with_country
from stumpline.models.marts import COVERAGE_COUNTS, RESULT_COUNTS, match_counts
from stumpline.models.staging import get_latest_match_rows, start_date_sort_key
from stumpline.operators.merging import exceeds_length_limit
from stumpline.schemas import DASHBOARD_MART, MATCHES

_OPEN_MATCHES = """
    SELECT m.match_id, m.match_name, m.status, m.match_date, m.team_1_score, m.team_2_score, m.current_overs,
           CASE WHEN m.result_type = :outdated THEN datediff(:as_of, m.match_date) END AS days_overdue,
           v.country, v.flag_code, v.avg_innings_1_score
    FROM mart_matches m
    JOIN mart_venue_stats v ON m.venue_name <=> v.venue_name AND m.city <=> v.city
    WHERE m.result_type IN (:live, :outdated)
"""

_MIN_LOAD_DATE = "0001-01-01"


def get_open_matches(spark: SparkSession, as_of: date) -> DataFrame:
    """Query the published marts for unfinished matches and their venue details."""
    return spark.sql(
        _OPEN_MATCHES, args={"as_of": as_of, "live": LIVE, "outdated": OUTDATED}
    )


def build_match_calendar(matches: DataFrame, time_zone: str) -> DataFrame:
    """Return the match count, first and last start times, and venue count per local date in ``time_zone``."""
    scheduled_matches = get_latest_match_rows(matches).filter(
        col("datetimegmt").isNotNull()
    )
    return scheduled_matches.groupBy(
        local_date("datetimegmt", time_zone).alias("local_date")
    ).agg(
        count("*").alias("matches"),
        F.min(local_time("datetimegmt", time_zone)).alias("first_start"),
        F.max(local_time("datetimegmt", time_zone)).alias("last_start"),
        count_distinct("venue_name").alias("venues"),
    )


def build_results_cube(facts: DataFrame, geography: DataFrame) -> DataFrame:
    """Build a cube of match counts and exact distinct venue counts by country, format and month.

    Matches are pre-aggregated by venue so the cube expands aggregate rows rather than individual matches.
    """
    venue_counts = facts.groupBy(
        "city",
        "venue_name",
        match_format("matchtype").alias("format"),
        month_label("match_date").alias("match_month"),
    ).agg(*match_counts())
    return (
        with_country(venue_counts, geography)
        .cube("country", "format", "match_month")
        .agg(
            *(F.sum(name).alias(name) for name in ("total_matches", *RESULT_COUNTS)),
            count_distinct("venue_name").alias("venues_registered"),
        )
    )


def summarize_by_load_day(matches: DataFrame, staged_matches: DataFrame) -> DataFrame:
    """Return a snapshot of the dashboard metrics after each daily load, using the load date as ``as_of``.

    To avoid rebuilding the table for each day, each match version emits a +1 delta when it becomes
    current and a -1 delta when it no longer applies. Snapshots are running totals of these deltas.
    """
    delta = col("step")
    deltas = _compute_count_deltas(_get_match_versions(matches, staged_matches))
    deltas = deltas.groupBy("measure", "value", "day").agg(F.sum(delta).alias("step"))
    # A city, venue or format adds one to its distinct count while at least one match references it.
    ref_count = F.sum(delta).over(Window.partitionBy("measure", "value").orderBy("day"))
    distinct_delta = (ref_count > 0).cast("long") - (ref_count - delta > 0).cast("long")
    changes = deltas.select(
        "day",
        "measure",
        when(col("value").isNull(), delta).otherwise(distinct_delta).alias("change"),
    )

    def sum_changes(measure: str) -> Column:
        return F.sum(when(col("measure") == measure, col("change")).otherwise(0)).alias(
            measure
        )

    load_days = staged_matches.select(
        col("run_date").alias("day"), "run_date"
    ).distinct()
    daily_changes = (
        changes.unionByName(load_days, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.max("run_date").alias("run_date"),
            *map(sum_changes, DASHBOARD_MART.columns),
        )
    )
    # An unpartitioned window is safe because the data is already aggregated to one row per day.
    running_window = Window.orderBy("day")
    totals = daily_changes.select(
        "run_date",
        *(
            F.sum(name).over(running_window).alias(name)
            for name in DASHBOARD_MART.columns
        ),
    )
    return totals.filter(col("run_date").isNotNull())


def _get_match_versions(matches: DataFrame, staged_matches: DataFrame) -> DataFrame:
    """Return the version history of each match's staging row.

    Each version is valid from its load date (``since``) to the next load containing the match (``until``).
    """
    baseline = matches.select(
        *MATCHES.columns, lit(_MIN_LOAD_DATE).cast("date").alias("run_date")
    )
    updates = staged_matches.filter(~exceeds_length_limit(MATCHES)).select(
        *baseline.columns
    )
    candidate = struct(
        start_date_sort_key().alias("start_rank"), "run_date", *MATCHES.values
    )
    daily_candidates = (
        baseline.union(updates)
        .groupBy("match_id", "run_date")
        .agg(F.max(candidate).alias("candidate"))
    )
    match_window = Window.partitionBy("match_id").orderBy("run_date")
    return daily_candidates.select(
        col("run_date").alias("since"),
        lead("run_date").over(match_window).alias("until"),
        F.max("candidate").over(match_window).alias("current"),
    ).select("since", "until", "current.*")


def _compute_count_deltas(versions: DataFrame) -> DataFrame:
    """Convert match versions to delta rows of ``measure``, ``value``, ``day`` and ``step`` (+1 or -1).

    ``value`` is only set for distinct-count measures.
    """
    valid_from = col("since")
    valid_to = col("until")
    label = col("label")

    def build_interval(
        measure: str, condition: Column, end: Column, value: Column | None = None
    ) -> Column:
        value_col = lit(None).cast("string") if value is None else value
        return when(
            condition,
            struct(
                lit(measure).alias("measure"),
                value_col.alias("value"),
                end.alias("end"),
            ),
        )

    result_valid_to = when(
        label == LIVE, least(valid_to, date_add(local_date("datetimegmt"), 1))
    ).otherwise(valid_to)
    intervals = array(
        build_interval("total_matches", lit(True), valid_to),
        *(
            build_interval(name, label.isin(*labels), result_valid_to)
            for name, labels in RESULT_COUNTS.items()
        ),
        *(
            build_interval(name, col(column).isNotNull(), valid_to, col(column))
            for name, column in COVERAGE_COUNTS.items()
        ),
    )
    boundary_deltas = array(
        struct(valid_from.alias("day"), lit(1).alias("step")),
        struct(col("end").alias("day"), lit(-1).alias("step")),
    )
    return (
        versions.withColumn(
            "label", coalesce(final_result_type("status", col("matchended")), lit(LIVE))
        )
        .select(valid_from, inline(intervals))
        .filter(
            col("measure").isNotNull()
            & (col("end").isNull() | (valid_from < col("end")))
        )
        .select("measure", "value", inline(boundary_deltas))
        .filter(col("day").isNotNull())
    )
