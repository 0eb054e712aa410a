"""The staging model: one current row per match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from stumpline.functions.dates import DEFAULT_TIME_ZONE, local_date, local_time
from stumpline.operators.ranking import greatest_per_key
from stumpline.schemas import MATCHES


def start_date_sort_key() -> Column:
    """Return a sort key that orders a match's rows by start date, treating null as the latest."""
    return struct(col("fetch_date").isNull().alias("undated"), "fetch_date")


def get_latest_match_rows(matches: DataFrame) -> DataFrame:
    """Return each match's base-table row with the latest start date, breaking ties by the greatest row.

    A match that was rescheduled to an earlier date therefore keeps its stale row.
    """
    ranked = matches.select(
        *MATCHES.columns, start_date_sort_key().alias("_start_rank")
    )
    return greatest_per_key(ranked, ["match_id"], ["_start_rank"]).drop("_start_rank")


def stage_matches(matches: DataFrame, time_zone: str = DEFAULT_TIME_ZONE) -> DataFrame:
    """Return each match's current row, with its start as ``match_date`` and ``match_time`` in ``time_zone``."""
    return get_latest_match_rows(matches).select(
        "match_id",
        "team_1",
        "team_2",
        "match_name",
        "matchtype",
        "status",
        local_date("datetimegmt", time_zone).alias("match_date"),
        local_time("datetimegmt", time_zone).alias("match_time"),
        "venue_name",
        "city",
        "matchstarted",
        "matchended",
        "fetch_date",
    )
