"""Warn about live matches whose feed state has not changed for hours.

A late poll can split a match's final stretch (its latest run of unchanged state) at any point, so all its
observations must be retained. They are stored as table rows, since a stalled feed would make a single
state value grow without bound.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_compact, col, desc, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.dates import elapsed
from stumpline.functions.text import contains_any
from stumpline.models.sightings import (
    FETCH_ORDER,
    last_observed_value,
    extract_observations,
)
from stumpline.operators.joins import null_safe_join, diff_rows
from stumpline.operators.ranking import greatest_per_key, top_per_key
from stumpline.schemas import BOOLEAN, LONG, TEXT, UTC_TIMESTAMP, TableSpec, make_struct
from stumpline.sources.folders import load_by_name
from stumpline.sources.scratch import Scratch
from stumpline.sources.tables import KeyedTable, LookupKeys
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming.runner import start

NAME = "stalled_matches"
STALL_MINUTES = 120

_STATE_COLUMNS = ("status", "total_runs")
_FINAL_STRETCHES = TableSpec(
    name="final_stretches",
    schema=make_struct(
        match_id=TEXT,
        fetched_at=UTC_TIMESTAMP,
        poll_id=LONG,
        status=TEXT,
        total_runs=LONG,
        in_play=BOOLEAN,
    ),
    key=("match_id",),
)
_WARNING_SCHEMA = make_struct(
    match_id=TEXT,
    status=TEXT,
    total_runs=LONG,
    unchanged_since=UTC_TIMESTAMP,
    last_seen_at=UTC_TIMESTAMP,
)


def extract_match_states(polls: DataFrame) -> DataFrame:
    """Return each observation's status, total runs, and whether play is expected to be in progress."""
    total_runs = aggregate(
        array_compact("innings.runs"), lit(0).cast("long"), lambda acc, runs: acc + runs
    )
    is_play_stopped = col("matchended").eqNullSafe(True) | contains_any(
        "status", "stumps"
    ).eqNullSafe(True)
    return extract_observations(polls).select(
        "match_id",
        *FETCH_ORDER,
        "status",
        total_runs.alias("total_runs"),
        (col("matchstarted") & ~is_play_stopped).alias("in_play"),
    )


def _fetch_order_key() -> Column:
    return struct(*FETCH_ORDER)


def get_final_stretches(states_df: DataFrame) -> DataFrame:
    """Return each match's observations starting from the last one that differs from its current state.

    ``in_final_stretch`` is false for that boundary observation and true for later ones. No late poll
    can make earlier observations relevant again. Observations with the same timestamp and state are
    deduplicated to the last one, which keeps the result small for high-volume feeds.
    """
    deduplicated_df = greatest_per_key(
        states_df, ["match_id", "fetched_at", *_STATE_COLUMNS], ["poll_id"]
    )
    last_by_state_df = states_df.groupBy("match_id", *_STATE_COLUMNS).agg(
        F.max(_fetch_order_key()).alias("_break")
    )
    boundaries_df = top_per_key(
        last_by_state_df, ["match_id"], [desc("_break")], 2
    ).filter(col("place") == 2)
    return (
        null_safe_join(
            deduplicated_df,
            boundaries_df.select("match_id", "_break"),
            ["match_id"],
            "left",
        )
        .filter(col("_break").isNull() | (_fetch_order_key() >= col("_break")))
        .select(
            *states_df.columns,
            (~_fetch_order_key().eqNullSafe(col("_break"))).alias("in_final_stretch"),
        )
    )


def find_stalled_matches(
    stretches_df: DataFrame, minutes: int = STALL_MINUTES
) -> DataFrame:
    """Return the in-play matches whose state has been unchanged for at least ``minutes``."""
    grouped = stretches_df.filter("in_final_stretch").groupBy(
        "match_id", *_STATE_COLUMNS
    )
    intervals_df = grouped.agg(
        F.min("fetched_at").alias("unchanged_since"),
        F.max("fetched_at").alias("last_seen_at"),
        last_observed_value("in_play").alias("in_play"),
    )
    meets_threshold = elapsed("MINUTE", "unchanged_since", "last_seen_at") >= minutes
    return intervals_df.filter(col("in_play") & meets_threshold).drop("in_play")


def get_open_warnings(warehouse: Warehouse) -> DataFrame:
    """Return the published warnings that have not been cleared."""
    events_df = load_by_name(
        warehouse.spark,
        warehouse.changes(NAME).path,
        make_struct(_WARNING_SCHEMA, change_type=TEXT, load=LONG),
    )
    latest_df = greatest_per_key(events_df, ["match_id"], ["load"])
    return latest_df.filter(col("change_type") != "delete").select(
        *_WARNING_SCHEMA.fieldNames()
    )


def start_stall_watch(
    warehouse: Warehouse,
    polls: DataFrame,
    every: str | None = None,
    minutes: int = STALL_MINUTES,
) -> StreamingQuery:
    """Publish the warnings raised (``insert``), extended or cleared (``delete``) by each micro-batch.

    Open warnings are derived from the state table, so a micro-batch reads state only for its own matches.
    """
    state_path = warehouse.path(f"state/{_FINAL_STRETCHES.name}")
    state_table = KeyedTable(
        warehouse.spark,
        state_path,
        _FINAL_STRETCHES,
        make_struct(in_final_stretch=BOOLEAN),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            incoming_df = scratch.save(extract_match_states(batch_df), "arrived")
            match_ids = LookupKeys(
                scratch.save(incoming_df.select("match_id").distinct(), "match_ids")
            )
            previous_df = state_table.lookup(match_ids)
            updated_df = scratch.save(
                get_final_stretches(
                    previous_df.select(*_FINAL_STRETCHES.columns).unionByName(
                        incoming_df
                    )
                ),
                "tails",
            )
            # A replayed batch finds its state already saved and yields an empty diff, so keep the first write.
            changes_df = diff_rows(
                find_stalled_matches(previous_df, minutes),
                find_stalled_matches(updated_df, minutes),
                ["match_id"],
            )
            warehouse.changes(NAME).write_once(changes_df, batch_id)
            state_table.update(match_ids, lambda _existing_df: updated_df)

    return start(polls.writeStream.foreachBatch(process_batch), warehouse, NAME, every)
