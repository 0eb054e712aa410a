"""Live views built from streaming aggregations over polls.

Each view keeps one small state row per output row, regardless of the number of polls. There is no
watermark, because a poll may arrive days late and still correct a published result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    least,
    lit,
    sequence,
    size,
    try_element_at,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stumpline.functions.results import final_result_type, extract_winner
from stumpline.functions.scores import ALL_OUT
from stumpline.models.feed import poll_validation_results
from stumpline.models.sightings import (
    FETCH_ORDER,
    explode_observed_innings,
    extract_observations,
)
from stumpline.operators.ranking import greatest_per_key, least_per_key
from stumpline.sources.warehouse import Warehouse
from stumpline.streaming.runner import start


@dataclass(frozen=True)
class LiveView:
    """A keyed streaming view that publishes new and updated rows after each micro-batch."""

    name: str
    key: tuple[str, ...]
    updates: Callable[[DataFrame], DataFrame]

    def start(
        self, warehouse: Warehouse, polls: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that writes to this view's change log."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            warehouse.changes(self.name).write(batch_df, batch_id)

        writer = (
            self.updates(polls)
            .writeStream.outputMode("update")
            .foreachBatch(publish_batch)
        )
        return start(writer, warehouse, self.name, every)

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest published row for each key."""
        return greatest_per_key(
            warehouse.changes(self.name).read(), self.key, ["load"]
        ).drop("load")


def _emit_first_or_latest(
    observations_df: DataFrame, key_cols: Sequence[str], latest: bool
) -> DataFrame:
    """Emit the first or latest observation per key, only in the micro-batch in which it arrived.

    Update mode emits every key present in a micro-batch. Tagging rows with the batch timestamp,
    which is stable across replays, distinguishes changed keys from unchanged ones.
    For duplicate polls, the one read first is kept.
    """
    batch_timestamp = unix_micros(current_timestamp())
    tiebreaker, select_per_key = (
        (-batch_timestamp, greatest_per_key)
        if latest
        else (batch_timestamp, least_per_key)
    )
    selected_df = select_per_key(
        observations_df.withColumn("_stamp", tiebreaker),
        key_cols,
        [*FETCH_ORDER, "_stamp"],
    )
    return selected_df.filter(col("_stamp") == tiebreaker)


def scoreboard(polls: DataFrame) -> DataFrame:
    """Return each match's status and current innings as of its latest observation."""
    current_innings = try_element_at("innings", lit(-1))
    states_df = extract_observations(polls).select(
        "match_id",
        *FETCH_ORDER,
        "status",
        "matchended",
        size("innings").alias("innings_count"),
        current_innings["team_name"].alias("batting_team"),
        *(current_innings[name].alias(name) for name in ("runs", "wickets", "overs")),
    )
    latest_df = _emit_first_or_latest(states_df, ["match_id"], latest=True)
    return latest_df.drop("poll_id", "_stamp").withColumnRenamed(
        "fetched_at", "updated_at"
    )


def result_alerts(polls: DataFrame) -> DataFrame:
    """Emit one alert per match, from the earliest observation that shows it as ended."""
    ended_df = (
        extract_observations(polls)
        .filter("matchended")
        .select("match_id", *FETCH_ORDER, "status")
    )
    return _emit_first_or_latest(ended_df, ["match_id"], latest=False).select(
        "match_id",
        col("fetched_at").alias("ended_seen_at"),
        "status",
        extract_winner("status").alias("winner"),
        final_result_type("status", lit(True)).alias("result_type"),
    )


def wicket_alerts(polls: DataFrame) -> DataFrame:
    """Emit one alert per wicket, with the score from the earliest observation that includes it."""
    key_cols = ["match_id", "batting_order", "wicket_no"]
    wicket_numbers = sequence(lit(1), least("wickets", lit(ALL_OUT)))
    innings_df = explode_observed_innings(extract_observations(polls)).filter(
        col("wickets") >= 1
    )
    wickets_df = innings_df.withColumn("wicket_no", explode(wicket_numbers)).select(
        *key_cols, *FETCH_ORDER, "runs", "overs"
    )
    return _emit_first_or_latest(wickets_df, key_cols, latest=False).select(
        *key_cols, col("fetched_at").alias("seen_at"), "runs", "overs"
    )


def failure_rates(polls: DataFrame) -> DataFrame:
    """Compute the poll rejection rate over 60-minute windows sliding every 30 minutes.

    Polls are deduplicated however far apart the duplicates arrive, so the state also holds every poll ID.
    """
    windowed = poll_validation_results(polls).groupBy(
        window("fetched_at", "60 minutes", "30 minutes")
    )
    counts_df = windowed.agg(
        count("*").alias("polls"), count_if(~col("is_valid")).alias("rejected")
    )
    failure_rate = (col("rejected") / col("polls")).alias("failure_share")
    return counts_df.select(
        col("window.start").alias("window_start"), "polls", "rejected", failure_rate
    )


SCOREBOARD = LiveView("scoreboard", ("match_id",), scoreboard)
RESULT_ALERTS = LiveView("result_alerts", ("match_id",), result_alerts)
WICKET_ALERTS = LiveView(
    "wicket_alerts", ("match_id", "batting_order", "wicket_no"), wicket_alerts
)
FAILURE_RATES = LiveView("failure_rates", ("window_start",), failure_rates)
VIEWS = (SCOREBOARD, RESULT_ALERTS, WICKET_ALERTS, FAILURE_RATES)
