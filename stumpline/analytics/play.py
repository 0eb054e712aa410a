"""Match progression across polls. Every function takes match sightings (per-poll observations of a match)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    trim,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from stumpline.functions.results import extract_winner
from stumpline.functions.scores import ALL_OUT, BALLS_PER_OVER, ball_limit, match_format
from stumpline.functions.text import name_key
from stumpline.models.sightings import (
    FETCH_ORDER,
    last_observed_value,
    explode_observed_innings,
)
from stumpline.operators.stretches import collapse_runs

_TOSS_STATUS = r"(?s)^(.*) opt to (bat|bowl)\z"


def build_status_history(observations: DataFrame) -> DataFrame:
    """Build each match's status history with validity intervals. The same status can recur."""
    intervals = collapse_runs(
        observations.select("match_id", *FETCH_ORDER, "status"),
        ["match_id"],
        FETCH_ORDER,
        ["status"],
    )
    return intervals.select(
        "match_id",
        col("stretch_no").cast("int").alias("spell_no"),
        "status",
        col("fetched_at").alias("valid_from"),
        col("next_start.fetched_at").alias("valid_to"),
        col("stretch_rows").alias("sightings"),
    )


def compute_innings_progress(observations: DataFrame) -> DataFrame:
    """Return each poll where an innings' score changed, with deltas and a ``went_back`` flag for decreases."""
    key_cols = ["match_id", "batting_order"]
    score_cols = ["runs", "wickets", "balls"]
    scores = (
        explode_observed_innings(observations)
        .select(*key_cols, "poll_id", "fetched_at", *score_cols)
        .dropna(subset=score_cols)
        .distinct()
    )
    delta_cols = {
        f"{name}_added": try_subtract(name, coalesce(f"previous_state.{name}", lit(0)))
        for name in score_cols
    }
    changes = collapse_runs(scores, key_cols, FETCH_ORDER, score_cols).withColumns(
        delta_cols
    )
    return changes.select(
        *scores.columns, *delta_cols, (least(*delta_cols) < 0).alias("went_back")
    )


def compute_chase_states(observations: DataFrame) -> DataFrame:
    """Return the state of each in-progress limited-overs chase at every poll.

    The state includes the target, runs needed, balls and wickets remaining, and required run rate.
    """
    first_innings = get("innings", 0)
    second_innings = get("innings", 1)
    target = try_add(first_innings["runs"], lit(1))
    is_chase = (
        (size("innings") == 2)
        & (first_innings["runs"] >= 0)
        & (second_innings["runs"] >= 0)
    )
    state = struct(
        target.alias("target"),
        (target - second_innings["runs"]).alias("runs_needed"),
        (ball_limit(col("format")) - second_innings["balls"]).alias("balls_left"),
        try_subtract(lit(ALL_OUT), second_innings["wickets"]).alias("wickets_left"),
    )
    in_progress = observations.withColumn("format", match_format("matchtype")).filter(
        ~col("matchended").eqNullSafe(True)
    )
    return (
        in_progress.select(
            "poll_id",
            "match_id",
            "fetched_at",
            "format",
            inline(when(is_chase, array(state))),
        )
        .filter(
            (col("runs_needed") > 0)
            & (col("balls_left") > 0)
            & (col("wickets_left") > 0)
        )
        .distinct()
        .withColumn(
            "required_rate",
            col("runs_needed") * float(BALLS_PER_OVER) / col("balls_left"),
        )
    )


def toss_outcomes(observations: DataFrame) -> DataFrame:
    """Compute the toss winner's match win rate by format and toss decision."""
    status = lower("status")
    toss = struct(
        *FETCH_ORDER,
        match_format("matchtype").alias("format"),
        regexp_extract(status, _TOSS_STATUS, 2).alias("decision"),
        trim(regexp_extract(status, _TOSS_STATUS, 1)).alias("side"),
    )
    is_toss_status = status.endswith(" opt to bat") | status.endswith(" opt to bowl")
    matches = observations.groupBy("match_id").agg(
        F.min(when(is_toss_status, toss)).alias("toss"),
        last_observed_value("status").alias("status"),
    )
    match_winner = nullif(name_key(extract_winner("status")), lit(""))
    return (
        matches.filter(col("toss").isNotNull())
        .groupBy("toss.format", "toss.decision")
        .agg(
            count("*").alias("matches"),
            count(match_winner).alias("decided"),
            count_if(match_winner == col("toss.side")).alias("toss_winner_won"),
        )
        .withColumn("win_share", try_divide("toss_winner_won", "decided"))
    )
