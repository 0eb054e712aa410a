"""Match state as observed by each poll, preserving the history that daily overwrites discard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    inline_outer,
    max_by,
    struct,
    transform,
)

from stumpline.functions.scores import balls_bowled
from stumpline.models.feed import (
    innings_columns,
    group_listings_by_match,
    match_columns,
    parse_payloads,
)

# Poll ids are not assigned in fetch order; they are only a tiebreaker.
FETCH_ORDER = ("fetched_at", "poll_id")


def _typed_innings(score: Column) -> Column:
    typed = transform(
        score,
        lambda entry, i: struct(
            (i + 1).alias("batting_order"), *innings_columns(entry)
        ),
    )
    with_balls = transform(
        typed,
        lambda innings: innings.withField("balls", balls_bowled(innings["overs"])),
    )
    return coalesce(with_balls, array())


def extract_observations(polls: DataFrame) -> DataFrame:
    """Return one row per valid poll row and match, with the match's ``innings`` in batting order.

    If a payload lists a match twice, the last listing is used. Redelivered polls are not deduplicated,
    which suits streaming and first/last aggregates and avoids a shuffle.
    """
    poll_cols = ["poll_id", "feed_id", "fetched_at"]
    grouped = group_listings_by_match(
        parse_payloads(polls).filter("is_valid"), poll_cols
    )
    listing = col("listing")
    return grouped.select(
        *poll_cols, element_at("listings", -1).alias("listing")
    ).select(
        *poll_cols,
        *match_columns(listing),
        _typed_innings(listing["score"]).alias("innings")
    )


def distinct_observations(polls: DataFrame) -> DataFrame:
    """Return `extract_observations` deduplicated to one row per poll and match."""
    return extract_observations(polls).dropDuplicates(["poll_id", "match_id"])


def explode_observed_innings(observations: DataFrame) -> DataFrame:
    """Return one row per observation and innings, numbered by ``batting_order`` and with overs as ``balls``."""
    # inline_outer stops Spark from inferring a filter that would parse every innings a second time.
    exploded = observations.select(
        "poll_id", "fetched_at", "match_id", inline_outer("innings")
    )
    return exploded.filter(col("batting_order").isNotNull())


def last_observed_value(value: Column | str) -> Column:
    """Build an aggregate that returns the value from the group's latest observation, even if it is null."""
    return max_by(value, struct(*FETCH_ORDER))
