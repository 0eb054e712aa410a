"""Column expressions for scores, overs and match formats."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

from stumpline.functions.text import name_key

BALLS_PER_OVER = 6
ALL_OUT = 10

# Maximum balls per innings in each limited-overs format.
BALL_LIMITS = {"t10": 60, "t20": 120, "odi": 300}
UNKNOWN_FORMAT = "unknown"

# Scorecard headings by innings number.
INNINGS_LABELS = {
    1: "1st Innings",
    2: "2nd Innings",
    3: "3rd Innings",
    4: "4th Innings",
}


def _lookup(mapping: Mapping, key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), key
    )


def match_format(match_type: Column | str) -> Column:
    """Normalize the feed's match type to a grouping key, defaulting to ``unknown`` if it is null."""
    return coalesce(name_key(match_type), lit(UNKNOWN_FORMAT))


def ball_limit(format_name: Column) -> Column:
    """Return the maximum balls per innings, or null for formats without a limit."""
    return _lookup(BALL_LIMITS, format_name)


def is_limited_overs(format_name: Column) -> Column:
    """Check whether the format gives each team one innings of a fixed length."""
    return format_name.isin(*BALL_LIMITS)


def innings_label(innings_order: Column) -> Column:
    """Return the scorecard heading for innings 1 to 4, or null for any other number."""
    return _lookup(INNINGS_LABELS, innings_order)


def batting_side(label: Column | str) -> Column:
    """Extract the normalized team name from an innings label such as ``India Inning 1``."""
    return regexp_replace(name_key(label), r" inning [0-9]+\z", "")


def score_text(runs: Column, wickets: Column) -> Column:
    """Format a score such as ``250/4``, returning null if runs or wickets are null."""
    return concat(runs.cast("string"), lit("/"), wickets.cast("string"))


def displayed_runs(runs: Column, wickets: Column) -> Column:
    """Return the runs shown by `score_text`, or null for a missing score or a negative placeholder."""
    return when((runs >= 0) & wickets.isNotNull(), runs)


def run_rate(runs: Column, overs: Column) -> Column:
    """Compute runs per over to two decimal places. As on the scorecard, 19.4 overs is treated as the decimal 19.4."""
    return when(overs > 0, F.round(runs / overs, 2))


def balls_bowled(overs: Column) -> Column:
    """Convert overs in cricket notation to balls (19.4 becomes 118). Return null for null or negative overs."""
    scaled = (overs * 10).try_cast("int")
    # Floating-point multiplication can round up to the next integer when overs is just below a multiple of 0.1.
    tenths = when(scaled / 10 > overs, scaled - 1).otherwise(scaled)
    return when(overs >= 0, (tenths / 10).cast("int") * BALLS_PER_OVER + tenths % 10)
