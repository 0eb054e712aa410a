"""Parse match results from free-text statuses."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    trim,
    when,
)

from stumpline.functions.text import contains_any

# Result labels, as displayed on the dashboard.
TIED = "Match Tied"
NO_RESULT = "No Result"
ABANDONED = "Abandoned"
COMPLETED = "Completed"
OUTDATED = "⚠️ LIVE STATUS OUTDATED"
LIVE = "Live"

# Prefix patterns for a lowercase winning margin, keyed by unit.
_MARGIN_PATTERNS = {
    "runs": r"^won by [0-9]{1,9} run",
    "wickets": r"^won by [0-9]{1,9} (wkt|wicket)",
    "innings": r"^won by an innings and [0-9]{1,9} run",
}


def extract_winner(status: Column | str) -> Column:
    """Return the winning team named in a status, or null if there is none.

    Super-over results are embedded in other text, as in ``Match tied (India won the Super Over)``,
    so in that case the name is taken from the letters and spaces directly before the phrase.
    """
    outright_winner = regexp_extract(status, r"(?is)^(.*?) won by ", 1)
    super_over_winner = regexp_substr(
        status, lit(r"(?i)(?<![a-z ])[a-z ]+(?= won the super over)")
    )
    return trim(
        when(contains_any(status, " won by "), outright_winner).when(
            contains_any(status, " won the super over"), super_over_winner
        )
    )


def extract_win_margin(status: Column | str) -> Column:
    """Return the status from ``won by`` onward, a fixed label for a super over, or null."""
    return when(
        contains_any(status, "won by"), regexp_extract(status, r"(?is)won by.*", 0)
    ).when(contains_any(status, "won the super over"), "Won the Super Over")


def final_result_type(status: Column | str, has_ended: Column) -> Column:
    """Return the result label of a finished match, or null if it is still open.

    The first matching rule applies, and keywords are matched as substrings. A win by "Northern Counties"
    is therefore labelled a tie; use `extract_winner` to check whether a match has a winner.
    """
    return (
        when(contains_any(status, "tie", "draw"), TIED)
        .when(contains_any(status, "no result", "no-result"), NO_RESULT)
        .when(contains_any(status, "abandoned"), ABANDONED)
        .when(
            contains_any(status, "won by", "won the super over") | has_ended, COMPLETED
        )
    )


def result_type(
    status: Column | str, has_ended: Column, match_date: Column, as_of: date
) -> Column:
    """Return the result label as of a given date. Open matches dated before ``as_of`` are labelled outdated."""
    return coalesce(
        final_result_type(status, has_ended),
        when(match_date < lit(as_of), OUTDATED),
        lit(LIVE),
    )


def margin_unit(margin: Column | str) -> Column:
    """Return ``runs``, ``wickets`` or ``innings`` for a numeric winning margin, otherwise null."""
    lowered = lower(margin)
    return coalesce(
        *(
            when(lowered.rlike(pattern), unit)
            for unit, pattern in _MARGIN_PATTERNS.items()
        )
    )


def margin_size(margin: Column | str) -> Column:
    """Extract the first number in a margin string. Its unit is given by `margin_unit`."""
    return regexp_substr(margin, lit("[0-9]+")).try_cast("int")
