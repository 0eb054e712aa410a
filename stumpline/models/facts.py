"""Fact models: per-match results and the per-innings scorecard."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first

from stumpline.functions.results import result_type, extract_win_margin, extract_winner
from stumpline.functions.scores import innings_label, run_rate, score_text
from stumpline.operators.joins import null_safe_join
from stumpline.schemas import MATCH_MART


def result_type_as_of(as_of: date) -> Column:
    """Return the result type of a staged match or match card as of the given date."""
    return result_type("status", col("matchended"), col("match_date"), as_of)


def match_facts(staged: DataFrame, as_of: date) -> DataFrame:
    """Build match facts by parsing the winner, result type and win margin from each staged match's status."""
    facts = staged.withColumns(
        {
            "winner": extract_winner("status"),
            "result_type": result_type_as_of(as_of),
            "win_margin": extract_win_margin("status"),
        }
    )
    return facts.select(*(name for name in MATCH_MART.columns if name in facts.columns))


def with_scorecard_columns(scores: DataFrame) -> DataFrame:
    """Add the ``innings`` label, ``score`` text and ``run_rate`` to innings rows."""
    return scores.withColumns(
        {
            "innings": innings_label(col("innings_order")),
            "score": score_text(col("runs"), col("wickets")),
            "run_rate": run_rate(col("runs"), col("overs")),
        }
    )


def scorecard(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per stored innings of a match in ``facts``, sorted by date descending, nulls first."""
    match_cols = [
        "match_id",
        "match_name",
        "matchtype",
        "match_date",
        "match_time",
        "result_type",
        "status",
    ]
    innings = null_safe_join(
        with_scorecard_columns(scores), facts.select(*match_cols), ["match_id"]
    )
    # match_id is the last sort key so that matches sharing a name and date still spread across partitions.
    sort_cols = [
        desc_nulls_first("match_date"),
        asc_nulls_last("match_name"),
        "innings_order",
        "match_id",
    ]
    return innings.orderBy(*sort_cols).select(
        *match_cols, "team_name", "innings", "score", "overs", "run_rate"
    )
