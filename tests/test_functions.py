"""Table-driven tests for column expressions. All statuses and scores are synthetic."""

from datetime import date, datetime

from pyspark.sql.functions import col, floor, format_string

from stumpline.functions import dates, results, scores, text
from stumpline.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    TEXT,
    UTC_TIMESTAMP,
    make_struct,
)
from tests.rows import make_df, july, collect_as_dicts


def assert_expression_results(spark, schema, cases, *expressions):
    """Check the expressions against each case, a tuple of input values followed by expected outputs."""
    input_df = make_df(
        spark, schema, (dict(zip(schema.fieldNames(), case)) for case in cases)
    )
    output_columns = (
        expression.alias(f"output_{i}") for i, expression in enumerate(expressions)
    )
    assert [
        tuple(row.values())
        for row in collect_as_dicts(input_df.select("*", *output_columns))
    ] == cases


def test_extracts_winner_and_margin(spark):
    cases = [
        ("India won by 5 wkts", "India", "won by 5 wkts"),
        (" INDIA WON BY 7 RUNS (DLS method)", "INDIA", "WON BY 7 RUNS (DLS method)"),
        ("A won by 1 run\nB won by default", "A", "won by 1 run\nB won by default"),
        ("Won by default", None, "Won by default"),
        (" won by 5 runs", "", "won by 5 runs"),
        ("Match tied (India won the Super Over)", "India", "Won the Super Over"),
        ("India U19 won the Super Over", None, "Won the Super Over"),
        ("St. Kitts won the Super Over", "Kitts", "Won the Super Over"),
        ("Match drawn", None, None),
        (None, None, None),
    ]
    assert_expression_results(
        spark,
        make_struct(status=TEXT),
        cases,
        results.extract_winner("status"),
        results.extract_win_margin("status"),
    )


def test_result_type_uses_first_matching_rule(spark):
    cases = [
        ("Northern Counties won by 5 runs", True, july(1), "Match Tied"),
        ("Match drawn", True, july(1), "Match Tied"),
        ("Match abandoned, no result", True, july(1), "No Result"),
        ("No-result", None, None, "No Result"),
        ("ABANDONED", True, july(1), "Abandoned"),
        ("India won the Super Over", False, july(1), "Completed"),
        (None, True, july(1), "Completed"),
        ("Day 2: Stumps", False, july(1), "⚠️ LIVE STATUS OUTDATED"),
        ("Day 2: Stumps", None, july(1), "⚠️ LIVE STATUS OUTDATED"),
        ("India opt to bat", False, july(2), "Live"),
        ("Match not started", False, july(9), "Live"),
        (None, None, None, "Live"),
    ]
    label = results.result_type("status", col("ended"), col("day"), july(2))
    assert_expression_results(
        spark, make_struct(status=TEXT, ended=BOOLEAN, day=DATE), cases, label
    )


def test_parses_margin_unit_and_size(spark):
    cases = [
        ("Won by 1 run (revised to 18 overs)", "runs", 1),
        ("won by 10 wkts", "wickets", 10),
        ("won by an innings and 42 runs", "innings", 42),
        ("won by 12345678901 runs", None, None),
        ("Won by default", None, None),
    ]
    assert_expression_results(
        spark,
        make_struct(margin=TEXT),
        cases,
        results.margin_unit("margin"),
        results.margin_size("margin"),
    )


def test_parses_feed_timestamps_to_utc(spark):
    cases = [
        ("2026-07-02T18:29:59", datetime(2026, 7, 2, 18, 29, 59)),
        ("2026-03-08 02:30:00", datetime(2026, 3, 8, 2, 30)),
        ("2026-07-02T18:30:00.250Z", datetime(2026, 7, 2, 18, 30, 0, 250_000)),
        ("2026-07-03T00:00:00+05:30", datetime(2026, 7, 2, 18, 30)),
        ("2026-07-02T20:00-0400", datetime(2026, 7, 3)),
        ("2026-07-02T14:00", datetime(2026, 7, 2, 14)),
        ("2026-07-02", datetime(2026, 7, 2)),
        *(
            (invalid, None)
            for invalid in ("TBC", "14:00", "2026", "2026-02-30T10:00:00", "", None)
        ),
    ]
    assert_expression_results(
        spark, make_struct(start=TEXT), cases, dates.parse_utc_timestamp(col("start"))
    )


def test_ist_date_rolls_over_at_1830_utc(spark):
    cases = [
        (datetime(2026, 7, 2, 18, 29, 59), july(2), "23:59"),
        (datetime(2026, 7, 2, 18, 30), july(3), "00:00"),
        # This local time falls in the DST gap of the session time zone.
        (datetime(2026, 3, 7, 21), date(2026, 3, 8), "02:30"),
        (None, None, None),
    ]
    assert_expression_results(
        spark,
        make_struct(start=UTC_TIMESTAMP),
        cases,
        dates.local_date("start"),
        dates.local_time("start"),
    )


def test_parses_numbers_flags_and_dates_from_strings(spark):
    cases = [
        ("12.0", 12, 12.0, None, None),
        ("-12.7", -12, -12.7, None, None),
        ("1e12", None, 1e12, None, None),
        ("1", 1, 1.0, None, None),
        ("false", None, None, False, None),
        ("2026-07-02", None, None, None, july(2)),
        *(
            (invalid, None, None, None, None)
            for invalid in ("-", "NaN", "5d", "yes", "2026-07", "", None)
        ),
    ]
    parsers = (text.parse_count, text.parse_number, text.parse_flag, dates.parse_date)
    assert_expression_results(
        spark,
        make_struct(value=TEXT),
        cases,
        *(parse(col("value")) for parse in parsers),
    )


def test_score_formatting_and_metrics(spark):
    cases = [
        (181, 4, 19.4, "181/4", 181, 9.33, 118),
        (41, 1, 40.0, "41/1", 41, 1.03, 240),
        (0, 0, 0.0, "0/0", 0, None, 0),
        (60, None, 10.0, None, None, 6.0, 60),
        (-1, 2, -1.0, "-1/2", None, None, None),
        (None, 2, 0.8999999999999999, None, None, None, 8),
        (9, 0, 2.38, "9/0", 9, 3.78, 15),
    ]
    runs, wickets, overs = map(col, ("runs", "wickets", "overs"))
    display_columns = (
        scores.score_text(runs, wickets),
        scores.displayed_runs(runs, wickets),
        scores.run_rate(runs, overs),
    )
    assert_expression_results(
        spark,
        make_struct(runs=INT, wickets=INT, overs=DOUBLE),
        cases,
        *display_columns,
        scores.balls_bowled(overs),
    )


def test_ball_counts_round_trip_through_overs_notation(spark):
    overs = format_string("%d.%d", floor(col("id") / 6), col("id") % 6).cast("double")
    assert (
        spark.range(6000)
        .filter(~scores.balls_bowled(overs).eqNullSafe(col("id")))
        .isEmpty()
    )
