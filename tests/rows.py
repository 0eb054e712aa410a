"""Test data builders and result collection helpers. All matches, teams and scores are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stumpline.schemas import DATE, MATCHES, POLL, SCORES, TableSpec, make_struct

NOON = datetime(2026, 7, 2, 12)


def july(day: int) -> date:
    return date(2026, 7, day)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def match(match_id: str, start: datetime | None = NOON, **values) -> dict:
    defaults = {
        "team_1": "Ashby",
        "team_2": "Brill",
        "matchtype": "t20",
        "venue_name": "Mill Field",
        "city": "Leeds",
    }
    return {
        **defaults,
        "match_id": match_id,
        "datetimegmt": start,
        "fetch_date": start and start.date(),
        **values,
    }


def make_won_match(
    match_id: str, winner: str, loser: str, start: datetime | None = NOON, **values
) -> dict:
    return match(
        match_id,
        start,
        team_1=winner,
        team_2=loser,
        status=f"{winner} won by 5 wkts",
        **values,
    )


def innings(
    match_id: str, order: int, team: str | None, runs, wickets=5, overs=20.0, **values
) -> dict:
    return {
        **dict(
            zip(
                SCORES.columns,
                (match_id, order, team, runs, wickets, overs),
                strict=True,
            )
        ),
        **values,
    }


def make_matches_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, MATCHES.schema, rows)


def make_scores_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, SCORES.schema, rows)


def make_staged_df(spark: SparkSession, spec: TableSpec, *rows: dict) -> DataFrame:
    return make_df(spark, make_struct(spec.schema, run_date=DATE), rows)


def listing(match_id: str | None, *score: tuple, **values) -> dict:
    """Build a match listing in the feed's format. Each innings is a (label, runs, wickets, overs) tuple."""
    entries = [
        dict(zip(("inning", "r", "w", "o"), entry, strict=True)) for entry in score
    ]
    defaults = {
        "teams": ["Ashby", "Brill"],
        "matchType": "t20",
        "dateTimeGMT": NOON.isoformat(),
        "matchStarted": True,
    }
    return {**defaults, "id": match_id, "score": entries, **values}


def payload(*listings: dict | None) -> str:
    return json.dumps({"status": "success", "data": listings}, indent=2)


def poll(
    poll_id: int, offset_minutes: float, body: str | None, feed_id: int = 1
) -> dict:
    """Build a poll record fetched `offset_minutes` after `NOON`."""
    fetched_at = NOON + timedelta(minutes=offset_minutes)
    return {
        "poll_id": poll_id,
        "feed_id": feed_id,
        "fetched_at": fetched_at,
        "arrived_at": fetched_at,
        "payload": body,
    }


def make_polls_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, POLL, rows)


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_as_dicts(df.select(*columns or df.columns))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Return rows as a multiset, rounding floats to nine decimal places so summation order does not matter."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
