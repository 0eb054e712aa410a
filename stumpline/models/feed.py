"""Parse feed payloads into validation results, match rows and innings rows.

Each parsing step operates on a single payload, so it needs no shuffle and also supports streaming.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stumpline.functions.dates import local_date, parse_date, parse_utc_timestamp
from stumpline.functions.payloads import (
    MATCH_ID_SCHEMA,
    FEED_MATCH_SCHEMA,
    parse_envelope,
    extract_response,
)
from stumpline.functions.text import parse_count, parse_flag, parse_number
from stumpline.schemas import MATCHES, SCORES, TableSpec

REASON_MALFORMED_JSON = "malformed JSON"
REASON_UNKNOWN_ERROR = "Unknown feed error"
REASON_NO_DATA = "no data array"


@cache
def _build_parse_expressions(listing: StructType) -> tuple[Column, Column]:
    """Build the envelope and response expressions. Cached because building them takes hundreds of JVM calls."""
    payload = col("payload")
    # The explode blocks predicate pushdown, which would duplicate the parse in downstream filters.
    return parse_envelope(payload, listing), explode(
        array(extract_response(col("_frame"), payload, listing))
    )


def parse_payloads(
    responses: DataFrame, listing: StructType = FEED_MATCH_SCHEMA
) -> DataFrame:
    """Parse the ``payload`` column once and add ``is_valid``, ``reason`` and ``data``.

    A payload is invalid if it is not a well-formed JSON object, if its status is exactly
    ``failure``, or if it has an ``error`` key, even a null one; ``reason`` then gives the cause.
    Regardless of validity, ``data`` holds the array of matches with schema ``listing``, or null if absent.
    """
    envelope_expr, response_expr = _build_parse_expressions(listing)
    parsed = responses.withColumn("_frame", envelope_expr).withColumn(
        "_response", response_expr
    )
    response = col("_response")
    failed = response["status"].eqNullSafe("failure") | response["has_error"]
    failure_reason = coalesce(response["reason"], lit(REASON_UNKNOWN_ERROR))
    return parsed.select(
        *responses.columns,
        (response.isNotNull() & ~failed).alias("is_valid"),
        when(response.isNull(), REASON_MALFORMED_JSON)
        .when(failed, failure_reason)
        .alias("reason"),
        response["data"].alias("data"),
    )


def parse_polls(polls: DataFrame, listing: StructType = FEED_MATCH_SCHEMA) -> DataFrame:
    """Apply `parse_payloads` to polls and add ``run_date``, the local date on which they were fetched."""
    return parse_payloads(polls, listing).withColumn(
        "run_date", local_date("fetched_at")
    )


def poll_validation_results(polls: DataFrame) -> DataFrame:
    """Return one validation result per distinct poll, with the match count in ``listed`` for usable polls."""
    match_count = when(col("is_valid"), array_size("data"))
    results = parse_polls(polls, MATCH_ID_SCHEMA).withColumn("listed", match_count)
    return results.drop("payload", "data").dropDuplicates(["poll_id"])


def skipped_documents_report(documents: DataFrame, is_usable: Column) -> DataFrame:
    """Return the unusable parsed documents with the reason each was skipped."""
    reason = coalesce("reason", lit(REASON_NO_DATA))
    return documents.filter(~is_usable).select(
        "feed_id", "run_date", reason.alias("reason")
    )


def match_columns(listing: Column) -> list[Column]:
    """Map one element of ``data`` to the base table's columns. Missing or unparseable values become null.

    Despite its name, ``fetch_date`` is the UTC start date of the match.
    """
    start = parse_utc_timestamp(listing["dateTimeGMT"])
    return [
        listing["id"].alias("match_id"),
        get(listing["teams"], 0).alias("team_1"),
        get(listing["teams"], 1).alias("team_2"),
        listing["name"].alias("match_name"),
        listing["matchType"].alias("matchtype"),
        listing["status"].alias("status"),
        parse_date(listing["date"]).alias("match_date"),
        listing["venue"].alias("venue_name"),
        listing["city"].alias("city"),
        start.alias("datetimegmt"),
        parse_flag(listing["matchStarted"]).alias("matchstarted"),
        parse_flag(listing["matchEnded"]).alias("matchended"),
        start.cast("date").alias("fetch_date"),
    ]


def innings_columns(entry: Column) -> list[Column]:
    """Map one element of a match's ``score`` array to typed columns."""
    return [
        entry["inning"].alias("team_name"),
        parse_count(entry["r"]).alias("runs"),
        parse_count(entry["w"]).alias("wickets"),
        parse_number(entry["o"]).alias("overs"),
    ]


def group_listings_by_match(documents: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per parsed document and ``match_id``, with all ``listings`` for that id.

    Listings keep their order from ``data``. Grouping is done by sorting the ids within each
    document, which scales to very large documents.
    """
    index, ends = col("_index"), col("_ends")
    entries = transform(
        "data", lambda listing, i: struct(listing["id"].alias("id"), i.alias("at"))
    )
    sorted_entries = sort_array(
        F.filter(entries, lambda entry: entry["id"].isNotNull())
    )

    def get_group_end(entry: Column, i: Column) -> Column:
        return when(~entry["id"].eqNullSafe(get(index, i + 1)["id"]), i + 1)

    def get_group_listings(end: Column, i: Column) -> Column:
        start = coalesce(get(ends, i - 1), lit(0))
        return transform(
            sequence(start, end - 1), lambda pos: get("data", get(index, pos)["at"])
        )

    return (
        documents.select(*carry, "data", sorted_entries.alias("_index"))
        .withColumn("_ends", array_compact(transform(index, get_group_end)))
        .select(*carry, explode(transform(ends, get_group_listings)).alias("listings"))
        .withColumn("match_id", get("listings", 0)["id"])
    )


def match_rows(documents: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one typed row per listing with an id, with the ``carry`` columns and its ``position`` in ``data``."""
    exploded = documents.select(*carry, posexplode("data").alias("position", "listing"))
    return exploded.filter(col("listing.id").isNotNull()).select(
        *carry, "position", *match_columns(col("listing"))
    )


def innings_rows(documents: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one typed row per innings, with the ``carry`` columns and its ``position`` within the match.

    ``innings_order`` numbers a match's innings within one document by label (nulls first), not by
    batting order. A match that is listed twice produces duplicate innings.
    """
    entries = F.flatten(array_compact(col("listings.score")))
    labelled = transform(
        entries,
        lambda entry, i: struct(
            entry["inning"].alias("label"), i.alias("position"), entry.alias("entry")
        ),
    )
    numbered = group_listings_by_match(documents, carry).select(
        *carry, "match_id", posexplode(sort_array(labelled)).alias("before", "innings")
    )
    return numbered.select(
        *carry,
        "innings.position",
        "match_id",
        (col("before") + 1).alias("innings_order"),
        *innings_columns(col("innings.entry")),
    )


def flatten(documents: DataFrame, spec: TableSpec, carry: Sequence[str]) -> DataFrame:
    """Flatten parsed documents into rows for the matches or scores base table."""
    return {MATCHES.name: match_rows, SCORES.name: innings_rows}[spec.name](
        documents, carry
    )
