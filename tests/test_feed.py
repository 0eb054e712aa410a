"""Tests for payload validation and flattening. Payloads are synthetic, some deliberately malformed."""

import json
import random

import pytest
from pyspark.sql.functions import col, length, lit, repeat, replace

from stumpline.audits.feeds import profile_fields
from stumpline.models.feed import (
    innings_rows,
    match_rows,
    parse_payloads,
    parse_polls,
    poll_validation_results,
)
from stumpline.models.sightings import explode_observed_innings, distinct_observations
from tests.rows import listing, payload, poll, make_polls_df, values


def make_polls_from_payloads(spark, *bodies):
    return make_polls_df(
        spark, *(poll(poll_id, 0, body) for poll_id, body in enumerate(bodies))
    )


def test_poll_validation_results(spark):
    malformed = [
        None,
        "",
        "[]",
        '[{"data":[]}]',
        "null",
        '{"data":[{"id":',
        "{'data':[]}",
        "{} x",
        "{}{}",
        "{},{}",
    ]
    cases = {
        **dict.fromkeys(malformed, (False, "malformed JSON", None)),
        '{"data":[{"id":"x"}]},{"status":"end of payload"}': (
            False,
            "malformed JSON",
            None,
        ),
        '{"data":[1]}],"items":[{"data":[]}': (False, "malformed JSON", None),
        '"{\\"data\\":[]}"': (False, "malformed JSON", None),
        '{"data":"[{}]"}': (True, None, None),
        '{"error":{"code":1,"code":2},"reason":7,"data":[]}': (
            False,
            "Unknown feed error",
            None,
        ),
        '{"data":5,"error":"a \\"quoted\\": key"}': (False, 'a "quoted": key', None),
        '{"status":"failure","reason":"quota","error":"other"}': (False, "quota", None),
        '{"reason":"","error":"bad key"}': (False, "bad key", None),
        '{"error":null,"data":[]}': (False, "Unknown feed error", None),
        '{"\\u0065rror":null,"data":"none"}': (False, "Unknown feed error", None),
        '{"data":[1,{"teams":5}],"status":"failure"}': (
            False,
            "Unknown feed error",
            None,
        ),
        '{"status":"Failure","info":{"error":"nested"}}': (True, None, None),
        '{"status":"failure","status":"success","data":["x"]}': (True, None, 1),
        '{"data":{"id":"m"}}': (True, None, None),
        ' {"data":[null,{}]}\n': (True, None, 2),
    }
    results = values(
        poll_validation_results(make_polls_from_payloads(spark, *cases)),
        "poll_id",
        "is_valid",
        "reason",
        "listed",
    )
    assert {
        body: result[1:] for body, result in zip(cases, results, strict=True)
    } == cases


@pytest.mark.parametrize("other", [None, "postponed"])
def test_validation_matches_strict_json_parser(spark, other):
    rng = random.Random(5)
    valid_json = json.dumps(
        {"data": [listing("m", ("Ashby", 10, 1, 2.3)), other], "info": {}}
    )
    bodies = []
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        bodies.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:0 x\n'])
            + valid_json[pos + rng.choice([0, 1, 9, 999]) :]
        )

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    results = values(
        poll_validation_results(make_polls_from_payloads(spark, *bodies)),
        "poll_id",
        "is_valid",
    )
    assert results == list(enumerate(map(is_json_object, bodies)))


def test_type_mismatch_does_not_drop_rows(spark):
    body = payload(
        listing("a", teams="TBC", score={}),
        "postponed",
        listing(None),
        listing("", teams=["Solo"]),
    )
    matches_df = match_rows(parse_payloads(make_polls_from_payloads(spark, body)), [])
    assert values(matches_df, "position", "match_id", "team_1", "team_2") == [
        (0, "a", None, None),
        (3, "", "Solo", None),
    ]


def test_innings_are_numbered_by_label_across_duplicate_listings(spark):
    first_listing = listing("m", ("b", 1, 0, 1), ("B", 2, 0, 1), (None, 3, 0, 1))
    body = payload(
        first_listing,
        listing("other", ("z", 9, 0, 1)),
        listing("m", ("B", 4, 0, 1)),
        listing("m", score=None),
    )
    assert values(
        innings_rows(parse_payloads(make_polls_from_payloads(spark, body)), []),
        "match_id",
        "innings_order",
        "runs",
    ) == [
        ("m", 1, 3),
        ("m", 2, 2),
        ("m", 3, 4),
        ("m", 4, 1),
        ("other", 1, 9),
    ]


def test_observation_uses_last_listing_and_preserves_batting_order(spark):
    body = payload(
        listing("m", ("A", 1, 0, 1)),
        listing("m", ("Z", 150, 10, "19.4"), ("A", "-", 0, -1)),
    )
    innings_df = explode_observed_innings(
        distinct_observations(make_polls_df(spark, poll(1, 0, body), poll(1, 0, body)))
    )
    assert values(innings_df, "batting_order", "team_name", "runs", "balls") == [
        (1, "Z", 150, 118),
        (2, "A", None, None),
    ]


def test_large_document_is_parsed_without_truncation(spark):
    body = payload(*(listing(f"m{i % 15_000}", ("A", i, 0, 1)) for i in range(20_000)))
    innings_df = innings_rows(parse_payloads(make_polls_from_payloads(spark, body)), [])
    assert values(innings_df.groupBy("innings_order").count()) == [
        (1, 15_000),
        (2, 5_000),
    ]


def test_json_like_strings_stay_unparsed_in_payload_with_type_mismatch(spark):
    mistyped_listing = listing(
        "a", name='{"x": "y"}', status=["b", 1], teams='["Ashby"]'
    )
    matches_df = match_rows(
        parse_payloads(
            make_polls_from_payloads(
                spark, payload(mistyped_listing, '{"id": "quoted"}')
            )
        ),
        [],
    )
    assert values(matches_df, "match_id", "match_name", "status", "team_1") == [
        ("a", '{"x": "y"}', '["b",1]', None)
    ]


@pytest.mark.parametrize("other", [None, "postponed"])
def test_21_million_character_string_is_validated_cleaned_and_profiled(spark, other):
    large_payload = replace(
        "payload", lit("NAME"), repeat(col("poll_id").cast("string"), 21_000_000)
    )
    polls_df = (
        make_polls_from_payloads(spark, payload({"id": "m", "name": "NAME"}, other))
        .repartition(1)
        .withColumn("payload", large_payload)
    )
    assert values(poll_validation_results(polls_df), "is_valid", "listed") == [
        (True, 2)
    ]
    assert values(
        match_rows(parse_payloads(polls_df), []).select(length("match_name").alias("n"))
    ) == [(21_000_000,)]
    profile_df = profile_fields(
        parse_polls(polls_df).select("feed_id", "run_date", "payload")
    )
    assert values(profile_df, "field", "json_type", "occurrences") == [
        ("id", "string", 1),
        ("name", "string", 1),
    ]
