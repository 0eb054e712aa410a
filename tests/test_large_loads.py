"""Tests that shuffle volume scales with batch size, not table size, when a load has too many keys to broadcast."""

import pytest
from pyspark.sql.functions import col, lit

from stumpline.operators import sieves
from stumpline.plans.building import build_marts
from stumpline.plans.ingesting import ingest_polls
from stumpline.plans.loading import import_base_table, load_clean_days
from stumpline.plans.renewing import refresh_marts
from stumpline.schemas import INT, MATCHES, SCORES, TEXT, TableSpec, make_struct
from stumpline.sources.tables import KeyedTable, LookupKeys
from tests.events import (
    capture_spark_events,
    max_shuffle_rows_per_task,
    max_shuffle_rows_per_stage,
)
from tests.rows import NOON, july, listing, payload, poll, make_polls_df, values

STORED, LOADED = 24_000, 1200
IS_LOADED = f"id % {STORED // LOADED} = 0"


@pytest.fixture(autouse=True)
def no_automatic_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def make_counters_df(ids_df, value_expr="0"):
    return ids_df.selectExpr(
        "string(nullif(id, 0)) AS name",
        "int(nullif(id % 3, 0)) AS part",
        f"{value_expr} AS value",
    )


@pytest.mark.parametrize("max_blocks", [1, sieves.MAX_BLOCKS])
def test_bloom_filter_split_has_no_false_negatives_or_lost_rows_even_when_saturated(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(sieves, "MAX_BLOCKS", max_blocks)
    df = make_counters_df(spark.range(2000).union(spark.range(10)))
    keys_df = make_counters_df(spark.range(0, 2000, 7)).select(
        "name", col("part").cast("long")
    )
    candidates_df, unmatched_df = sieves.split_by_bloom_filter(
        df, keys_df.union(keys_df), 572
    )
    assert set(values(unmatched_df, "name", "part")).isdisjoint(values(keys_df))
    assert values(candidates_df.union(unmatched_df)) == values(df)


def test_large_update_and_lookup_shuffle_few_unmatched_rows(spark, tmp_path):
    spec = TableSpec(
        "counters", make_struct(name=TEXT, part=INT, value=INT), key=("name", "part")
    )
    table = KeyedTable(spark, str(tmp_path / "table"), spec)
    ids_df = spark.range(STORED, numPartitions=4)
    table.overwrite(make_counters_df(ids_df))
    keys = LookupKeys(make_counters_df(ids_df.filter(IS_LOADED)).drop("value"))

    def update_and_look_up():
        table.update(
            keys, lambda existing_df: existing_df.withColumn("value", col("value") + 1)
        )
        assert values(table.lookup(keys), "value") == [(1,)] * LOADED

    assert (
        max_shuffle_rows_per_stage(
            capture_spark_events(update_and_look_up, spark, tmp_path)
        )
        < 2 * LOADED
    )
    assert values(table.read()) == values(make_counters_df(ids_df, f"int({IS_LOADED})"))


def test_lowered_venue_records_are_recomputed_without_shuffling_other_venues(
    spark, tmp_path, warehouse, geography
):
    # Each venue has two matches, and the one with the even ID has the highest score.
    venue_exprs = "string(id div 2 % 100) AS venue_name", "string(id div 200) AS city"
    score_exprs = "1 AS innings_order", "int(200 - id % 2) AS runs", "5 AS wickets"
    df = spark.range(STORED).selectExpr(
        "id", "string(id) AS match_id", *venue_exprs, *score_exprs
    )
    for spec in (MATCHES, SCORES):
        import_base_table(warehouse, spec, df.to(spec.schema))
    build_marts(warehouse, geography, july(2))
    warehouse.clean(SCORES).overwrite(
        df.filter(IS_LOADED).withColumns({"runs": lit(9), "run_date": lit(july(2))})
    )
    load_clean_days(warehouse)

    refresh_events = capture_spark_events(
        lambda: refresh_marts(warehouse, geography, july(2)), spark, tmp_path
    )
    assert max_shuffle_rows_per_stage(refresh_events) < 4 * LOADED
    score_counts_df = warehouse.venue_mart.read().groupBy("highest_score").count()
    assert values(score_counts_df) == [
        ("199/5", LOADED),
        ("200/5", STORED // 2 - LOADED),
    ]


@pytest.fixture
def largest_share_of_ingest(spark, tmp_path, warehouse, configure):
    """Provide a function that ingests keys spanning a table and returns max shuffle rows per task / rows loaded."""
    # Otherwise AQE would coalesce this small dataset into one partition regardless of key distribution.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    existing_df = spark.range(STORED, numPartitions=4).selectExpr(
        "string(id) AS match_id", "1 AS innings_order"
    )
    match_ids = range(0, STORED, STORED // LOADED)
    polls = [
        poll(i, 0, payload(listing(str(i), ("Ashby", 7, 0, 1), status="Live")))
        for i in match_ids
    ]

    def ingest(spec):
        import_base_table(
            warehouse,
            spec,
            existing_df.withColumn("fetch_date", lit(NOON.date())).to(spec.schema),
        )
        events = capture_spark_events(
            lambda: ingest_polls(warehouse, make_polls_df(spark, *polls), [spec]),
            spark,
            tmp_path,
        )
        return max_shuffle_rows_per_task(events) / LOADED

    return ingest


def test_large_ingest_distributes_matches_across_tasks(
    spark, warehouse, largest_share_of_ingest
):
    assert largest_share_of_ingest(MATCHES) < 0.75
    expected_df = spark.range(STORED).selectExpr(
        "string(id)", f"if({IS_LOADED}, 'Live', NULL) AS status"
    )
    assert values(warehouse.matches.read(), "match_id", "status") == values(expected_df)


def test_large_ingest_distributes_innings_across_tasks(
    spark, warehouse, largest_share_of_ingest
):
    assert largest_share_of_ingest(SCORES) < 0.75
    expected_df = spark.range(STORED).selectExpr(
        "string(id)", f"if({IS_LOADED}, 7, NULL) AS runs"
    )
    assert values(warehouse.scores.read(), "match_id", "runs") == values(expected_df)
