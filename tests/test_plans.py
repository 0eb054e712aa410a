"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, spark_partition_id, when

from stumpline.functions.payloads import MATCH_ID_SCHEMA
from stumpline.models.facts import match_facts, scorecard
from stumpline.models.feed import flatten, parse_polls
from stumpline.models.marts import match_cards
from stumpline.models.sightings import extract_observations
from stumpline.models.staging import stage_matches
from stumpline.operators.pairwise_fit import index_and_partition_pairs, with_effects
from stumpline.operators.stretches import collapse_runs
from stumpline.plans.landing import validate_polls, get_latest_daily_polls
from stumpline.queries import analytics, audits, models
from stumpline.schemas import BASE_TABLES, MATCHES, SCORES
from stumpline.sources.dataset import Dataset
from stumpline.sources.scratch import Scratch, cached
from tests.rows import july, collect_as_dicts


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_flattening_parses_each_payload_once_and_never_shuffles(
    spark, sample_tables, plan_of
):
    polls_df = Dataset(spark, sample_tables).polls
    flattened_dfs = [
        flatten(parse_polls(polls_df).where("is_valid"), spec, ["poll_id"])
        for spec in BASE_TABLES
    ]
    for plan in map(
        plan_of, [*flattened_dfs, extract_observations(polls_df).where("matchended")]
    ):
        # One parse for all payloads, plus a fallback parse only for those with a schema mismatch.
        assert plan.count("StructField(unfit,") == 2
        assert "Exchange" not in plan


def test_latest_daily_poll_is_selected_and_cached_without_valid_payloads(
    spark, sample_tables, plan_of
):
    validated_df = validate_polls(Dataset(spark, sample_tables).polls, MATCH_ID_SCHEMA)
    aggregates = [
        line
        for line in plan_of(get_latest_daily_polls(validated_df)).splitlines()
        if "Aggregate" in line
    ]
    assert aggregates and not any("payload" in line for line in aggregates)
    assert validated_df.where("is_valid AND payload IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        models.fact_match_score,
        audits.duplicate_fixtures,
        audits.feed_outages,
        audits.merge_change_counts,
        analytics.dashboard_by_load_day,
        analytics.approx_active_teams,
        analytics.venue_trailing_par,
        analytics.results_cube,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_tables, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(query(spark, sample_tables))
    )


@pytest.mark.parametrize(
    "query", [analytics.biggest_wins, analytics.venue_format_records]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables, plan_of, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(query(spark, sample_tables))
    )


def test_single_day_read_does_not_list_other_partitions(
    spark, sample_tables, warehouse
):
    warehouse.raw.overwrite(Dataset(spark, sample_tables).documents)
    assert {
        file.split("/")[-2] for file in warehouse.raw.read([july(8)]).inputFiles()
    } == {"run_date=2026-07-08"}


@pytest.mark.parametrize(
    ("model", "partitions"), [(scorecard, 40), (match_cards, 40), (match_cards, 2001)]
)
def test_skew_join_splits_hot_match_innings_across_tasks(
    spark, configure, plan_of, model, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    row_id = col("id").cast("int")
    match_id = (
        when(row_id % 3 == 0, 0)
        .otherwise(row_id % 2000)
        .cast("string")
        .alias("match_id")
    )
    matches_df = spark.range(2000).select(match_id).to(MATCHES.schema)
    scores_df = spark.range(30_000).select(
        match_id, row_id.alias("innings_order"), rand(1).alias("overs")
    )
    result_df = model(
        match_facts(stage_matches(matches_df), july(1)), scores_df.to(SCORES.schema)
    ).drop("best_innings")
    collect_as_dicts(result_df)
    assert "skew=true" in plan_of(result_df)


def test_hot_key_history_is_split_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    history_df = spark.range(40_000).select(
        (col("id") < 0).alias("key"), "id", (col("id") % 2).alias("state")
    )
    collapsed_df = collapse_runs(history_df, ["key"], ["id"], ["state"]).where(
        "stretch_no > 0"
    )
    assert (
        collapsed_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 40_000 / 5
    )


def test_fit_iteration_shuffles_pairs_once_and_avoids_hot_node_skew(
    spark, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_node = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    pairs_df = spark.range(12_000).select(
        skewed_node.alias("a"), (col("id") + 500).alias("b")
    )
    with Scratch(spark) as scratch:
        nodes_df, indexed_pairs_df = index_and_partition_pairs(
            pairs_df, scratch, task_pairs=1000
        )
        with cached(indexed_pairs_df) as cached_df:
            assert (
                cached_df.groupBy(spark_partition_id())
                .count()
                .agg(F.max("count"))
                .first()[0]
                < 2000
            )
            joined_df = with_effects(
                cached_df, nodes_df.withColumn("effect", col("node"))
            )
            assert joined_df.where("_effect_a = a AND _effect_b = b").count() == 12_000
            shuffle_keys = re.findall(
                r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS",
                plan_of(joined_df),
            )
    # The effects are shuffled for both joins, the pairs only for the second.
    assert sorted(shuffle_keys) == ["a", "b", "b"]


def test_scorecard_is_sorted(spark, messy_tables):
    def get_sort_key(row):
        day, name = row["match_date"], row["match_name"]
        return (
            day is not None,
            day and -day.toordinal(),
            name is None,
            name,
            row["innings"] or "later",
        )

    sort_keys = list(
        map(
            get_sort_key, collect_as_dicts(models.fact_match_score(spark, messy_tables))
        )
    )
    assert sort_keys == sorted(sort_keys)
