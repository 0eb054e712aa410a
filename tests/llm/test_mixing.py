"""Test that the data mix meets per-source targets computed with exact fractions and samples documents without bias."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from stumpline.llm import queries
from stumpline.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    sample_copy_counts,
    repeat_documents,
    compute_source_targets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    generate_text,
    split_words,
)


def compute_exact_targets(totals):
    weights = dict(
        zip(
            sorted(totals, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sum(totals.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * totals[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                size_per_weight * weights.pop(source), 3 * totals[source]
            )
    return targets


def assert_meets_targets(rows):
    totals = Counter()
    for row in rows:
        totals[row.source] += row.size
    for source, target in compute_exact_targets(totals).items():
        source_rows = [row for row in rows if row.source == source]
        for row in source_rows:
            assert (row.source_size, row.target) == (
                totals[source],
                pytest.approx(float(target)),
            )
            assert (
                abs(row.copies - target / totals[source]) < 1
                if row.size
                else row.copies == 0
            )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_sample_sources_meet_their_targets(spark, sample_tables):
    actual = index_by_key(queries.source_mix(spark, sample_tables))
    docs = queries.read_table(spark, sample_tables, "documents").collect()
    assert {doc_id: row.size for doc_id, row in actual.items()} == {
        doc.doc_id: len(split_words(doc.text)) for doc in docs
    }
    assert all(row.taken == row.size * row.copies for row in actual.values())
    assert_meets_targets(actual.values())


def test_deep_tree_sampling_respects_caps_and_is_independent_of_partitioning(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sources = (
        ["hot"] * 150
        + ["B"] * 3
        + ["a"] * 22
        + ["￿"] * 40
        + ["😀"] * 9
        + [None] * 30
        + [""] * 3
        + ["a"] * 5
    )
    texts = [
        generate_text(seed, 1 + seed % 50) for seed in range(254)
    ] + EDGE_CASE_TEXTS[:8]
    sizes = compute_document_sizes(documents(spark, texts, source=sources))
    targets = compute_source_targets(
        sizes, assign_round_robin_weights(sizes, (5, 2, 1))
    )
    sampled = index_by_key(sample_copy_counts(sizes, targets, fan_in=6), "id")
    assert_meets_targets(sampled.values())
    assert {
        row.target == 3 * row.source_size for row in sampled.values() if row.size
    } == {False, True}
    assert (
        index_by_key(sample_copy_counts(sizes.repartition(7), targets, fan_in=6), "id")
        == sampled
    )


def test_sampling_probability_is_independent_of_document_size(spark):
    source = (col("id") % 5).cast("string").alias("source")
    size = (1 + col("id") % 2 * 30).alias("size")
    sizes = spark.range(20_000).select("id", source, size)
    targets = compute_source_targets(
        sizes, sizes.select("source", lit(1).alias("weight")), share=0.3
    )
    sampling_rates = (
        sample_copy_counts(sizes, targets, fan_in=100)
        .groupBy("size")
        .agg(avg("copies"))
        .collect()
    )
    assert np.allclose([rate for _, rate in sampling_rates], 0.3, atol=0.015)


def test_handles_duplicate_rows_null_ids_long_texts_and_column_collisions(spark):
    texts = [EDGE_CASE_TEXTS[-1], "two words", "two words", "no id here", None]
    docs = documents(
        spark, texts, doc_id=[1, 2, 2, None, 3], source=["b", "a", "a", "a", "a"]
    )
    docs = docs.withColumns({name: lit("mine") for name in ("copies", "size", "row")})
    mixed = repeat_documents(docs, queries.sample_data_mix(docs))
    assert mixed.columns == docs.columns
    row_counts = Counter((row.doc_id, row.copies) for row in mixed.collect())
    assert row_counts == {(1, "mine"): 1, (2, "mine"): 6, (None, "mine"): 3}


def test_empty_input_returns_empty_mix(spark):
    assert queries.sample_data_mix(documents(spark, [])).collect() == []
