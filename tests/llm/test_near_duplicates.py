"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stumpline.llm import near_duplicates, queries
from stumpline.llm.linking import find_connected_components
from stumpline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from stumpline.llm.odd_sketches import (
    SimilarityConfig,
    compute_minhash_samples,
    compute_odd_sketches,
    compute_shingle_sets,
    hamming_distances,
)
from stumpline.llm.rare_shingles import rare_shingle_buckets
from stumpline.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def get_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_brute_force(texts, width):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    cluster_labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        if shingles_a and 100 * (n_shared := len(shingles_a & shingles_b)) >= 80 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            low, high = sorted((cluster_labels[a], cluster_labels[b]))
            cluster_labels = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_labels.items()
            }
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in cluster_labels.items()
    }


def test_sample_clusters_match_brute_force(spark, sample_tables):
    texts = dict(
        queries.read_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert index_by_key(
        queries.near_duplicates(spark, sample_tables)
    ) == cluster_brute_force(texts, 4)


@pytest.mark.parametrize("block_documents", [1000, 12])
def test_clusters_match_brute_force_for_variants_chains_and_edge_cases(
    spark, block_documents
):
    variants = [
        replace_random_words(generate_text(1, 150), seed, seed % 7)
        for seed in range(70)
    ]
    derived_variants = [
        replace_random_words(text, 100 + seed, 1)
        for seed, text in enumerate(variants[:21])
    ]
    chain = [generate_text(2, 120)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    texts = [
        *variants,
        *derived_variants,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        replace_random_words(EDGE_CASE_TEXTS[-1], 1, 500),
    ]
    random.Random(0).shuffle(texts)
    clusters = group_near_duplicates(
        documents(spark, texts), block_documents=block_documents
    )
    assert index_by_key(clusters) == cluster_brute_force(dict(enumerate(texts)), 5)


def test_clusters_match_brute_force_for_pages_sharing_a_template(spark):
    pages = [
        f"{generate_text(1, 150)} {generate_text(seed, 15 + seed % 40, 'bb')}"
        for seed in range(120)
    ]
    texts = [
        *pages,
        *(
            replace_random_words(text, seed, 1 + seed % 5)
            for seed, text in enumerate(pages[::3])
        ),
    ]
    docs = documents(spark, texts)
    with patch.object(
        near_duplicates, "rare_shingle_buckets", wraps=rare_shingle_buckets
    ) as rare_shingle_spy:
        clusters = group_near_duplicates(docs.union(docs), block_documents=8)
    assert rare_shingle_spy.called
    assert index_by_key(clusters.distinct()) == cluster_brute_force(
        dict(enumerate(texts)), 5
    )


def test_rare_shingle_buckets_cover_all_near_duplicates_and_exclude_near_misses(spark):
    rng = random.Random(0)
    dense_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(300)]
    near_misses = [
        {*range(100, 185), *range(1000 * page, 1000 * page + 15)}
        for page in range(1, 200)
    ]
    rows = [
        (node, 0, list(shingles))
        for node, shingles in enumerate([*dense_sets, *near_misses, set()])
    ]
    with Scratch(spark) as scratch:
        shingle_sets = spark.createDataFrame(
            rows, "node long, content long, shingles array<long>"
        )
        buckets = {
            row.node: set(row.buckets)
            for row in rare_shingle_buckets(shingle_sets, 80, scratch).collect()
        }
    assert max(buckets) < len(dense_sets)
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(dense_sets), 2):
        assert (
            100 * len(shingles_a & shingles_b) < 80 * len(shingles_a | shingles_b)
            or buckets[a] & buckets[b]
        )


def test_links_pair_at_similarity_threshold_but_not_below(spark):
    at_threshold, below_threshold = (
        [f"{letter}{number}" for number in range(104)] for letter in "ab"
    )
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    actual = index_by_key(group_near_duplicates(documents(spark, texts)))
    assert [actual[doc_id][1:3] for doc_id in range(4)] == [
        (100, 0),
        (80, 0),
        (100, 2),
        (79, 3),
    ]


def test_deduplicates_with_duplicate_ids_null_ids_and_column_collisions(spark):
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    texts = [
        first,
        first,
        replace_random_words(first, 1, 1),
        second,
        second,
        None,
        first,
    ]
    docs = documents(spark, texts, doc_id=[1, 1, 2, 4, 3, 5, None])
    docs = docs.withColumns(
        {name: lit("mine") for name in ("kept", "node", "count", "row", "place")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = sorted((row.doc_id or 0, row.kept) for row in deduplicated.collect())
    assert actual == [(doc_id, "mine") for doc_id in (0, 1, 3, 5)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sketch_distances_estimate_high_similarities():
    config = SimilarityConfig()
    texts = [
        replace_random_words(generate_text(3, 1000), seed, seed) for seed in range(25)
    ]
    samples = compute_minhash_samples(
        *compute_shingle_sets(pa.array(texts), 5), config.samples
    )
    sketches = compute_odd_sketches(samples, config.sketch_bits)
    shingle_sets = [get_shingles(text, 5) for text in texts]
    exact_jaccard = np.array(
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets
        ]
    )
    errors = np.abs(
        config.estimate(hamming_distances(sketches[0], sketches)) - exact_jaccard
    )
    assert errors[0] == 0 and errors.mean() < 0.02 and errors.max() < 0.06


def test_connected_components_label_shuffled_chain_with_min_node(spark):
    nodes = random.Random(1).sample(range(5, 205), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(2, 1)]
    with Scratch(spark) as scratch:
        components = find_connected_components(
            spark.createDataFrame(edges, "node long, parent long"), scratch, "chain"
        )
        assert dict(components.collect()) == {
            2: 1,
            **{node: 5 for node in range(6, 205)},
        }
