"""Test the factorisation machine against explicit pairwise interactions, and the classifier on held-out documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from stumpline.llm import queries
from stumpline.llm.factorisation import (
    SparseRows,
    train_adagrad,
    init_parameters,
    compute_margins,
)
from stumpline.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    with_quality_score,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_key, documents, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(9, 4))
    values = rng.normal(size=7)
    rows = SparseRows(
        np.array([0, 3, 5, 8, 2, 1, 3]), values, np.array([0, 4, 4, 5, 7])
    )
    expected = []
    for entries in np.split(np.arange(7), rows.bounds[1:-1]):
        terms = [parameters[rows.features[entry]] * values[entry] for entry in entries]
        expected.append(
            sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert compute_margins(parameters, rows) == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    xor_rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, np.float32), np.arange(0, 9, 2)
    )
    labels = np.array([0, 1, 1, 0])
    parameters = train_adagrad(init_parameters(4, 4, 0), xor_rows, labels, 300, [0])
    assert (compute_margins(parameters, xor_rows) * (2 * labels - 1) > 2).all()


def test_recall_on_held_out_sample_documents(spark, sample_tables):
    predictions = index_by_key(queries.quality_scores(spark, sample_tables))
    assert (
        len(predictions)
        == queries.read_table(spark, sample_tables, "documents").count()
    )
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in queries.read_table(spark, sample_tables, "labels").collect()
        if predictions[row.doc_id].held_out
    ]
    for quality, min_recall in ((1, 0.97), (0, 0.9)):
        is_correct = [
            predictions[row.doc_id].predicted == quality
            for row in labels
            if row.quality == quality
        ]
        assert np.mean(is_correct) >= min_recall


def test_model_ignores_held_out_labels_duplicates_and_partitioning_and_scores_edge_cases(
    spark,
):
    # The low-quality texts are synthetic.
    texts = [
        (
            generate_text(seed, 40)
            if seed % 2
            else generate_text(seed, 40).replace(" ", "### ")
        )
        for seed in range(40)
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS).withColumns(
        {"score": lit("mine"), "label": lit(7)}
    )
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(42)] + [(None, 1), (45, None)],
        LABEL_SCHEMA,
    )
    model = queries.train_quality_classifier(docs, labels)

    flipped_quality = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("quality")
    ).otherwise(col("quality"))
    retrained_model = queries.train_quality_classifier(
        docs.union(docs).repartition(3),
        labels.union(labels).withColumn("quality", flipped_quality),
    )
    assert np.array_equal(model.parameters, retrained_model.parameters)

    scores = [
        row.score for row in index_by_key(with_quality_score(docs, model)).values()
    ]
    assert all(0 <= score <= 1 for score in scores) and len(scores) == 50
    filtered = drop_low_quality(docs.filter("doc_id < 40"), model, 0.3)
    assert filtered.columns == docs.columns
    assert {(row.doc_id, row.score) for row in filtered.collect()} == {
        (doc_id, "mine") for doc_id in range(1, 40, 2)
    }


def test_scores_are_neutral_without_labels(spark):
    docs = documents(spark, [None, "text"])
    model = fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert [row.score for row in with_quality_score(docs, model).collect()] == [
        0.5,
        0.5,
    ]
    assert with_quality_score(docs.limit(0), model).collect() == []
