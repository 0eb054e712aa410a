"""Test the class-based language model against SQL, a per-token reference, and text with known word classes."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stumpline.llm import exchange, queries
from stumpline.llm.class_model import ENDINGS, fit_class_model, score_texts
from stumpline.llm.exchange import END, FIXED, find_best_classes, log_likelihood
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    generate_text,
    run_sql,
    split_words,
)


def tokenize(text):
    return [*split_words(text, lower=True), ""]


def test_sample_counts_match_sql_and_class_model_beats_unigram_on_held_out_text(
    spark, sample_tables
):
    actual = index_by_key(queries.language_model_scores(spark, sample_tables))
    expected = run_sql("unigram_scores", sample_tables)
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row[0]][:6] == pytest.approx(row, rel=1e-9)
    held_out = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_scores_match_per_token_reference(spark):
    train_texts = [
        *(generate_text(seed, 60) for seed in range(20)),
        "ta ta ta",
        "ta ta ta",
        *EDGE_CASE_TEXTS[:-1],
    ]
    model = fit_class_model(
        documents(spark, train_texts), classes=4, clustered_words=30, passes=2
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(77, 50),
        generate_text(78, 50, "cc"),
        train_texts[0],
    ]
    vocabulary = list(
        {token for text in train_texts + texts for token in tokenize(text)}
    )
    class_by_token = dict(zip(vocabulary, model.classes_of(vocabulary), strict=True))

    def get_class_bigrams(text):
        classes = [class_by_token[token] for token in tokenize(text)]
        return list(zip([END, *classes], classes))

    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    bigram_counts = Counter(
        bigram for text in train_texts for bigram in get_class_bigrams(text)
    )
    context_counts = Counter(context for context, _ in bigram_counts.elements())
    class_totals = Counter(model.classes[-ENDINGS:])
    for token, count in token_counts.items():
        class_totals[class_by_token[token]] += count + 1

    actual = index_by_key(
        score_texts(documents(spark, texts).withColumn("score", lit("mine")), model)
    )
    for doc_id, text in enumerate(texts):
        tokens = tokenize(text)
        base_score = sum(
            math.log10(
                (token_counts[token] + 1)
                / (token_counts.total() + len(token_counts) + 1)
            )
            for token in tokens
        )
        score = sum(
            math.log10(
                (bigram_counts[bigram] + 1)
                / (context_counts[bigram[0]] + len(class_totals))
                * (token_counts[token] + 1)
                / class_totals[bigram[1]]
            )
            for token, bigram in zip(tokens, get_class_bigrams(text), strict=True)
        )
        in_vocab_count = sum(token in token_counts for token in tokens)
        assert actual[doc_id][1:] == pytest.approx(
            (
                len(tokens),
                in_vocab_count,
                base_score,
                score,
                10 ** (-score / len(tokens)),
            )
        )


def test_each_class_reassignment_maximizes_log_likelihood():
    rng = np.random.default_rng(0)
    next_words = np.append(rng.zipf(1.3, 3000) % 40, END)
    prev_words = np.roll(next_words, 1)
    assignments = np.append(END, rng.integers(FIXED, 7, 39))
    bigrams = np.zeros((40, 40), np.int64)
    np.add.at(bigrams, (prev_words, next_words), 1)

    def count_transitions(classes):
        return np.eye(7, dtype=int)[classes].T @ bigrams @ np.eye(7, dtype=int)[classes]

    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(7, dtype=int)[assignments]
    best_classes = find_best_classes(
        count_transitions(assignments),
        assignments,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigrams.diagonal(),
    )
    for word in range(FIXED, 40):
        likelihoods = [
            log_likelihood(
                count_transitions(
                    np.where(np.arange(40) == word, class_id, assignments)
                )
            )
            for class_id in range(7)
        ]
        assert likelihoods[best_classes[word]] == pytest.approx(
            max(likelihoods[FIXED:]), rel=1e-12
        )


def test_classes_separate_disjoint_vocabularies_with_tree_aggregation(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = [
        " ".join(f"{prefix}{int(rng.paretovariate(1)) % 12}" for _ in range(80))
        for prefix in "xxy" * 10
    ]
    monkeypatch.setattr(exchange, "_FAN_IN", 2)
    model = fit_class_model(documents(spark, texts), classes=4, passes=4)
    words = model.words.to_pylist()
    prefix_class_pairs = {
        (word[0], class_id)
        for word, class_id in zip(words, model.classes_of(words), strict=True)
    }
    assert len(prefix_class_pairs) == len(
        {class_id for _, class_id in prefix_class_pairs}
    )
    assert model.transitions.sum() == model.tokens == 30 * 81


def test_handles_empty_training_set_and_duplicate_or_null_ids(spark):
    model = fit_class_model(documents(spark, []), passes=1)
    docs_df = documents(spark, ["a b", "a b", None], doc_id=[1, 1, None])
    first, second, null_text_row = sorted(
        score_texts(docs_df, model).collect(), key=lambda row: row.score
    )
    assert (
        first == second and first[:4] == (1, 3, 0, 0.0) and math.isfinite(first.score)
    )
    # With no training data, the distribution is uniform over the end token and the 32 classes.
    assert null_text_row[:4] == (
        None,
        1,
        0,
        0.0,
    ) and null_text_row.perplexity == pytest.approx(33)
    assert score_texts(docs_df.limit(0), model).collect() == []
