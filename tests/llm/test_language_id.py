"""Test cross-parsing against brute-force substring search, and language identification on held-out documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.cross_parsing import LANE_BYTES, Lanes, build_suffix_automaton
from stumpline.llm.language_id import fit_languages, with_language
from stumpline.llm.words import counts_to_offsets
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_key, documents, generate_text


def count_phrases_brute_force(text, sample):
    count, phrase = 0, ""
    for position, character in enumerate(text):
        phrase += character
        if position % LANE_BYTES == 0 or phrase not in sample:
            count, phrase = count + 1, character
    return count


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1), st.lists(st.text("abcd"), max_size=4))
def test_suffix_automaton_phrase_counts_match_brute_force(sample, texts):
    texts = [*texts, (sample + "".join(texts)) * 60]
    lanes = Lanes(
        np.frombuffer("".join(texts).encode(), np.uint8),
        counts_to_offsets([len(text) for text in texts]),
    )
    phrase_counts = lanes.count_phrases(build_suffix_automaton(sample.encode()))
    assert phrase_counts.tolist() == [
        count_phrases_brute_force(text, sample) for text in texts
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    predictions = index_by_key(queries.languages(spark, sample_tables))
    docs = queries.read_table(spark, sample_tables, "documents").collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert (
        np.mean(
            [
                predictions[doc.doc_id].lang_pred == doc.lang
                for doc in docs
                if predictions[doc.doc_id].held_out
            ]
        )
        > 0.98
    )


def test_handles_small_samples_ties_and_edge_cases_and_scores_full_text(spark):
    labelled = [
        ("aa", generate_text(1, 5000)),
        ("bb", generate_text(2, 40, "bb")),
        ("cc", generate_text(3, 300, "cc")),
    ]
    labelled += [
        ("dd", labelled[2][1]),
        ("dd", labelled[2][1]),
        (None, "one"),
        ("digits", "12 34"),
        ("none", None),
    ]
    training_docs = documents(
        spark,
        [text for _, text in labelled],
        lang=[language for language, _ in labelled],
    )
    language_models = fit_languages(training_docs)
    assert [language.name for language in language_models] == ["aa", "bb", "cc", "dd"]

    texts = [
        generate_text(4, 9, "bb").upper(),
        generate_text(5, 9, "cc"),
        f"{generate_text(6, 900)} {generate_text(7, 4000, 'bb')}",
        *EDGE_CASE_TEXTS,
    ]
    predictions = list(
        index_by_key(
            with_language(
                documents(spark, texts).withColumn("score", lit("mine")),
                language_models,
            )
        ).values()
    )
    assert [row.lang_pred for row in predictions[:3]] == ["bb", "cc", "bb"]
    assert (
        predictions[1].score == pytest.approx(0.5) and predictions[-1].lang_pred == "aa"
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred != "und")
            == (row.score > 0)
            == (row.bits_per_byte is not None)
            == has_letter
        )
    with pytest.raises(ValueError, match="4 languages"):
        fit_languages(training_docs, max_languages=3)


def test_language_is_undetermined_without_training_data(spark):
    docs = documents(spark, ["some text"])
    assert with_language(docs, fit_languages(docs.limit(0))).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert with_language(docs.limit(0), []).collect() == []
