"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and a leaked benchmark item."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.llm.test_packing import unpack_sequences


def write_tables(spark, data_dir, docs, labels, items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_mixes_and_packs_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 100) for seed in range(70)]
    item = generate_text(100, 20)
    low_quality_texts = [
        generate_text(seed, 100).replace(" ", "$$$ ") for seed in range(200, 220)
    ]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, 1),
        f"{generate_text(101, 40)} {item} {generate_text(102, 40)}",
        None,
        "",
    ]
    sources = ["a"] * 25 + ["b"] * 45 + ["a"] * 25
    docs = documents(spark, texts, source=sources).withColumns(
        {"kept": lit(False), "score": lit(0)}
    )
    labels = [(doc_id, int(doc_id < 70)) for doc_id in range(30, 85)]

    doc_counts = unpack_sequences(
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, docs, labels, [(0, item)])
        )
    )
    assert all(text == clean_texts[doc_id] for doc_id, text in doc_counts)
    # The 7,000 words are split 5:2, so source "a" emits its 25 documents twice and source "b" emits 20 of its 45 once.
    assert Counter(
        (sources[doc_id], copies) for (doc_id, _), copies in doc_counts.items()
    ) == {("a", 2): 25, ("b", 1): 20}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    """Build a corpus with edge-case texts, a duplicate row, two null IDs and columns that collide with internal ones."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(1, 50),
        None,
    ]
    docs = documents(
        spark, texts, doc_id=[*range(len(EDGE_CASE_TEXTS)), 20, 20, None, None]
    )
    colliding_columns = [
        "id",
        "row",
        "_row",
        "node",
        "count",
        "size",
        "score",
        "kept",
        "copies",
        "item_id",
        "shard",
        "a.b",
    ]
    docs = docs.withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("awkward"),
        docs,
        [(None, 1), (3, None)],
        [(0, generate_text(1, 20))],
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir


@pytest.mark.parametrize(
    ("stage", "times_kept"),
    [
        (corpus_pipeline.keep_good_quality, lambda row, count: count),
        (
            corpus_pipeline.keep_one_of_near_copies,
            lambda row, count: int(row.text != "ONE"),
        ),
        (
            corpus_pipeline.keep_uncontaminated,
            lambda row, count: 0 if row.doc_id == 20 else count,
        ),
        (
            corpus_pipeline.mix_sources,
            lambda row, count: count if split_words(row.text) else 0,
        ),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES[:-1]],
)
def test_each_stage_retains_expected_edge_case_rows(spark, awkward, stage, times_kept):
    docs, data_dir = awkward
    actual = stage(spark, docs, data_dir)
    expected = Counter(
        {row: times_kept(row, count) for row, count in Counter(docs.collect()).items()}
    )
    assert actual.dtypes == docs.dtypes and Counter(actual.collect()) == expected


def test_packing_stage_preserves_all_edge_case_rows(spark, awkward):
    docs, data_dir = awkward
    expected = Counter((row.doc_id, row.text or "") for row in docs.collect())
    assert (
        unpack_sequences(corpus_pipeline.pack_tokens(spark, docs, data_dir)) == expected
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents(spark, []), [], [])
        ).collect()
        == []
    )
