"""Test the quality rules against reference SQL and on synthetic low-quality text."""

import base64
import random

from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.compression_rules import with_quality_verdict
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    generate_text,
    run_sql,
)


def generate_random_base64(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(num_words)
    )


def assert_measures_equal_sql(spark, data_dir):
    actual = index_by_key(queries.quality_verdicts(spark, data_dir))
    assert {row[:7] for row in actual.values()} == set(
        run_sql("word_measures", data_dir)
    )
    assert all(
        row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        for row in actual.values()
    )
    return actual


def test_sample_metrics_match_sql_and_high_quality_text_passes_compression_thresholds(
    spark, sample_tables
):
    actual = assert_measures_equal_sql(spark, sample_tables)
    high_quality_rows = (
        queries.read_table(spark, sample_tables, "labels")
        .filter("quality = 1")
        .collect()
    )
    assert all(
        actual[row.doc_id].kept or actual[row.doc_id].base_failed
        for row in high_quality_rows
    )


def test_edge_case_metrics_match_sql(spark, tmp_path):
    eight_gram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        eight_gram,
        eight_gram,
        f"{eight_gram} x {eight_gram}",
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\r\nx\n<#é>\nx",
    ]
    text_at_threshold = " ".join(f"w{i}" for i in [*range(85), *range(15)])
    docs_df = documents(
        spark, [*texts, text_at_threshold, text_at_threshold.replace("w20 ", "")]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = assert_measures_equal_sql(spark, str(tmp_path))
    assert [actual[len(texts) + offset].base_failed for offset in (0, 1)] == [
        False,
        True,
    ]


def test_compression_thresholds_are_calibrated_per_language(spark, tmp_path):
    repetitive_text = " | ".join(
        f"{word} ###" for word in generate_text(500, 350).split()
    )
    texts = [
        *(generate_text(n, 600 + n) for n in range(120)),
        repetitive_text,
        *(generate_text(n, 400 + n, "cc") for n in range(61)),
    ]
    docs_df = documents(spark, texts, lang=["aa"] * 121 + [None] * 60 + ["rare"])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert all(row.kept for row in with_quality_verdict(docs_df).collect())
    actual = queries.quality_verdicts(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.reason for row in actual if not row.kept} == {
        120: "repetitive"
    }


def test_rejects_low_quality_text_with_expected_reason(spark):
    padded_text = " ".join(f"{'=' * 40}{i}" for i in range(100))
    expected_reasons = {
        generate_text(1, 25): None,
        generate_text(2, 3000, "bb"): None,
        padded_text: "repetitive",
        generate_random_base64(1, 25): "incompressible",
        generate_random_base64(2, 2000): "incompressible",
        f"{generate_text(3, 600, 'bb')} {padded_text} {generate_random_base64(3, 60)}": "odd chunks",
        f"{generate_text(4, 3000, 'bb')} {generate_random_base64(4, 30)}": None,
    }
    docs_df = documents(
        spark, list(expected_reasons), doc_id=[None] * len(expected_reasons)
    ).withColumn("REASON", lit("mine"))
    assert {
        row.text: row.reason for row in with_quality_verdict(docs_df).collect()
    } == expected_reasons
    assert with_quality_verdict(docs_df.limit(0)).collect() == []
