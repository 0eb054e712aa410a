"""Queries that run each operator with its production settings on the full tables in a directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``.
Operators that train a model hold out one fold of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from stumpline.llm.class_model import fit_class_model, score_texts
from stumpline.llm.compression_rules import fit_bands, with_quality_verdict
from stumpline.llm.decontamination import find_leaks
from stumpline.llm.html_text import extract_host, extract_visible_text
from stumpline.llm.language_id import fit_languages, with_language
from stumpline.llm.licenses import scan_licenses
from stumpline.llm.line_dedup import drop_boilerplate_lines
from stumpline.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    sample_copy_counts,
    compute_source_targets,
)
from stumpline.llm.near_duplicates import group_near_duplicates
from stumpline.llm.odd_sketches import SimilarityConfig
from stumpline.llm.packing import pack_documents, write_packed
from stumpline.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    with_quality_score,
)
from stumpline.sources.scratch import new_scratch_path

# Below 0.5 to favour recall: dropping a good document is worse than keeping a borderline one.
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the text and ``n_chars``, excluding the held-out fold."""
    return fit_quality_model(
        docs, labels.filter(~_is_held_out(0, of=5)), metadata=["n_chars"]
    )


def sample_data_mix(docs: DataFrame) -> DataFrame:
    """Sample per-document copy counts for a corpus-sized mix, assigning `SOURCE_WEIGHTS` round-robin."""
    sizes = compute_document_sizes(docs)
    return sample_copy_counts(
        sizes,
        compute_source_targets(
            sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
        ),
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's visible text, dropping boilerplate lines shared by more than 5% of its host's pages."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate_lines(extracted)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read_table(spark, sf_dir, "documents")
    scored = with_quality_score(
        docs, train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document log10 probability and perplexity under a class-based bigram model, plus a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(2, of=7)
    model = fit_class_model(docs.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write them to a new shared directory and read them back."""
    return write_packed(
        pack_documents(read_table(spark, sf_dir, "documents")),
        new_scratch_path(spark, "packed"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(2, of=4)
    predictions = with_language(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contaminated document with the benchmark items that leaked into it."""
    return find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and whether it passes the quality rules."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return with_quality_verdict(docs, fitted=fit_bands(docs)).drop("text", "lang")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled copy and word counts, with its source's size and target."""
    sampled = sample_data_mix(read_table(spark, sf_dir, "documents"))
    word_count = (col("size") * col("copies")).alias("taken")
    return sampled.select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        word_count,
        "source",
        "copies",
    )


def _is_held_out(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
