"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory
(see `stumpline.llm.queries`). All stages except the last return rows from their input with every column
preserved, regardless of its name. Text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stumpline.llm.decontamination import drop_contaminated, find_contaminated
from stumpline.llm.mixing import repeat_documents
from stumpline.llm.near_duplicates import drop_near_duplicates
from stumpline.llm.packing import pack_documents, write_packed
from stumpline.llm.quality_classifier import drop_low_quality
from stumpline.llm.queries import (
    MIN_QUALITY,
    sample_data_mix,
    train_quality_classifier,
    read_table,
)
from stumpline.sources.scratch import Scratch, new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Rows are scored independently, including those with null or duplicate ids. Null text is treated
    as empty. If no document is labelled, all rows are kept.
    """
    return drop_low_quality(
        docs,
        train_quality_classifier(docs, read_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingle similarity of at least 0.8).

    Text that is null or has no words is never considered a duplicate. One row is kept per retained
    id, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark table in ``sf_dir``.

    Rows with the same id are kept or dropped together. Rows with a null id are kept, and null or
    empty text is never flagged.
    """
    return drop_contaminated(
        docs, find_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to reach each source's target share of words.

    Copies keep their original id. Null sources and ids are treated as regular values. Documents
    with no words are dropped, and identical rows are repeated the same number of times.
    """
    return repeat_documents(docs, sample_data_mix(docs))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack the token ids into fixed-length sequences.

    Null or empty text produces only the end-of-document token. Rows with null or duplicate ids are all packed.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sequences written to ``output``.

    Intermediate results are materialized as Parquet and deleted at the end. ``output`` must not
    already exist; it defaults to a new directory under ``spark.checkpoint.dir``.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir), name)
        return write_packed(
            final_stage(spark, docs, sf_dir),
            output or new_scratch_path(spark, "packed"),
        )
