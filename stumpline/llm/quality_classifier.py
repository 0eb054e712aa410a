"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    log2,
    pmod,
    rint,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from stumpline.llm.factorisation import (
    SparseRows,
    train_adagrad,
    init_parameters,
    compute_margins,
    sigmoid,
)
from stumpline.llm.sampling import sample_rows_by_hash
from stumpline.llm.tasks import (
    Columns,
    map_groups,
    pack_rows,
    unpack_rows,
    with_computed_columns,
)
from stumpline.llm.words import Words, offsets_to_row_indices, row_sums, split_words
from stumpline.sources.scratch import Scratch

# Feature layout, in order: bias term and text statistics, hashed metadata, hashed words.
_STATISTICS = 16
_METADATA_BUCKETS = 1 << 10
_WORD_BUCKETS = 1 << 16
_NUM_FEATURES = _STATISTICS + _METADATA_BUCKETS + _WORD_BUCKETS

# Classes for the character ratio features: uppercase, digits, newlines, punctuation, emphasis marks, symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier parameters (a few megabytes) and the metadata columns used alongside the text."""

    parameters: np.ndarray
    metadata: Sequence[str] = ()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = 32_000,
    shard_examples: int = 4_000,
    passes: int = 3,
    steps: int = 100,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train on up to ``max_examples`` documents labelled 0 or 1 in ``labels``, sampled by id hash.

    Examples are hash-partitioned into shards of about ``shard_examples``. In each of ``passes`` jobs,
    every shard runs ``steps`` gradient steps from the global model, and the resulting parameters are
    averaged. The model is independent of input partitioning and row order.

    Null ids and labels other than 0 or 1, including null, are ignored. Repeated ids are deduplicated
    using the mean label and the lexicographically smallest text. With no examples, every score is 0.5.
    """
    spark = docs.sparkSession
    labelled = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    labelled = (
        labelled.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    inputs = docs.select(
        col(id_column), *_build_input_columns(docs, text_column, metadata)
    ).toDF("id", "text", "metadata")
    labelled = labelled.join(inputs, "id", "left_semi").withColumn(
        "lot", xxhash64(lit(seed), "id")
    )

    with Scratch(spark) as scratch:
        sampled_labels = sample_rows_by_hash(
            scratch.save(labelled, "labels"), col("lot"), max_examples
        )
        sample = inputs.join(broadcast(sampled_labels), "id").groupBy("lot", "label")
        sample = sample.agg(F.min(struct("text", "metadata")).alias("row"))
        input_columns = [col("row.text"), col("row.metadata")]
        examples = with_computed_columns(
            sample,
            input_columns,
            _extract_packed_features,
            "features binary, values binary",
        )
        examples = scratch.save(examples.drop("row"), "examples")
        num_shards = math.ceil(examples.count() / shard_examples)
        if not num_shards:
            return QualityModel(
                np.zeros((_NUM_FEATURES, 1 + rank), np.float32), tuple(metadata)
            )
        examples = examples.withColumn("shard", pmod("lot", lit(num_shards)))
        parameters = init_parameters(_NUM_FEATURES, rank, seed)
        for pass_index in range(passes):
            parameters_bc = spark.sparkContext.broadcast(parameters)
            train = partial(
                _train_shard, start=parameters_bc, steps=steps, seed=[seed, pass_index]
            )
            results = sorted(
                map_groups(
                    examples, ["shard"], train, "shard long, parameters binary"
                ).collect()
            )
            shard_parameters = [
                np.frombuffer(row.parameters, np.float32).reshape(parameters.shape)
                for row in results
            ]
            parameters = np.mean(shard_parameters, axis=0)
            parameters_bc.unpersist()
    return QualityModel(parameters, tuple(metadata))


def with_quality_score(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that each full text has label 1, without a shuffle.

    A null text is scored as empty, and null metadata is a separate category. An existing ``score``
    column is replaced; all other columns are preserved.
    """
    parameters_bc = docs.sparkSession.sparkContext.broadcast(model.parameters)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> Columns:
        return {
            "score": sigmoid(
                compute_margins(parameters_bc.value, _extract_features(texts, metadata))
            )
        }

    return with_computed_columns(
        docs,
        _build_input_columns(docs, text_column, model.metadata),
        score_batch,
        "score double",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with all columns unchanged."""
    wrapped = docs.select(text_column, *model.metadata, struct("*").alias("_row"))
    scored = with_quality_score(wrapped, model, text_column=text_column)
    return scored.filter(col("score") >= min_score).select("_row.*")


def _build_input_columns(
    docs: DataFrame, text_column: str, metadata: Sequence[str]
) -> list[Column]:
    """Return the text column and an array of hash buckets, one per metadata column. Numeric values are log-binned."""

    def hash_to_bucket(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        return pmod(xxhash64(lit(name), value), lit(_METADATA_BUCKETS))

    return [
        col(text_column).cast("string"),
        array(*map(hash_to_bucket, metadata)).cast("array<long>"),
    ]


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    words = split_words(texts)
    hashes = words.hashes()
    buckets = (
        (hashes & _WORD_BUCKETS - 1).view(np.int64) + _STATISTICS + _METADATA_BUCKETS
    )
    word_indices, counts = np.unique(
        offsets_to_row_indices(words.bounds) * _NUM_FEATURES + buckets,
        return_counts=True,
    )
    row_starts = np.arange(len(texts) + 1) * _NUM_FEATURES
    word_offsets = np.searchsorted(word_indices, row_starts)
    # Taking square roots of the relative term frequencies gives each word vector unit L2 norm.
    freqs = counts / np.repeat(words.counts, np.diff(word_offsets))

    stats = _compute_text_statistics(words, hashes, freqs, word_offsets)
    stat_indices = row_starts[:-1, None] + np.arange(stats.shape[1])
    metadata_indices = (
        row_starts[:-1, None]
        + _STATISTICS
        + metadata.flatten().to_numpy().reshape(len(texts), -1)
    )
    indices = np.concatenate(
        [stat_indices.ravel(), metadata_indices.ravel(), word_indices]
    )
    values = np.concatenate(
        [stats.ravel(), np.full(metadata_indices.size, 0.5), np.sqrt(freqs)],
        dtype=np.float32,
    )
    order = np.argsort(indices, kind="stable")
    indices = indices[order]
    return SparseRows(
        (indices % _NUM_FEATURES).astype(np.int32),
        values[order],
        np.searchsorted(indices, row_starts),
    )


def _compute_text_statistics(
    words: Words, hashes: np.ndarray, freqs: np.ndarray, freq_offsets: np.ndarray
) -> np.ndarray:
    """Return a bias term and structural statistics for each text, scaled from 0 to about 1."""
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(words.text_bounds)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    char_classes = byte_to_class[words.data]
    lengths = words.ends - words.starts
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds[:-1][words.counts > 0]] = False
    ratios = [
        *(
            row_sums(char_classes == class_id + 1, words.text_bounds) / n_bytes
            for class_id in range(len(_CHARACTER_CLASSES))
        ),
        *(
            row_sums(mask, words.bounds) / n_words
            for mask in (is_repeat, lengths == 1, lengths <= 3, lengths > 20)
        ),
        1 - np.diff(freq_offsets) / n_words,
        row_sums(freqs**2, freq_offsets),
    ]
    length_features = [
        np.log1p(words.counts) / 10,
        np.log(np.minimum(n_bytes / n_words, 50)) / 4,
    ]
    return np.column_stack([np.ones(len(n_words)), *np.sqrt(ratios), *length_features])


def _extract_packed_features(texts: pa.Array, metadata: pa.Array) -> Columns:
    rows = _extract_features(texts, metadata)
    return {
        "features": pack_rows(rows.features, rows.bounds),
        "values": pack_rows(rows.values, rows.bounds),
    }


def _train_shard(
    shard: pa.Table, start: Broadcast, steps: int, seed: list[int]
) -> Columns:
    shard = shard.sort_by("lot")
    features, offsets = unpack_rows(shard["features"], np.int32)
    rows = SparseRows(features, unpack_rows(shard["values"], np.float32)[0], offsets)
    parameters = train_adagrad(
        start.value, rows, shard["label"].to_numpy(), steps, seed
    )
    return {"shard": [shard["shard"][0].as_py()], "parameters": [parameters.tobytes()]}
