"""Score texts with a class-based bigram model: P(word | previous) = P(class | previous class) P(word | class).

Texts are tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token, the empty string.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from stumpline.llm.exchange import FIXED, run_exchange_clustering
from stumpline.llm.sampling import top_k_per_key
from stumpline.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    iter_text_slices,
    unpack_rows,
)
from stumpline.llm.words import counts_to_offsets, hash_spans, row_sums
from stumpline.sources.scratch import Scratch, materialize

# Longer words are excluded from the frequent-word list to bound the broadcast size.
_MAX_CLUSTERED_BYTES = 64
# Other words are clustered by suffix bucket: a hash of their last bytes, ignoring trailing punctuation.
ENDINGS, _ENDING_BYTES = 2048, 3
# Each lookup call rehashes the frequent-word list, so larger slices than usual amortise that cost.
_SLICE_BYTES = 2 << 20
# A task flushes its partial word counts once it has buffered this many.
_MAX_PENDING_COUNTS = 500_000


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    Token IDs are assigned to EOS, the frequent ``words`` and the rare-word suffix buckets, in that order.
    ``counts`` (token counts), ``distinct`` (distinct word counts) and ``classes`` are indexed by token ID.
    """

    vocabulary: DataFrame
    words: pa.Array
    counts: np.ndarray
    distinct: np.ndarray
    classes: np.ndarray
    transitions: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts.sum())

    def classes_of(self, tokens: list[str]) -> np.ndarray:
        """Return the class of each token, including out-of-vocabulary tokens."""
        return self.classes[_encode_tokens(pa.array(tokens, pa.string()), self.words)]


def fit_class_model(
    docs: DataFrame,
    *,
    classes: int = 32,
    clustered_words: int = 1 << 17,
    min_count: int = 3,
    passes: int = 6,
    text_column: str = "text",
) -> ClassModel:
    """Count all tokens and assign words to ``classes`` classes by exchange clustering.

    The ``clustered_words`` most frequent words with at least ``min_count`` occurrences are clustered
    individually, with ties broken lexicographically. Other words have too little context and are clustered
    by suffix bucket. Each keeps its own count: the full vocabulary stays a DataFrame and is never broadcast.

    Null texts are treated as empty and yield only EOS. Duplicate rows are counted each time.
    """
    spark = docs.sparkSession
    texts = docs.select(col(text_column).cast("string").alias("text"))
    partial_counts = map_partitions(texts, _count_tokens, "word string, count long")
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )

    frequent_words = vocabulary.filter(
        octet_length("word").between(1, _MAX_CLUSTERED_BYTES)
        & (col("count") >= min_count)
    )
    frequent_words = top_k_per_key(
        frequent_words,
        [desc("count"), col("word")],
        -floor(log2("count")),
        clustered_words,
    )
    frequent_words = frequent_words.toArrow().sort_by("place")
    words = frequent_words["word"].combine_chunks().cast(pa.string())
    broadcast_words = spark.sparkContext.broadcast(words)

    def encode_texts(rows: pa.RecordBatch) -> Columns:
        return {
            "stream": [
                _encode_tokens(
                    _tokenize(rows["text"]).flatten(), broadcast_words.value
                ).tobytes()
            ]
        }

    with Scratch(spark) as scratch:
        streams = scratch.save(
            map_texts(texts, encode_texts, "stream binary", _SLICE_BYTES), "streams"
        )
        assignments, transitions = run_exchange_clustering(
            streams, FIXED + len(words) + ENDINGS, classes, passes
        )

    def encode_vocabulary(rows: pa.RecordBatch) -> Columns:
        return {
            "number": _encode_tokens(rows["text"], broadcast_words.value),
            "count": rows["count"],
        }

    encoded_vocabulary = map_texts(
        vocabulary.toDF("text", "count"),
        encode_vocabulary,
        "number int, count long",
        16 * _SLICE_BYTES,
    )
    totals = (
        encoded_vocabulary.groupBy("number").agg(F.sum("count"), count("*")).toArrow()
    )
    counts, distinct_counts = np.zeros((2, len(assignments)), np.int64)
    counts[totals[0].to_numpy()], distinct_counts[totals[0].to_numpy()] = (
        totals[1].to_numpy(),
        totals[2].to_numpy(),
    )
    return ClassModel(
        vocabulary, words, counts, distinct_counts, assignments, transitions
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer ID with ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the whole text. Transitions and emissions use add-one
    smoothing, and unseen words share one extra entry per suffix bucket. ``base_score`` is the score
    under an add-one unigram model, and ``n_known`` counts the tokens seen in training.

    Null texts are treated as empty. Each input row yields one output row, even with a null or duplicate ID.
    Other columns are ignored, and empty input yields empty output.
    """
    is_suffix_bucket = np.arange(len(model.counts)) >= FIXED + len(model.words)
    class_totals = np.bincount(
        model.classes,
        model.counts + 1 + is_suffix_bucket * model.distinct,
        len(model.transitions),
    )
    # Rare words are first scored as unseen; the vocabulary join below adjusts for their actual counts.
    smoothed_counts = np.where(is_suffix_bucket, 1, model.counts + 1)
    emissions = np.log10(smoothed_counts / class_totals[model.classes])
    unigrams = np.log10(smoothed_counts / (model.tokens + model.distinct.sum() + 1))
    smoothed_transitions = model.transitions + 1.0
    transitions = np.log10(
        smoothed_transitions
        / smoothed_transitions[:, class_totals > 0].sum(axis=1, keepdims=True)
    )
    tables = (
        model.words,
        model.counts,
        model.classes,
        transitions,
        emissions,
        unigrams,
    )

    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
    )
    schema = "id long, n_tokens long, n_known long, base_score double, score double, rare array<string>"
    score_fn = partial(
        _score_slice, tables=docs.sparkSession.sparkContext.broadcast(tables)
    )
    scored_df = map_texts(texts, score_fn, schema, _SLICE_BYTES).withColumn(
        "row", monotonically_increasing_id()
    )
    scored_df = materialize(scored_df, "first-scores")

    known_rare_words = scored_df.select("row", explode("rare").alias("word")).join(
        model.vocabulary, "word"
    )
    adjustments_df = known_rare_words.groupBy("row").agg(
        count("*").alias("seen"), F.sum(log10(col("count") + 1)).alias("extra")
    )
    adjustment = coalesce("extra", lit(0.0))
    return scored_df.join(adjustments_df, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        (col("n_known") + coalesce("seen", lit(0))).alias("n_known"),
        (col("base_score") + adjustment).alias("base_score"),
        (col("score") + adjustment).alias("score"),
        F.pow(10.0, -(col("score") + adjustment) / col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    # Append a space so that splitting yields a trailing empty string, the EOS token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _encode_tokens(tokens: pa.Array, words: pa.Array) -> np.ndarray:
    word_indices = pc.index_in(tokens, pa.concat_arrays([pa.array([""]), words]))
    data, offsets = unpack_rows(
        pc.ascii_rtrim(tokens.filter(word_indices.is_null()), string.punctuation),
        np.uint8,
    )
    suffix_buckets = (
        hash_spans(
            data, np.maximum(offsets[:-1], offsets[1:] - _ENDING_BYTES), offsets[1:]
        )
        % ENDINGS
    )
    token_ids = word_indices.fill_null(-1).to_numpy().copy()
    token_ids[token_ids < 0] = FIXED + len(words) + suffix_buckets
    return token_ids


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> Columns:
        table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return {
            "word": totals["values"].combine_chunks(),
            "count": totals["counts_sum"].combine_chunks(),
        }

    pending_counts = []
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            pending_counts.append(
                pc.value_counts(_tokenize(batch["text"][text_slice]).flatten())
            )
            if sum(map(len, pending_counts)) >= _MAX_PENDING_COUNTS:
                yield merge_counts(pending_counts)
                pending_counts = []
    if pending_counts:
        yield merge_counts(pending_counts)


def _score_slice(rows: pa.RecordBatch, tables: Broadcast) -> Columns:
    words, counts, classes, transitions, emissions, unigrams = tables.value
    token_lists = _tokenize(rows["text"])
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    token_ids = _encode_tokens(tokens, words).astype(np.intp)
    token_classes = classes[token_ids]
    is_rare = token_ids >= FIXED + len(words)
    return {
        "id": rows["id"],
        "n_tokens": np.diff(offsets),
        "n_known": row_sums(~is_rare & (counts[token_ids] > 0), offsets),
        "base_score": row_sums(unigrams[token_ids], offsets),
        "score": row_sums(
            transitions[np.roll(token_classes, 1), token_classes]
            + emissions[token_ids],
            offsets,
        ),
        "rare": pa.ListArray.from_arrays(
            counts_to_offsets(row_sums(is_rare, offsets)), tokens.filter(is_rare)
        ),
    }
