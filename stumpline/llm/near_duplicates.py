"""Near-duplicate detection with MinHash bands, odd sketches and exact verification on full shingle sets."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from stumpline.llm.joining import hint_shuffle_hash_join
from stumpline.llm.linking import LinkResult, find_connected_components, link_groups
from stumpline.llm.odd_sketches import (
    SimilarityConfig,
    compute_band_keys,
    compute_minhash_samples,
    compute_odd_sketches,
    compute_shingle_sets,
    hamming_distances,
)
from stumpline.llm.rare_shingles import rare_shingle_buckets
from stumpline.llm.tasks import (
    Columns,
    pack_matrix,
    pack_rows,
    unpack_rows,
    with_computed_columns,
)
from stumpline.llm.words import counts_to_offsets, concat_ranges, row_sums
from stumpline.operators.joins import null_safe_join, anti_join
from stumpline.sources.scratch import Scratch, materialize

# Shingle budget per block. A block holds fewer documents than requested if their total would exceed it.
_BLOCK_SHINGLES = 1_000_000
# Above this many blocks of unmatched documents, a fallback search is cheaper than comparing each with its whole group.
_MAX_UNMATCHED_BLOCKS = 4


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = 1000,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest integer id in a connected component of near-duplicates, and the
    document with that id is kept. There are three steps, none of which caps the number of candidates:

    1. Deduplicate documents with identical shingle sets, keeping one representative.
    2. Filter the candidates in each MinHash bucket with odd sketches and cluster those that match.
    3. Re-read only the clustered documents and verify their links on full shingle sets.

    Many pages sharing a template can fill a bucket without being near-duplicates. Comparing all pairs
    would be quadratic, so steps 2 and 3 are rerun for them using `rare_shingle_buckets`, which loses
    no links. Each task compares about ``block_documents`` documents at a time; this setting does not
    affect the result.

    A text that is null or has no words has no shingles and forms its own component. Texts are never
    truncated. Rows that share an id each get an output row and belong to the same component. Rows
    with a null id are never linked and are kept with a null component. Other columns are ignored,
    and empty input gives empty output.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("node"),
        col(text_column).cast("string").alias("text"),
    )
    texts = texts.withColumn("content", xxhash64("text"))
    with Scratch(docs.sparkSession) as scratch:
        schema = (
            "n_shingles long, fingerprint binary, buckets array<long>, sketch binary"
        )
        signed = with_computed_columns(
            texts,
            [col("text")],
            partial(_compute_signatures, similarity=similarity),
            schema,
        )
        signed = scratch.save(signed.drop("text"), "signatures")

        linkable = signed.filter(col("node").isNotNull() & (col("n_shingles") > 0))
        exact_links = scratch.save(_link_exact_duplicates(linkable), "copies")
        representatives = linkable.join(
            exact_links, ["node", "fingerprint"], "left_anti"
        )
        find_links = partial(
            _link_near_duplicates,
            similarity=similarity,
            block_documents=block_documents,
            scratch=scratch,
        )
        links, overflow_nodes = find_links(
            representatives, texts, name="bands", max_stray_blocks=_MAX_UNMATCHED_BLOCKS
        )
        overflow_nodes = scratch.save(overflow_nodes.distinct(), "crowd")
        if not overflow_nodes.isEmpty():
            rebucketed, overflow_texts = _rebucket_by_rare_shingles(
                representatives.join(overflow_nodes, "node"), texts, similarity, scratch
            )
            links = links.union(
                find_links(
                    rebucketed, overflow_texts, name="crowd", max_stray_blocks=math.inf
                ).links
            )
        components = find_connected_components(
            links.union(exact_links.select("node", "parent")), scratch, "components"
        )

        assignments = signed.join(components, "node", "left").select(
            col("node").alias(id_column),
            "n_shingles",
            coalesce("parent", "node").alias("component_id"),
            col("parent").isNull().alias("kept"),
        )
        return materialize(assignments, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per component from `group_near_duplicates`, leaving all columns unchanged.

    If several rows share the kept id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = group_near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    with_id = groups.filter(col(id_column).isNotNull())
    repeated_ids = materialize(
        with_id.filter("kept").groupBy(id_column).count().filter("count > 1"),
        "repeated-ids",
    )
    excluded_ids = (
        with_id.filter(~col("kept"))
        .select(id_column)
        .union(repeated_ids.select(id_column))
    )
    deduplicated = anti_join(docs, hint_shuffle_hash_join(excluded_ids.distinct()))
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(repeated_ids, id_column, "left_semi").select(
            struct("*").alias("row")
        )
        window = Window.partitionBy(col("row")[id_column]).orderBy(
            col("row")[text_column], to_json("row")
        )
        first_rows = repeated_rows.withColumn(
            "place", row_number().over(window)
        ).filter("place = 1")
        deduplicated = deduplicated.unionByName(first_rows.select("row.*"))
    return deduplicated


def _compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    samples = compute_minhash_samples(shingles, offsets, similarity.samples)
    return {
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "buckets": list(compute_band_keys(samples, similarity)),
        "sketch": pack_matrix(compute_odd_sketches(samples, similarity.sketch_bits)),
    }


def _link_exact_duplicates(signed: DataFrame) -> DataFrame:
    """Link each document to the smallest id with the same shingle set, excluding self-links."""
    id_ranges = signed.groupBy("fingerprint").agg(
        F.min("node").alias("parent"), F.max("node").alias("last")
    )
    duplicate_groups = id_ranges.filter(col("parent") != col("last")).drop("last")
    return null_safe_join(
        signed.select("node", "fingerprint"), duplicate_groups, ["fingerprint"]
    ).filter("node != parent")


def _link_near_duplicates(
    signed: DataFrame,
    texts: DataFrame,
    *,
    similarity: SimilarityConfig,
    block_documents: int,
    scratch: Scratch,
    name: str,
    max_stray_blocks: float,
) -> LinkResult:
    """Link near-duplicates that share one of their ``buckets``, filtering by sketch and verifying on shingle sets."""
    sketch_matcher, set_matcher = (
        partial(matcher, similarity=similarity)
        for matcher in (_sketch_matcher, _set_matcher)
    )
    candidates = scratch.save(_candidates(signed, scratch), f"{name}-candidates")
    bucket_members = candidates.withColumns(
        {"group": explode("groups"), "load": lit(1 / block_documents)}
    )
    bucket_members = bucket_members.drop("groups", "content")
    sketch_result = link_groups(
        bucket_members, sketch_matcher, scratch, f"{name}-buckets", max_stray_blocks
    )
    clusters = find_connected_components(
        sketch_result.links, scratch, f"{name}-families"
    )

    load = least(
        greatest(col("n_shingles") / _BLOCK_SHINGLES, lit(1 / block_documents)),
        lit(1.0),
    )
    cluster_members = scratch.save(
        _build_candidate_shingle_sets(texts, candidates, clusters, similarity),
        f"{name}-sets",
    )
    verified_result = link_groups(
        cluster_members.withColumn("load", load),
        set_matcher,
        scratch,
        f"{name}-sets",
        max_stray_blocks,
    )
    return LinkResult(
        verified_result.links, sketch_result.crowd.union(verified_result.crowd)
    )


def _rebucket_by_rare_shingles(
    signed: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the signatures with ``buckets`` based on rare shingles instead of bands, and the corresponding texts."""

    def compute_shingle_lists(text_batch: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(text_batch, similarity.shingle_words)
        return {"shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))}

    join_keys = ["node", "content"]
    matched_texts = texts.join(
        hint_shuffle_hash_join(signed.select(*join_keys).distinct()), join_keys
    ).distinct()
    with_shingles = scratch.save(
        with_computed_columns(
            matched_texts, [col("text")], compute_shingle_lists, "shingles array<long>"
        ),
        "crowd-texts",
    )
    buckets = rare_shingle_buckets(with_shingles, similarity.percent, scratch)
    return signed.drop("buckets").join(buckets, join_keys), with_shingles.drop(
        "shingles"
    )


def _candidates(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Return documents that share a bucket, with their ``groups`` and total shared bucket size as ``centrality``.

    The group id is a hash of the bucket's members, so buckets with identical members are processed only once.
    """
    representatives = scratch.save(representatives, "originals")
    entries = representatives.select("node", explode("buckets").alias("bucket"))
    member_hash_sum = F.sum(xxhash64("node").cast("decimal(19,0)"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), xxhash64(member_hash_sum).alias("group")
    )
    shared_entries = entries.join(
        scratch.save(buckets.filter(col("size") > 1), "shared-buckets"), "bucket"
    )
    node_groups = shared_entries.groupBy("node").agg(
        collect_set("group").alias("groups"), F.sum("size").alias("centrality")
    )
    return (
        representatives.drop("buckets", "fingerprint")
        .join(node_groups, "node")
        .distinct()
    )


def _build_candidate_shingle_sets(
    texts: DataFrame,
    candidates: DataFrame,
    clusters: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the full shingle set of each cluster member, with its cluster id as ``group``."""

    def compute_packed_shingles(text_batch: pa.Array) -> Columns:
        return {
            "shingles": pack_rows(
                *compute_shingle_sets(text_batch, similarity.shingle_words)
            )
        }

    roots = clusters.select(col("parent").alias("node"), "parent").distinct()
    members = candidates.drop("groups").join(
        clusters.union(roots).toDF("node", "group"), "node"
    )
    member_texts = texts.join(hint_shuffle_hash_join(members), ["node", "content"])
    with_shingles = with_computed_columns(
        member_texts, [col("text")], compute_packed_shingles, "shingles binary"
    )
    # Deduplicate to avoid skew: identical rows would all hash to the same block.
    return with_shingles.drop("text", "content").distinct()


def _sketch_matcher(
    block: pa.Table, similarity: SimilarityConfig
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher that filters near-duplicate candidates by size ratio and sketch Hamming distance."""
    sizes = block["n_shingles"].to_numpy()
    sketches = unpack_rows(block["sketch"], np.uint64)[0].reshape(len(sizes), -1)
    max_distance = similarity.max_distance

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        row_size = sizes[row]
        candidate_sizes = sizes[candidates]
        candidates = candidates[
            100 * np.minimum(row_size, candidate_sizes)
            >= similarity.percent * np.maximum(row_size, candidate_sizes)
        ]
        return candidates[
            hamming_distances(sketches[row], sketches[candidates]) <= max_distance
        ]

    return find_matches


def _set_matcher(
    block: pa.Table, similarity: SimilarityConfig
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher that filters candidates by sketch, then by exact Jaccard similarity of their shingle sets."""
    filter_by_sketch = _sketch_matcher(block, similarity)
    shingles, offsets = unpack_rows(block["shingles"], np.uint64)
    sizes = np.diff(offsets)
    percent = similarity.percent
    # Pairwise overlap is bounded by a document's overlap with the rest of the block, which prunes most templated pages.
    _, shingle_ids, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    max_overlap = row_sums(doc_frequencies[shingle_ids] > 1, offsets)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        can_match = (100 + percent) * np.minimum(
            max_overlap[row], max_overlap[candidates]
        ) >= percent * (sizes[row] + sizes[candidates])
        candidates = filter_by_sketch(row, candidates[can_match])
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        overlap = row_sums(
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles,
            counts_to_offsets(sizes[candidates]),
        )
        return candidates[
            100 * overlap >= percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    return find_matches
