"""Pack tokenised documents into fixed-length sequences, splitting only documents that exceed that length."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from stumpline.llm.best_fit import best_fit_decreasing
from stumpline.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    pack_matrix,
    pack_rows,
    iter_text_slices,
    unpack_rows,
)
from stumpline.llm.tokenizing import read_ranks, tokenizer_for
from stumpline.llm.words import (
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    mix64,
)

# Each distinct word is looked up once per slice, so larger slices than the default save lookups.
_SLICE_BYTES = 2 << 20
_SEGMENTS_SCHEMA = "id long, instance long, piece int, lot long, ids binary"
_SEQUENCES_SCHEMA = """shard long, sequence int, n_tokens int, n_padding int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, instances array<long>, pieces array<int>"""


def pack_documents(
    docs: DataFrame,
    *,
    length: int = 2048,
    ranks_path: str | None = None,
    shard_bytes: int = 8 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per packed sequence of ``length`` tokens, keyed by ``shard`` and ``sequence``.

    Each text is tokenised in full and terminated with an EOS token. Longer texts are split into
    segments of ``length`` tokens plus a remainder, without truncation. Segments are hash-partitioned
    into shards of about ``shard_bytes`` of text, and each shard is packed with best-fit decreasing.

    * ``input_ids`` and ``position_ids`` are packed little-endian unsigned integers; see `as_matrix`.
      Positions restart at 0 for each segment. The first ``n_tokens`` tokens are followed by
      ``n_padding`` EOS tokens with position 0.
    * ``cu_seqlens`` holds 0 followed by the end offset of each segment.
    * ``doc_ids``, ``instances`` and ``pieces`` record each segment's lineage: the integer document id,
      an instance id that distinguishes rows with the same document id, and the zero-based segment index.
      Only identical rows, whose segments are interchangeable, can share an instance id.

    A null text is treated as empty and yields only the EOS token. Rows with duplicate or null ids are
    all packed. Invalid UTF-8 is replaced with U+FFFD. Ties in segment size are broken by hash. Other
    columns are ignored, and empty input produces empty output.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
    )
    # Add a fixed per-row overhead so that shards of very short texts also stay small.
    total_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + 32)
        ).first()[0]
        or 0
    )
    hashed = texts.withColumn("name", xxhash64("id", "text"))
    segments = map_partitions(
        hashed,
        partial(_tokenise_into_segments, ranks=ranks, length=length),
        _SEGMENTS_SCHEMA,
    )
    sharded = segments.withColumn(
        "shard", pmod("lot", lit(total_bytes // shard_bytes + 1))
    )
    tokenizer = tokenizer_for(ranks.value)
    pack_shard = partial(
        _pack_shard, length=length, padding=tokenizer.dtype.type(tokenizer.end_id)
    )
    return map_groups(sharded, ["shard"], pack_shard, _SEQUENCES_SCHEMA)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and return a DataFrame that reads them back."""
    sequences.write.options(
        **{"compression": "zstd", "parquet.enable.dictionary": "false"}
    ).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(sequences: pa.Table, column: str) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` of one or more stored sequences into a matrix for training."""
    length = sequences["n_tokens"][0].as_py() + sequences["n_padding"][0].as_py()
    data, offsets = unpack_rows(sequences[column], np.uint8)
    return data.view(f"<u{offsets[1] // length}").reshape(-1, length)


def _tokenise_into_segments(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, length: int
) -> Iterator[Columns]:
    tokenizer = tokenizer_for(ranks.value)
    hash_counts = Counter()
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES)
    ):
        # Salt each row with its occurrence index so that even heavily duplicated rows spread across all shards.
        row_hashes, salts = rows["name"].to_numpy(), []
        for row_hash in row_hashes.tolist():
            salts.append(hash_counts[row_hash])
            hash_counts[row_hash] += 1
        instance_ids = mix64(row_hashes + salts).view(np.int64)

        token_ids, offsets = tokenizer.encode(rows["text"])
        counts = -(-np.diff(offsets) // length)
        row = offsets_to_row_indices(counts_to_offsets(counts))
        piece = concat_ranges(np.zeros_like(counts), counts)
        yield {
            "id": rows["id"].take(row),
            "instance": instance_ids[row],
            "piece": piece,
            "lot": mix64(instance_ids[row] + piece).view(np.int64),
            "ids": pack_rows(
                token_ids, np.append(offsets[row] + piece * length, offsets[-1])
            ),
        }


def _pack_shard(
    segments: pa.Table, length: int, padding: np.unsignedinteger
) -> Columns:
    token_ids, offsets = unpack_rows(segments["ids"], padding.dtype)
    hash_order = np.argsort(segments["lot"].to_numpy(), kind="stable")
    bins = best_fit_decreasing(np.diff(offsets)[hash_order], length)
    order = hash_order[np.argsort(bins, kind="stable")]
    bin_offsets = counts_to_offsets(np.bincount(bins))
    sizes = np.diff(offsets)[order]
    sequence_indices = offsets_to_row_indices(bin_offsets)
    token_counts = row_sums(sizes, bin_offsets)
    ends = np.cumsum(sizes) - counts_to_offsets(token_counts)[sequence_indices]

    input_ids = np.full((len(token_counts), length), padding)
    positions = np.arange(length, dtype="<u2" if length <= 1 << 16 else "<u4")
    position_ids = np.zeros(input_ids.shape, positions.dtype)
    for row, end, size, start in zip(
        sequence_indices, ends, sizes, offsets[order], strict=True
    ):
        input_ids[row, end - size : end] = token_ids[start : start + size]
        position_ids[row, end - size : end] = positions[:size]

    def group_by_sequence(column: str) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            bin_offsets, segments[column].take(order).combine_chunks()
        )

    cu_seqlens = np.insert(ends, bin_offsets[:-1], 0).astype(np.int32)
    return {
        "shard": np.full(len(token_counts), segments["shard"][0].as_py()),
        "sequence": np.arange(len(token_counts)),
        "n_tokens": token_counts,
        "n_padding": length - token_counts,
        "input_ids": pack_matrix(input_ids),
        "position_ids": pack_matrix(position_ids),
        "cu_seqlens": pa.ListArray.from_arrays(
            bin_offsets + np.arange(len(bin_offsets)), cu_seqlens
        ),
        "doc_ids": group_by_sequence("id"),
        "instances": group_by_sequence("instance"),
        "pieces": group_by_sequence("piece"),
    }
