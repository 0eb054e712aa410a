"""Test that sequence packing round-trips every text and matches a naive best-fit-decreasing implementation."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.best_fit import best_fit_decreasing
from stumpline.llm.packing import as_matrix, pack_documents, write_packed
from stumpline.llm.tokenizing import read_ranks, tokenizer_for
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def unpack_sequences(sequences):
    """Validate the layout of every sequence and return a Counter of decoded (doc_id, text) pairs."""
    table = sequences.toArrow()
    tokenizer = tokenizer_for(read_ranks())
    pieces_by_doc = defaultdict(dict)
    matrices = (
        as_matrix(table, "input_ids").tolist(),
        as_matrix(table, "position_ids").tolist(),
    )
    for row, token_ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        spans = list(pairwise(row["cu_seqlens"]))
        assert (
            positions
            == [position for start, end in spans for position in range(end - start)]
            + [0] * row["n_padding"]
        )
        assert token_ids[row["n_tokens"] :] == [tokenizer.end_id] * row["n_padding"]
        for *doc_key, piece, (start, end) in zip(
            row["doc_ids"], row["instances"], row["pieces"], spans, strict=True
        ):
            pieces_by_doc[tuple(doc_key)].setdefault(piece, []).append(
                token_ids[start:end]
            )
    doc_counts = Counter()
    for (doc_id, _), doc_pieces in pieces_by_doc.items():
        assert all(
            len(doc_pieces[piece][0]) == len(matrices[0][0])
            for piece in range(len(doc_pieces) - 1)
        )
        (copies,) = {len(occurrences) for occurrences in doc_pieces.values()}
        *token_ids, end = (
            token for piece in range(len(doc_pieces)) for token in doc_pieces[piece][0]
        )
        assert end == tokenizer.end_id
        doc_counts[doc_id, tokenizer.encoding.decode(token_ids)] += copies
    return doc_counts


def test_sample_documents_round_trip_with_low_padding(spark, sample_tables):
    sequences = queries.packed_sequences(spark, sample_tables)
    docs = queries.read_table(spark, sample_tables, "documents").collect()
    assert unpack_sequences(sequences) == Counter(
        (row.doc_id, row.text) for row in docs
    )
    assert sequences.agg(F.sum("n_padding") / F.sum("n_tokens")).first()[0] < 0.01


def test_edge_case_and_duplicate_rows_round_trip_across_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" + " a" * 62,
        "a" + " a" * 63,
        *[generate_text(1, 90)] * 30,
    ]
    doc_ids = [*range(12), None, *[7] * 30]
    docs = documents(spark, texts, doc_id=doc_ids).withColumns(
        {"shard": lit(1), "id": lit("mine")}
    )
    sequences = write_packed(
        pack_documents(docs, length=64, shard_bytes=50_000), str(tmp_path / "packed")
    )
    assert unpack_sequences(sequences) == Counter(
        (doc_id, text or "") for doc_id, text in zip(doc_ids, texts, strict=True)
    )
    assert sequences.select("shard").distinct().count() > 5
    assert sequences.select("shard", "sequence").distinct().count() == sequences.count()


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        write_packed(
            pack_documents(documents(spark, [])), str(tmp_path / "packed")
        ).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \n\t  'sa1.é😀"), min_size=1))
def test_chunked_encoding_matches_full_text_encoding(texts):
    tokenizer = tokenizer_for(read_ranks())
    token_ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


@pytest.mark.parametrize("run", [" ", "\n", "\u3000\t", "a", "7", "!"])
def test_tokenizer_round_trips_over_a_million_repeated_characters(run):
    tokenizer = tokenizer_for(read_ranks())
    text = f"before{run * 1_100_000}after"
    *token_ids, last_token = tokenizer.encode(pa.array([text]))[0].tolist()
    assert (
        last_token == tokenizer.end_id and tokenizer.encoding.decode(token_ids) == text
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), min_size=1), st.integers(16, 33))
def test_best_fit_decreasing_matches_linear_scan(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes), capacity), sizes)
    ) == sorted(loads)
