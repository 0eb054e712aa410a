"""Detect benchmark items in documents, either verbatim or with different numbers, names and units."""

from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stumpline.llm.tasks import Columns, map_texts, with_computed_columns
from stumpline.llm.templates import Tokens, tokenize_texts
from stumpline.llm.window_matching import (
    WindowGroups,
    LeakRule,
    find_contaminated_ids,
    group_windows,
    find_leaked_classes,
)
from stumpline.llm.words import counts_to_offsets
from stumpline.operators.joins import null_safe_join
from stumpline.sources.scratch import Scratch, materialize

_WINDOWS_SCHEMA = """id long, content long, masked boolean, hash long, place int, first int, last int,
    slots array<long>, plain array<int>"""
# Size in bits of the broadcast bitmap filter: 16 MB, regardless of the benchmark's size.
_FILTER_BITS = 1 << 27


class LeakClasses(NamedTuple):
    """All leaks in compact form. Joining the two tables on ``class_id`` gives the rows of `find_leaks`."""

    documents: DataFrame
    members: DataFrame


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **settings: Any
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that has leaked into it.

    Both sides are tokenized verbatim and as templates (see `stumpline.llm.templates`), and their sliding
    windows of ``window`` (default 8) tokens are joined on hash. Matches at the same offset form a passage.
    Slots alone can match by chance, so a passage must contain half a window of plain words, not necessarily
    adjacent, or cover the whole item. Its slots are consistent if item values map one-to-one to document
    values, so that "Tom" does not map to both "Ann" and "Eve": the smaller of the two distinct value
    counts must be at least ``min_consistency`` (default 0.8) times the number of distinct pairs.

    An item has leaked if consistent passages cover ``min_tokens`` (default 13) of its tokens, or all of a
    shorter item. Each row has ``covered_tokens``, ``item_tokens`` and ``reparameterised``, which is true
    if the template match covers more than the verbatim match. Items with fewer than ``min_item_tokens``
    (default 5) tokens are skipped because they would match by chance.

    Every leaked item is listed, even if other items share its wording or all of its tokens, so n documents
    matching m items produce n * m rows. Use `find_leak_classes` for a compact result.

    Texts (``text_column``) are scanned in full and never shuffled: a fixed-size bitmap filters out most
    non-matching windows before the join. Null and empty texts match nothing, and rows with a null id are
    skipped. Rows that share an id count as one document. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    documents, members = _find_classes(docs, benchmark, id_column, settings)
    return null_safe_join(documents, members, ["class_id"]).select(
        col("id").alias(id_column),
        "item_id",
        "covered_tokens",
        "item_tokens",
        "reparameterised",
    )


def find_leak_classes(
    docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **settings: Any
) -> LeakClasses:
    """Return the leaks from `find_leaks`, grouping equal-length items with identical matches into one class.

    ``documents`` has the id, ``class_id``, ``covered_tokens`` and ``reparameterised``. ``members`` has
    ``class_id``, ``item_id`` and ``item_tokens`` for each item that shares a window with any document.
    """
    documents, members = _find_classes(docs, benchmark, id_column, settings)
    return LeakClasses(documents.withColumnRenamed("id", id_column), members)


def find_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **settings: Any
) -> DataFrame:
    """Return the distinct document ids that `find_leaks` would report, without the cost of listing every item."""
    with Scratch(docs.sparkSession) as scratch:
        groups, rule = _prepare_search(docs, benchmark, id_column, scratch, **settings)
        return materialize(
            find_contaminated_ids(groups, rule, scratch), "contaminated"
        ).toDF(id_column)


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_column: str = "doc_id"
) -> DataFrame:
    """Drop rows whose id is in the result of `find_contaminated` or `find_leaks`, leaving all columns unchanged."""
    contaminated_ids = leaks.select(id_column)
    return docs.join(
        contaminated_ids, docs[id_column] == contaminated_ids[id_column], "left_anti"
    )


def _find_classes(
    docs: DataFrame, benchmark: DataFrame, id_column: str, settings: dict[str, Any]
) -> LeakClasses:
    with Scratch(docs.sparkSession) as scratch:
        groups, rule = _prepare_search(docs, benchmark, id_column, scratch, **settings)
        documents = materialize(find_leaked_classes(groups, rule, scratch), "leaks")
        return LeakClasses(documents, materialize(groups.members, "leak-classes"))


def _prepare_search(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    scratch: Scratch,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
    min_consistency: float = 0.8,
    text_column: str = "text",
) -> tuple[WindowGroups, LeakRule]:
    items = benchmark.select(
        col("item_id").cast("long").alias("id"), col("text").cast("string")
    ).dropna()
    items = with_computed_columns(
        items,
        [col("text")],
        _compute_item_stats,
        "content long, item_tokens int, template_tokens int",
    )
    items = items.filter(col("item_tokens") >= min_item_tokens)
    items = items.groupBy("id", "content", "item_tokens", "template_tokens").agg(
        F.min("text").alias("text")
    )
    items = scratch.save(items, "items")
    lengths = items.select(
        explode(array("item_tokens", "template_tokens")).alias("tokens")
    )
    short_lengths = (
        lengths.filter(col("tokens").between(min_item_tokens, window - 1))
        .distinct()
        .collect()
    )
    widths = [window, *(row.tokens for row in short_lengths)]
    item_windows = map_texts(
        items, partial(_extract_item_windows, widths=widths), _WINDOWS_SCHEMA
    )
    item_windows = scratch.save(
        item_windows.join(
            items.select("id", "content", "item_tokens"), ["id", "content"]
        ),
        "item-windows",
    )

    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_windows)
    )
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).cast("string").alias("text"),
    )
    texts = texts.dropna().withColumn("content", xxhash64("text"))
    doc_windows = map_texts(
        texts,
        partial(_extract_document_windows, widths=widths, bitmap=bitmap),
        _WINDOWS_SCHEMA,
    )
    rule = LeakRule(min_tokens, min_consistency, min_plain_words=(window + 1) // 2)
    return group_windows(doc_windows, item_windows, scratch), rule


def _compute_item_stats(texts: pa.Array) -> Columns:
    tokenizations = tokenize_texts(texts)
    hash_pairs = zip(
        *(np.split(tokens.hashes, tokens.bounds[1:-1]) for tokens in tokenizations),
        strict=True,
    )
    content_hashes = np.array(
        [xxhash.xxh3_64_intdigest(np.concatenate(pair)) for pair in hash_pairs],
        np.uint64,
    )
    item_tokens, template_tokens = (np.diff(tokens.bounds) for tokens in tokenizations)
    return {
        "content": content_hashes.view(np.int64),
        "item_tokens": item_tokens,
        "template_tokens": template_tokens,
    }


def _extract_item_windows(rows: pa.RecordBatch, widths: Sequence[int]) -> Columns:
    """Extract all windows of ``widths[0]`` tokens, plus windows of the other widths that span a whole short item."""
    batches = []
    for masked, tokens in enumerate(tokenize_texts(rows["text"])):
        lengths = np.repeat(np.diff(tokens.bounds), np.diff(tokens.bounds))
        for width in widths:
            hashes, starts = tokens.windows(width)
            selected = np.minimum(lengths[starts], widths[0]) == width
            batches.append(
                _build_window_batch(
                    rows,
                    tokens,
                    bool(masked),
                    width,
                    hashes[selected],
                    starts[selected],
                )
            )
    return pa.concat_batches(batches)


def _extract_document_windows(
    rows: pa.RecordBatch, widths: Sequence[int], bitmap: Broadcast
) -> Columns:
    batches = []
    for masked, tokens in enumerate(tokenize_texts(rows["text"])):
        for width in widths:
            hashes, starts = tokens.windows(width)
            bit_idx = hashes & _FILTER_BITS - 1
            candidates = np.flatnonzero(
                bitmap.value.take(bit_idx >> 6) >> (bit_idx & 63) & 1
            )
            batches.append(
                _build_window_batch(
                    rows,
                    tokens,
                    bool(masked),
                    width,
                    hashes[candidates],
                    starts[candidates],
                )
            )
    return pa.concat_batches(batches)


def _build_window_batch(
    rows: pa.RecordBatch,
    tokens: Tokens,
    masked: bool,
    width: int,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch with each window's position, verbatim token span, slot values and plain word positions."""
    row_idx = np.searchsorted(tokens.bounds, starts, side="right") - 1
    text_starts = tokens.bounds[row_idx]
    token_idx = starts[:, None] + np.arange(width)
    is_slot = tokens.is_slot[token_idx]
    slot_values = pa.ListArray.from_arrays(
        counts_to_offsets(is_slot.sum(axis=1)),
        tokens.values[token_idx[is_slot]].view(np.int64),
    )
    plain_positions = pa.ListArray.from_arrays(
        counts_to_offsets((~is_slot).sum(axis=1)),
        (token_idx - text_starts[:, None])[~is_slot],
    )
    columns = {
        "id": rows["id"].take(row_idx),
        "content": rows["content"].take(row_idx),
        "masked": np.full(len(row_idx), masked),
        "hash": hashes,
        "place": starts - text_starts,
        "first": tokens.firsts[starts] - tokens.firsts[text_starts],
        "last": tokens.firsts[starts + width] - tokens.firsts[text_starts] - 1,
        "slots": slot_values,
        "plain": plain_positions,
    }
    return pa.record_batch(columns)


def _build_bitmap_filter(windows: DataFrame) -> np.ndarray:
    bit_idx = pmod("hash", lit(_FILTER_BITS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    words = (
        windows.groupBy(shiftright(bit_idx, 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap
