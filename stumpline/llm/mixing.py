"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998)."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stumpline.llm.joining import hint_shuffle_hash_join
from stumpline.llm.tasks import Columns, map_groups, with_computed_columns
from stumpline.llm.words import mix64, split_words
from stumpline.operators.joins import null_safe_join
from stumpline.sources.scratch import Scratch, materialize

# A sampling unit is all rows with the same id, source and size. ``room`` is its capacity in words,
# and ``mass`` is the amount of that capacity currently allocated.
_UNIT_SCHEMA = "id long, source string, size long, rows long, lot long, branch long, room long, mass double"


def compute_document_sizes(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer ``id``, ``source`` and ``size`` in words (0 for null text), materialized for reuse."""
    return materialize(
        _with_word_count(docs, id_column, source_column, text_column).drop("row"),
        "document-sizes",
    )


def assign_round_robin_weights(
    sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last.

    Sources are numbered with a distributed sort, so this scales to any number of sources.
    """
    sorted_sources = sizes.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = sorted_sources.withColumns(
        {"part": spark_partition_id(), "row": monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "ordered-sources")
    offsets, n_preceding = {}, 0
    for partition_id, first_row_id, n_rows in sorted(
        indexed.groupBy("part").agg(F.min("row"), count("*")).collect()
    ):
        offsets[partition_id], n_preceding = (
            n_preceding - first_row_id,
            n_preceding + n_rows,
        )
    offset = map_from_arrays(lit([-1, *offsets]), lit([0, *offsets.values()]))[
        col("part")
    ]
    weight_index = pmod(col("row") + offset, lit(len(weight_cycle))).cast("int")
    return indexed.select(
        "source",
        lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, *, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, both in words.

    A budget of ``share`` times the total word count is allocated in proportion to ``weight``. Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed by
    weight until no target exceeds its cap. A null source is treated like any other source. Sources
    without a positive weight get a target of zero, and multiple weights for a source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        null_safe_join(source_sizes, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        ),
        "sources",
    )

    cap = col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= cap
        agg_exprs = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_words, capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        # The scale is the number of words per unit of weight. It increases as more sources reach their cap.
        next_scale = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return sources.select(
                "source",
                "source_size",
                least(col("weight") * scale, cap).alias("target"),
            )
        scale = next_scale


def sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, *, seed: int = 0, fan_in: int = 1024
) -> DataFrame:
    """Add ``source_size``, ``target`` and the sampled ``copies`` to each row from `compute_document_sizes`.

    A document's expected copy count is target / source_size. The integer part is guaranteed, and the
    fractional part is the probability of one extra copy. Pairs of undecided documents within a source
    randomly exchange probability mass, measured in words, preserving both expectations, so that one
    reaches probability 0 or 1. Each group of about ``fan_in`` documents leaves at most one undecided.
    These are combined in a tree reduction with the same fan-in, which keeps tasks small even for the
    largest source. The last undecided document is rounded to the nearer outcome, so a source misses
    its target by at most half a document.

    The result depends on ``seed``, not on partitioning or row order. Documents with no words get
    zero copies. Rows with the same id, source and size, including nulls, are sampled as one document
    and get the same count. Empty input gives empty output.
    """
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    units = sizes.groupBy("id", "source", "size").agg(count("*").alias("rows"))
    leaf_counts = sizes.groupBy("source").agg(ceil(count("*") / fan_in).alias("leaves"))
    with Scratch(sizes.sparkSession) as scratch:
        sources = scratch.save(
            null_safe_join(leaf_counts, targets, ["source"]), "sources"
        )
        unit_hash = xxhash64(lit(seed), "id", "source", "size")
        capacity = col("size") * col("rows")
        undecided = null_safe_join(units, sources, ["source"]).withColumns(
            {
                "lot": unit_hash,
                "branch": pmod(unit_hash, col("leaves")),
                "room": capacity,
                "mass": capacity * (rate - floor(rate)),
            }
        )
        n_branches, decided = sources.agg(F.max("leaves")).first()[0] or 1, []
        while True:
            sample_branch = partial(
                _run_pivotal_sampling, level=len(decided), is_root=n_branches == 1
            )
            sampled = scratch.save(
                map_groups(
                    undecided, ["source", "branch"], sample_branch, _UNIT_SCHEMA
                ),
                f"level-{len(decided)}",
            )
            is_undecided = (col("mass") > 0) & (col("mass") < col("room"))
            decided.append(sampled.filter(~is_undecided))
            if n_branches == 1:
                break
            undecided = sampled.filter(is_undecided).withColumn(
                "branch", floor(col("branch") / fan_in)
            )
            n_branches = -(-n_branches // fan_in)

        copies = when(
            col("size") > 0, floor(rate) + (col("mass") > 0).cast("long")
        ).otherwise(0)
        copy_counts = null_safe_join(
            reduce(DataFrame.union, decided), sources, ["source"]
        ).withColumn("copies", copies)
        copy_counts = copy_counts.select(
            "id", "source", "size", "source_size", "target", "copies"
        )
        return materialize(
            null_safe_join(sizes, copy_counts, ["id", "source", "size"]), "mix"
        )


def repeat_documents(
    docs: DataFrame,
    copy_counts: DataFrame,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Repeat each row according to its count from `sample_copy_counts`, leaving all columns unchanged."""
    join_keys = ["id", "source", "size"]
    positive_counts = (
        copy_counts.filter(col("copies") > 0).select(*join_keys, "copies").distinct()
    )
    sampled_docs = null_safe_join(
        _with_word_count(docs, id_column, source_column, text_column),
        hint_shuffle_hash_join(positive_counts),
        join_keys,
    )
    return sampled_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _with_word_count(
    docs: DataFrame, id_column: str, source_column: str, text_column: str
) -> DataFrame:
    columns = [
        col(id_column).cast("long"),
        col(source_column).cast("string"),
        col(text_column).cast("string"),
    ]
    df = docs.select(*columns, struct("*")).toDF("id", "source", "text", "row")
    with_size = with_computed_columns(
        df,
        [col("text")],
        lambda texts: {"size": split_words(texts).counts},
        "size long",
    )
    return with_size.drop("text")


def _run_pivotal_sampling(units: pa.Table, level: int, is_root: bool) -> Columns:
    """Run pivotal sampling within one tree node, largest units first so the undecided one tends to be small."""
    units = (
        units.sort_by([("room", "descending"), ("lot", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    capacities = units["room"].to_pylist()
    masses = units["mass"].to_pylist()
    draws = (mix64(mix64(units["lot"].to_numpy()) + np.uint64(level)) >> 11) / 2.0**53
    pivot = None
    for unit, draw in enumerate(draws.tolist()):
        if not 0 < masses[unit] < capacities[unit]:
            continue
        if pivot is not None:
            gain = min(capacities[pivot] - masses[pivot], masses[unit])
            loss = min(masses[pivot], capacities[unit] - masses[unit])
            recipient, donor = (
                (pivot, unit) if draw * (gain + loss) < loss else (unit, pivot)
            )
            total_mass = masses[pivot] + masses[unit]
            masses[recipient] = min(total_mass, capacities[recipient])
            masses[donor] = total_mass - masses[recipient]
        pivot = next(
            (
                i
                for i in (pivot, unit)
                if i is not None and 0 < masses[i] < capacities[i]
            ),
            None,
        )
    if is_root and pivot is not None:
        masses[pivot] = capacities[pivot] * round(masses[pivot] / capacities[pivot])
    return {**dict(zip(units.schema.names, units.columns, strict=True)), "mass": masses}
