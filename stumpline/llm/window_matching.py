"""Match document windows against benchmark item windows without a many-to-many join explosion.

Thousands of benchmark items may start with the same instruction, and a corpus may repeat it in
millions of documents. A plain join would produce their cross product. Instead, items that match
documents identically are grouped into a *class*, documents that match items identically are grouped
into a *kind*, and only one representative of each group is evaluated.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stumpline.operators.joins import semi_join, null_safe_join, anti_join
from stumpline.sources.scratch import Scratch

_WINDOW_KEY = ["hash", "masked"]
_TEXT_KEY = ["id", "content"]
_ITEM_COLUMNS = {"place": "item_place", "slots": "item_slots"}


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds: minimum token coverage per item and the criteria for a passage to count."""

    min_tokens: int
    min_consistency: float
    min_plain_words: int

    def suffices(self, covered_tokens: Column) -> Column:
        """Check whether the covered token count reaches ``min_tokens``, or ``item_tokens`` for a shorter item."""
        return covered_tokens >= least("item_tokens", lit(self.min_tokens))


class WindowGroups(NamedTuple):
    """Document ``kinds``, class ``members``, and the windows per kind (``seen``) and per class (``sought``)."""

    kinds: DataFrame
    members: DataFrame
    seen: DataFrame
    sought: DataFrame


def group_windows(
    doc_df: DataFrame, item_df: DataFrame, scratch: Scratch
) -> WindowGroups:
    """Group documents and items by their slot pattern and the windows they share with the other side."""
    doc_df = semi_join(
        doc_df.drop("first", "last", "plain"), item_df.select(*_WINDOW_KEY).distinct()
    )
    start = F.min("place").over(Window.partitionBy(*_TEXT_KEY, "masked"))
    doc_df = scratch.save(
        doc_df.withColumn("place", col("place") - start), "seen-windows"
    )
    item_df = scratch.save(
        semi_join(item_df, doc_df.select(*_WINDOW_KEY).distinct()), "found-windows"
    )

    kinds = scratch.save(
        _compute_fingerprints(doc_df)
        .groupBy("id")
        .agg(_unordered_hash("fingerprint").alias("kind")),
        "kinds",
    )
    classes = _compute_fingerprints(item_df, "item_tokens").withColumnRenamed(
        "fingerprint", "class_id"
    )
    classes = scratch.save(classes, "classes")
    kind_reps = kinds.groupBy("kind").agg(F.min("id").alias("id"))
    class_reps = (
        classes.groupBy("class_id")
        .agg(F.min(struct(*_TEXT_KEY)).alias("text"))
        .select("class_id", "text.*")
    )
    return WindowGroups(
        kinds,
        classes.select("class_id", col("id").alias("item_id"), "item_tokens"),
        scratch.save(doc_df.join(kind_reps, "id").drop("id"), "kind-windows"),
        scratch.save(
            item_df.join(class_reps, _TEXT_KEY)
            .drop(*_TEXT_KEY)
            .withColumnsRenamed(_ITEM_COLUMNS),
            "class-windows",
        ),
    )


def find_leaked_classes(
    groups: WindowGroups, rule: LeakRule, scratch: Scratch
) -> DataFrame:
    """Return one row per document ``id`` and ``class_id`` that leaked into it."""
    leaks = scratch.save(
        _find_leaks(_match_windows(groups.seen, groups.sought, _is_seed()), rule),
        "kind-leaks",
    )
    return null_safe_join(groups.kinds, leaks, ["kind"]).drop("kind")


def find_contaminated_ids(
    groups: WindowGroups, rule: LeakRule, scratch: Scratch
) -> DataFrame:
    """Return the distinct document ids that `find_leaked_classes` would report.

    One leak is enough to flag a document, so the first pass checks only one class per window. The
    second pass checks the documents that are still unflagged against all classes.
    """
    min_classes = groups.sought.groupBy(*_WINDOW_KEY).agg(
        F.min("class_id").alias("leading")
    )
    item_df = null_safe_join(groups.sought, min_classes, _WINDOW_KEY)
    is_min = col("class_id") == col("leading")
    first_pass = scratch.save(
        _find_leaks(
            _match_windows(groups.seen, item_df, _is_seed() & is_min), rule
        ).select("kind"),
        "first-leaks",
    )
    second_pass = _find_leaks(
        _match_windows(anti_join(groups.seen, first_pass), groups.sought, _is_seed()),
        rule,
    ).select("kind")
    return semi_join(
        groups.kinds,
        scratch.save(first_pass.union(second_pass).distinct(), "leaked-kinds"),
    ).select("id")


def _compute_fingerprints(windows: DataFrame, *extra_keys: str) -> DataFrame:
    """Fingerprint each text by its windows and by which slots are equal, ignoring the actual slot values."""
    feature_cols = [
        name for name in windows.columns if name not in (*_TEXT_KEY, "slots")
    ]
    slots = windows.select(
        *_TEXT_KEY, *feature_cols, posexplode_outer("slots").alias("slot", "value")
    )
    values = slots.groupBy(*_TEXT_KEY, *extra_keys, "value").agg(
        _unordered_hash(*feature_cols, "slot").alias("uses")
    )
    return values.groupBy(*_TEXT_KEY, *extra_keys).agg(
        _unordered_hash("uses").alias("fingerprint")
    )


def _unordered_hash(*columns: str) -> Column:
    """Return an order-independent hash of a group's rows."""
    return xxhash64(F.sum(xxhash64(*columns).cast("decimal(19,0)")))


def _is_seed() -> Column:
    """Check whether a window contains a plain word or is at the start of its item.

    Every qualifying passage has such a window, so no other window needs to seed an alignment.
    """
    return (size("plain") > 0) | (col("item_place") == 0)


def _match_windows(doc_df: DataFrame, item_df: DataFrame, is_seed: Column) -> DataFrame:
    """Return all matching windows at each ``offset`` where a seed window matches."""
    seed_matches = null_safe_join(doc_df, item_df.filter(is_seed), _WINDOW_KEY)
    seed_matches = seed_matches.withColumn("offset", col("place") - col("item_place"))
    alignments = seed_matches.select(
        "kind", "content", "class_id", "masked", "offset"
    ).distinct()
    candidates = null_safe_join(
        alignments, item_df.filter(~is_seed), ["class_id", "masked"]
    )
    candidates = candidates.withColumn("place", col("item_place") + col("offset"))
    return seed_matches.unionByName(
        candidates.join(doc_df, ["kind", "content", "place", *_WINDOW_KEY])
    )


def _find_leaks(matches: DataFrame, rule: LeakRule) -> DataFrame:
    is_significant = (col("plain_words") >= rule.min_plain_words) | (
        size("covered") == col("item_tokens")
    )
    passages = _aggregate_passages(matches).filter(
        is_significant & (_slot_consistency(col("pairs")) >= rule.min_consistency)
    )
    tokens = passages.select(
        "kind", "class_id", "item_tokens", "masked", explode("covered").alias("token")
    )
    coverage = tokens.groupBy("kind", "class_id", "item_tokens").agg(
        size(collect_set("token")).alias("covered_tokens"),
        size(collect_set(when(~col("masked"), col("token")))).alias("written"),
    )
    reparameterised = (col("covered_tokens") > col("written")).alias("reparameterised")
    leaks = coverage.filter(rule.suffices(col("covered_tokens")))
    return leaks.select("kind", "class_id", "covered_tokens", reparameterised)


def _aggregate_passages(matches: DataFrame) -> DataFrame:
    """Collect the ``covered`` item tokens and the ``pairs`` of item and document slot values at each offset.

    The size of the collected arrays is bounded by the item length.
    """
    return matches.groupBy(
        "kind", "content", "class_id", "item_tokens", "masked", "offset"
    ).agg(
        array_distinct(flatten(collect_set(sequence("first", "last")))).alias(
            "covered"
        ),
        array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots")))).alias(
            "pairs"
        ),
        size(array_distinct(flatten(collect_set("plain")))).alias("plain_words"),
    )


def _slot_consistency(pairs: Column) -> Column:
    distinct_values = least(
        *(size(array_distinct(pairs[side])) for side in ("item_slots", "slots"))
    )
    return coalesce(try_divide(distinct_values, size(pairs)), lit(1.0))
