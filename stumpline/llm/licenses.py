"""Detect license statements by Dice similarity to templates, using only built-in Spark functions."""

import json
import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from stumpline.llm.license_templates import TEMPLATES
from stumpline.operators.joins import null_safe_join

_WORD = r"[\p{L}\p{N}]+"
# Delimiters for paragraphs (a line of only comment markers counts), lines, and sentences within and across lines.
_PASSAGE_BREAKS = (
    r"\n[^\p{L}\p{N}\n]*+\n",
    r"\n",
    r"(?<=[.!?])\s++|\n",
    r"(?<=[.!?:])\s++",
)
# Spelling variants mapped to their American form.
_SPELLINGS = {"licence": "license"}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, best matching ``license``, its ``dice`` score and a sorted list of all ``licenses``.

    ``templates`` holds (license, template text) pairs. The full text and each of its paragraphs,
    lines and sentences are treated as passages and converted to sets of lowercase word bigrams. A
    passage matches a template if their Dice coefficient is at least ``min_percent`` percent, and is
    assigned its highest-scoring license, with ties broken by name. A document's ``license`` comes
    from the passage with the most shared bigrams, so a full license text takes precedence over an
    "All rights reserved" line above it.

    Two lossless filters reduce the cost. A size filter skips templates that are too short or too
    long for the passage to reach the threshold. A keyword prefilter skips bigram generation for
    texts and passages that contain none of a few long words, chosen to cover more of each
    template's bigrams than a match can omit.

    Unmatched, null and empty texts yield null, null and an empty list. There is one output row per
    input row; rows that share an id, including null, get their combined matches. Templates with
    fewer than two words never match. Other columns are ignored, and empty input gives empty output.
    """
    template_df = _build_template_table(docs.sparkSession, templates)
    prefilter = _build_prefilter_pattern(
        _select_prefilter_words(
            [row.bigrams for row in template_df.collect()], min_percent
        )
    )

    texts = docs.select(
        col(id_column).alias("id"),
        _normalise_text(col(text_column).cast("string")).alias("text"),
    )
    segments = concat(
        array("text"), *(split("text", pattern) for pattern in _PASSAGE_BREAKS)
    )
    passages = texts.filter(col("text").rlike(prefilter)).select(
        "id", explode(array_distinct(segments)).alias("text")
    )
    passages = passages.filter(col("text").rlike(prefilter)).withColumn(
        "passage", xxhash64("text")
    )
    passage_bigrams = _with_bigrams(passages).select(
        "id", "passage", size("bigrams").alias("size"), explode("bigrams")
    )
    template_bigrams = template_df.select(
        "template",
        "license",
        size("bigrams").alias("template_size"),
        explode("bigrams"),
    )

    total_size = col("size") + col("template_size")
    size_filter = 200 * least("size", "template_size") >= min_percent * total_size
    shared_bigrams = passage_bigrams.join(broadcast(template_bigrams), "col").filter(
        size_filter
    )
    pairs = shared_bigrams.groupBy(
        "id", "passage", "size", "template", "license", "template_size"
    )
    matches = pairs.agg(size(collect_set("col")).alias("shared"))
    matches = matches.filter(200 * col("shared") >= min_percent * total_size)

    match_sort_key = struct(
        (-2 * col("shared") / total_size).alias("negative_dice"), "license", "shared"
    )
    best_per_passage = (
        matches.groupBy("id", "passage")
        .agg(F.min(match_sort_key).alias("best"))
        .select("id", "best.*")
    )
    best_by_overlap = F.min(struct(-col("shared"), "negative_dice", "license"))
    doc_licenses = best_per_passage.groupBy("id").agg(
        best_by_overlap.alias("best"), collect_set("license").alias("licenses")
    )
    return null_safe_join(texts.select("id"), doc_licenses, ["id"], "left").select(
        col("id").alias(id_column),
        "best.license",
        (-col("best.negative_dice")).alias("dice"),
        coalesce(sort_array("licenses"), array().cast("array<string>")).alias(
            "licenses"
        ),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    exploded = posexplode(
        from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    )
    df = spark.range(0, 1, numPartitions=1).select(exploded.alias("template", "pair"))
    pair = col("pair")
    return _with_bigrams(
        df.select(
            "template", pair[0].alias("license"), _normalise_text(pair[1]).alias("text")
        )
    )


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _with_bigrams(df: DataFrame) -> DataFrame:
    n_bigrams = greatest(size("words") - 1, lit(0))
    bigrams = zip_with(
        F.slice("words", 1, n_bigrams),
        F.slice("words", 2, n_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )
    tokenized = df.withColumn("words", regexp_extract_all("text", lit(_WORD), 0))
    return tokenized.withColumn("bigrams", array_distinct(bigrams)).drop(
        "text", "words"
    )


def _select_prefilter_words(
    template_bigrams: list[list[str] | None], min_percent: int
) -> set[str]:
    """Select keywords such that any passage matching a template contains at least one."""
    keywords: set[str] = set()
    for bigrams in sorted(filter(None, template_bigrams), key=len):
        # A match needs this many of the template's bigrams, even if the passage has no others.
        min_overlap = math.ceil(len(bigrams) * min_percent / (200 - min_percent))
        uncovered = [
            pair for pair in map(str.split, bigrams) if keywords.isdisjoint(pair)
        ]
        while len(uncovered) >= min_overlap:
            longest = max((word for pair in uncovered for word in pair), key=len)
            keywords.add(longest)
            uncovered = [pair for pair in uncovered if longest not in pair]
    return {word for word in keywords if not word.startswith(tuple(keywords - {word}))}


def _build_prefilter_pattern(words: set[str]) -> str:
    """Build a regex that matches any of ``words`` as a word prefix, grouped by first letter to fail fast."""
    by_initial = groupby(sorted(words), key=lambda word: word[0])
    branches = (
        f"{initial}(?:{'|'.join(word[1:] for word in group)})"
        for initial, group in by_initial
    )
    return f"(?<![a-z])(?:{'|'.join(branches)})" if words else "(?!)"
