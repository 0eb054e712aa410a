"""Text quality filters based on word counts, repetition and compression ratio bounds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    lit,
    log2,
    octet_length,
    when,
    xxhash64,
)

from stumpline.llm.tasks import Columns, with_computed_columns
from stumpline.llm.words import (
    Words,
    counts_to_offsets,
    hash_windows,
    is_space,
    offsets_to_row_indices,
    concat_ranges,
    find_duplicate_pairs,
    row_sums,
    split_words,
)

SYMBOLS = b"#*$%&|<>"

Bands = Sequence[tuple[int, float, float]]

# (length in bytes, min ratio, max ratio) of compressed to uncompressed size for prose at zstandard
# level 3, with a wide margin for different writing systems. Base64-encoded random bytes exceed the max.
PROSE_BANDS = (
    (16, 0.90, 1.70),
    (64, 0.55, 1.25),
    (128, 0.42, 1.10),
    (256, 0.34, 0.92),
    (1024, 0.26, 0.74),
    (4096, 0.20, 0.68),
    (16384, 0.16, 0.64),
    (65536, 0.13, 0.62),
)

# Fitted bands use length buckets a factor of sqrt(2) apart, from 16 bytes to 2 GB, and pool up to 4 buckets each way.
_LENGTH_STEPS, _MAX_REACH = range(8, 63), 4

_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, ratio double, n_chunks long, n_odd_chunks long"""


@dataclass(frozen=True)
class CompressionRules:
    """Thresholds applied by `with_quality_verdict`."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: Bands = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    level: int = 3

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper ratio bounds for each size, interpolated between bands on a log scale."""
        lengths, lower, upper = np.transpose(self.bands)
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(lengths), lower), np.interp(
            log_sizes, np.log(lengths), upper
        )


def fit_bands(
    docs: DataFrame,
    rules: CompressionRules = CompressionRules(),
    *,
    deviations: float = 5.0,
    min_margin: float = 0.08,
    min_texts: int = 50,
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str | None, Bands]:
    """Fit compression ratio bands per language (including null) on all distinct texts that pass the word rules.

    The lower bound at each length is the median ratio minus ``deviations`` standard deviations, estimated
    from the median absolute deviation. It is at least ``min_margin`` times the median below the median,
    and is clipped to the band in ``rules``. A length bucket with fewer than ``min_texts`` texts is pooled
    with its neighbours, and falls back to ``rules`` if there are still too few. The upper bound always comes
    from ``rules``, because a few numbers or a foreign quotation can push good prose far above the median.
    """
    text = col(text_column).cast("string").alias("text")
    verdicts = with_quality_verdict(
        docs.select(col(language_column).cast("string").alias("language"), text), rules
    )
    length_bucket = F.round(2 * log2(octet_length("text"))).cast("int").alias("step")
    # Filtering before the aggregation would compute the text metrics twice.
    ratio = when(~col("base_failed"), F.round("ratio", 3)).alias("ratio")
    counts = verdicts.groupBy("language", length_bucket, ratio).agg(
        count_distinct(xxhash64("text")).alias("texts")
    )
    cell = when(col("ratio").isNotNull(), array("step", "ratio", "texts"))
    histograms = counts.groupBy("language").agg(
        collect_list(cell).alias("cells"), F.sum(cell[2]).alias("texts")
    )
    return {
        row.language: _fit_language_bands(
            np.array(row.cells), rules, deviations, min_margin, min_texts
        )
        for row in histograms.filter(col("texts") >= min_texts).collect()
    }


def with_quality_verdict(
    docs: DataFrame,
    rules: CompressionRules = CompressionRules(),
    *,
    fitted: Mapping[str | None, Bands] | None = None,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add quality metrics for each full text, a ``kept`` flag and a rejection ``reason``, without a shuffle.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    in `SYMBOLS`; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; ``n_repeat_words``,
    the words covered by repeated n-grams; the compression ``ratio``; ``n_chunks``; and ``n_odd_chunks``,
    the chunks whose ratio is out of bounds. The last chunk may overlap the previous one.

    The reason is the first rule that fails: ``few words`` or ``repeated words``, which also set
    ``base_failed``; ``repetitive`` or ``incompressible`` if the ratio is outside the band for the text's
    length; ``odd chunks`` if the overall ratio is in bounds but too many chunks are outliers.
    Languages in ``fitted`` (see `fit_bands`) use their fitted bands; all others use the bands in ``rules``.

    A null text is treated as empty: all counts are 0, the ratio is null and it fails with ``few words``.
    Rows are evaluated independently. Input columns are preserved unless an output column has the same name.
    """
    language = col(language_column) if fitted else lit(None)
    inputs = [col(text_column).cast("string"), language.cast("string")]
    return with_computed_columns(
        docs,
        inputs,
        partial(_compute_verdicts, rules=rules, fitted=fitted or {}),
        _VERDICT_SCHEMA,
    )


def _fit_language_bands(
    histogram: np.ndarray,
    rules: CompressionRules,
    deviations: float,
    min_margin: float,
    min_texts: int,
) -> Bands:
    """Fit one language's bands from its text counts by length bucket and compression ratio."""
    buckets, ratios, counts = histogram.T
    # Ratios decrease with length, so normalise by the configured band's midpoint before pooling nearby buckets.
    normalised = ratios / np.mean(rules.limits(2 ** (buckets / 2)), axis=0)
    bands = []
    for bucket in _LENGTH_STEPS:
        length = round(2 ** (bucket / 2))
        lower, upper = rules.limits(np.array(length))
        for radius in range(_MAX_REACH + 1):
            in_range = np.abs(buckets - bucket) <= radius
            if counts[in_range].sum() >= min_texts:
                weighted_median = partial(
                    np.quantile, q=0.5, weights=counts[in_range], method="inverted_cdf"
                )
                median = weighted_median(normalised[in_range])
                margin = max(
                    deviations
                    * 1.4826
                    * weighted_median(np.abs(normalised[in_range] - median)),
                    min_margin * median,
                )
                lower = np.clip((median - margin) * (lower + upper) / 2, lower, upper)
                break
        bands.append((length, float(lower), float(upper)))
    return bands


def _get_ratio_limits(
    sizes: np.ndarray,
    languages: np.ndarray,
    rules: CompressionRules,
    fitted: Mapping[str | None, Bands],
) -> tuple[np.ndarray, np.ndarray]:
    lower, upper = rules.limits(sizes)
    for language in fitted.keys() & set(languages):
        mask = languages == language
        lower[mask], upper[mask] = replace(rules, bands=fitted[language]).limits(
            sizes[mask]
        )
    return lower, upper


def _compute_verdicts(
    texts: pa.Array,
    languages: pa.Array,
    rules: CompressionRules,
    fitted: Mapping[str | None, Bands],
) -> Columns:
    words = split_words(texts)
    data = words.data
    starts = words.text_bounds[:-1]
    sizes = np.diff(words.text_bounds) - 1
    contents = [
        data[start : start + size].tobytes()
        for start, size in zip(starts, sizes, strict=True)
    ]
    compressor = zstandard.ZstdCompressor(level=rules.level)
    ratios = np.array(
        [len(compressor.compress(content)) for content in contents]
    ) / np.maximum(sizes, 1)
    get_limits = partial(
        _get_ratio_limits,
        languages=np.array(languages.to_pylist(), object),
        rules=rules,
        fitted=fitted,
    )
    lower, upper = get_limits(sizes)
    n_chunks, n_odd_chunks = _count_chunks(
        data, starts, sizes, rules, *get_limits(np.full_like(sizes, rules.chunk_bytes))
    )
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)

    violations = {
        "few words": words.counts < rules.min_words,
        "repeated words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratios < lower,
        "incompressible": ratios > upper,
        "odd chunks": 100 * n_odd_chunks > rules.max_odd_chunk_percent * n_chunks,
    }
    passed = ~np.any(list(violations.values()), axis=0)
    is_continuation_byte = data & 0xC0 == 0x80
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            ~(is_space(data) | is_continuation_byte), words.text_bounds
        ),
        "n_symbols": [
            len(content) - len(content.translate(None, SYMBOLS)) for content in contents
        ],
        "n_dup_lines": [_count_duplicate_lines(content) for content in contents],
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["few words"] | violations["repeated words"],
        "kept": passed,
        "reason": pa.array(
            np.select(list(violations.values()), list(violations), ""), mask=passed
        ),
        "ratio": pa.array(ratios, mask=sizes == 0),
        "n_chunks": n_chunks,
        "n_odd_chunks": n_odd_chunks,
    }


def _count_chunks(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    rules: CompressionRules,
    lower: np.ndarray,
    upper: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    width = rules.chunk_bytes
    compressor = zstandard.ZstdCompressor(level=rules.level)
    counts = np.where(sizes >= width, -(-sizes // width), 0)
    text_idx = offsets_to_row_indices(counts_to_offsets(counts))
    chunk_starts = starts[text_idx] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * width, sizes[text_idx] - width
    )
    ratios = (
        np.array(
            [
                len(compressor.compress(data[start : start + width]))
                for start in chunk_starts.tolist()
            ]
        )
        / width
    )
    return counts, row_sums(
        (ratios < lower[text_idx]) | (ratios > upper[text_idx]),
        counts_to_offsets(counts),
    )


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    window_hashes, starts = hash_windows(words.hashes(), words.bounds, width)
    repeat_starts = starts[
        np.concatenate(
            find_duplicate_pairs(
                window_hashes, offsets_to_row_indices(words.bounds)[starts]
            )
        )
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(width):
        is_repeated[repeat_starts + offset] = True
    return row_sums(is_repeated, words.bounds)
