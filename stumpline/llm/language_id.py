"""Language identification by cross-parsing entropy: pick the language whose sample parses a text in fewest phrases."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    when,
    xxhash64,
)

from stumpline.llm.characters import LETTER, classify_code_units, to_code_units
from stumpline.llm.cross_parsing import Lanes, build_suffix_automaton
from stumpline.llm.sampling import sample_rows_by_hash
from stumpline.llm.tasks import Columns, map_groups, with_computed_columns
from stumpline.llm.words import counts_to_offsets, row_sums
from stumpline.operators.ranking import top_per_key
from stumpline.sources.scratch import Scratch

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Matches up to 128 characters, ending at a word boundary where possible.
_PASSAGE = r"(?s).{1,128}(?=\s|\z)|.{128}"


class LanguageProfile(NamedTuple):
    """A fitted language: its name, its sample size in bytes, and the sample's suffix automaton."""

    name: str
    sample_bytes: int
    automaton: np.ndarray


def fit_languages(
    docs: DataFrame,
    *,
    sample_documents: int = 500,
    sample_passages: int = 500,
    max_languages: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> list[LanguageProfile]:
    """Build a suffix automaton for each language in the labelled texts and return the profiles sorted by name.

    For each language, ``sample_documents`` ids are sampled by hash. Their full texts are split into
    passages of up to 128 characters, and ``sample_passages`` distinct passages, selected by hash, form the
    sample. Each automaton takes 2 to 3 MB with the defaults. All of them are broadcast to every executor,
    so a ValueError is raised if there are more than ``max_languages`` languages.

    Rows with a null language, id or text, or with no letters, are ignored. Duplicates have no effect.
    """
    labelled = docs.select(
        id_column, col(language_column).cast("string"), col(text_column).cast("string")
    )
    labelled = (
        labelled.toDF("id", "language", "text")
        .dropna()
        .filter(col("text").rlike(_LETTER))
    )
    with Scratch(docs.sparkSession) as scratch:
        ids = scratch.save(labelled.select("id", "language").distinct(), "ids")
        sampled_ids = scratch.save(
            sample_rows_by_hash(ids, xxhash64("id"), sample_documents, ["language"]),
            "drawn",
        )
        if (n_languages := sampled_ids.filter("place = 1").count()) > max_languages:
            raise ValueError(
                f"the texts are labelled with {n_languages} languages, more than max_languages"
            )
        sampled_docs = labelled.join(
            broadcast(sampled_ids), ["id", "language"], "left_semi"
        )
        passages = sampled_docs.select(
            "language",
            explode(regexp_extract_all("text", lit(_PASSAGE), 0)).alias("text"),
        )
        passages = passages.filter(col("text").rlike(_LETTER)).distinct()
        training_passages = top_per_key(
            passages, ["language"], [xxhash64("text"), col("text")], sample_passages
        )
        profile_rows = map_groups(
            training_passages,
            ["language"],
            _fit_language,
            "name string, size long, edges binary",
        ).collect()
    profile_rows.sort()
    return [
        LanguageProfile(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in profile_rows
    ]


def with_language(
    docs: DataFrame, languages: list[LanguageProfile], *, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` (0 to 1) and its ``bits_per_byte``, without a shuffle.

    The full text is normalised to lowercase letters and single spaces, then cross-parsed against each
    language. Each phrase costs log2 of the sample size, which makes samples of different sizes comparable.
    The lowest-cost language is selected, with ties broken by name. The score is its normalised
    likelihood, where each additional phrase halves a language's likelihood.

    Texts that are null or have no letters get ``und``, a score of 0 and null bits, as do all texts if
    ``languages`` is empty. Input columns are preserved unless an output column has the same name.
    """
    profiles = docs.sparkSession.sparkContext.broadcast(languages)

    def predict_batch(texts: pa.Array) -> Columns:
        data, offsets = _normalise_texts(texts)
        sizes = np.diff(offsets)
        names = np.array(
            [*(profile.name for profile in profiles.value), UNDETERMINED], object
        )
        if not profiles.value or not len(data):
            return {
                "lang_pred": names[[-1] * len(sizes)],
                "score": 0.0 * sizes,
                "bits_per_byte": [None] * len(sizes),
            }
        lanes = Lanes(data, offsets)
        phrase_bits = np.log2(
            [profile.sample_bytes + 256 for profile in profiles.value]
        )
        bits = (
            np.column_stack(
                [lanes.count_phrases(profile.automaton) for profile in profiles.value]
            )
            * phrase_bits
        )
        min_bits = bits.min(axis=1)
        return {
            "lang_pred": names[np.where(sizes > 0, bits.argmin(axis=1), -1)],
            "score": (sizes > 0)
            / np.exp2((min_bits[:, None] - bits) / phrase_bits.mean()).sum(axis=1),
            "bits_per_byte": pa.array(min_bits / np.maximum(sizes, 1), mask=sizes == 0),
        }

    text = col(text_column).cast("string")
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(
        docs, [when(text.rlike(_LETTER), text)], predict_batch, schema, size=4 << 20
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letter runs as UTF-8 bytes, each followed by a space, and the offset of each text."""
    code_units, offsets = to_code_units(texts)
    categories, lowercased = classify_code_units(code_units)
    is_letter = categories >= LETTER
    keep_mask = is_letter | np.roll(is_letter, 1)
    normalised = np.where(is_letter, lowercased, np.uint16(0x20))[keep_mask]
    parts = np.split(normalised, np.cumsum(row_sums(keep_mask, offsets))[:-1])
    encoded = [part.tobytes().decode("utf-16-le").encode() for part in parts]
    return np.frombuffer(b"".join(encoded), np.uint8), counts_to_offsets(
        [len(text) for text in encoded]
    )


def _fit_language(passages: pa.Table) -> Columns:
    sample = (
        b" "
        + _normalise_texts(passages.sort_by("place")["text"].combine_chunks())[
            0
        ].tobytes()
    )
    edges = build_suffix_automaton(sample).tobytes()
    return {
        "name": [passages["language"][0].as_py()],
        "size": [len(sample)],
        "edges": [edges],
    }
