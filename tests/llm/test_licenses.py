"""Test the licence scan against a brute-force comparison of every passage with every template."""

import random
import re

from pyspark.sql.functions import lit

from stumpline.llm import queries
from stumpline.llm.license_templates import GRANTS, TEMPLATES, FULL_TEXTS
from stumpline.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    replace_random_words,
    generate_text,
)


def bigrams_of(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [(name, bigrams_of(text)) for name, text in TEMPLATES]


def expected_license_matches(doc_id, text):
    split_patterns = (
        r"(?!)",
        r"\n[^\w\n]*\n",
        r"\n",
        r"(?<=[.!?])\s+|\n",
        r"(?<=[.!?:])\s+",
    )
    matches = []
    for passage_bigrams in map(
        bigrams_of,
        {
            passage
            for pattern in split_patterns
            for passage in re.split(pattern, text or "")
        },
    ):
        overlaps = (
            (
                len(passage_bigrams & template_bigrams),
                len(passage_bigrams) + len(template_bigrams),
                name,
            )
            for name, template_bigrams in TEMPLATE_BIGRAMS
        )
        negative_dice, name, n_shared = min(
            (-2 * n_shared / n_total, name, n_shared)
            for n_shared, n_total, name in overlaps
        )
        matches += [(-n_shared, negative_dice, name)] if negative_dice <= -0.8 else []
    _, negative_dice, name = min(matches, default=(None, None, None))
    return doc_id, name, name and -negative_dice, sorted({name for *_, name in matches})


def test_sample_scan_matches_brute_force_and_avoids_python_udfs(
    spark, sample_tables, capsys
):
    scanned = queries.document_licenses(spark, sample_tables)
    docs = queries.read_table(spark, sample_tables, "documents").collect()
    assert index_by_key(scanned) == {
        row.doc_id: expected_license_matches(row.doc_id, row.text) for row in docs
    }
    scanned.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_scan_of_perturbed_templates_matches_brute_force(spark):
    rng = random.Random(0)
    perturbed = [
        replace_random_words(text, n, rng.randint(0, len(text.split()) // 6))
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    texts = [
        f"{generate_text(1, 9)}.{rng.choice([' ', chr(10)])}{text}\n{generate_text(2, 9)}"
        for text in perturbed
    ] + EDGE_CASE_TEXTS
    actual = index_by_key(scan_licenses(documents(spark, texts)))
    assert actual == {
        doc_id: expected_license_matches(doc_id, text)
        for doc_id, text in enumerate(texts)
    }
    assert {row.dice and row.dice == 1 for row in actual.values()} == {
        None,
        False,
        True,
    }


def test_detects_wrapped_headers_versions_and_multiple_licenses(spark):
    header = "".join(
        f"# {line.strip()}\n"
        for line in ["Copyright nobody", "", *GRANTS["GPL-2.0"].splitlines(), ""]
    )
    texts = [
        f"{header}{generate_text(1, 200)}",
        "ALL RIGHTS RESERVED\nReleased under the MIT licence.",
        "a license to print",
    ]
    docs = documents(spark, [*texts, texts[0]], doc_id=[0, None, 2, 0]).withColumn(
        "license", lit("mine")
    )
    assert sorted(scan_licenses(docs).collect(), key=str) == [
        (0, "GPL-2.0", 1.0, ["GPL-2.0"]),
        (0, "GPL-2.0", 1.0, ["GPL-2.0"]),
        (2, None, None, []),
        (None, "MIT", 1.0, ["MIT", "all-rights-reserved"]),
    ]


def test_full_license_text_outranks_preamble_and_identifies_variant(spark):
    files = {
        name: f"Copyright Nobody\nAll rights reserved.\n\n{text}"
        for name, text in FULL_TEXTS.items()
    }
    reworded = files["BSD-3-Clause"].replace("the copyright holder", "Nobody").upper()
    single_paragraph = f"{generate_text(1, 300)}\n\n{' '.join(files['BSD-2-Clause'].split())}\n\n{generate_text(2, 300)}"
    wrapped_in_prose = f"{generate_text(3, 60)}. Licensed under the\nApache License,\nVersion 2.0. {generate_text(4, 60)}"
    actual = sorted(
        scan_licenses(
            documents(
                spark, [*files.values(), reworded, single_paragraph, wrapped_in_prose]
            )
        ).collect()
    )
    assert [row.license for row in actual] == [
        *files,
        "BSD-3-Clause",
        "BSD-2-Clause",
        "Apache-2.0",
    ]


def test_handles_empty_input_and_unusable_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, ["word"]), [("short", "word")]).collect() == [
        (0, None, None, [])
    ]
