"""Synthetic text and edge-case data for testing the corpus operators."""

import random
import re
import string
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from stumpline.llm.statements import statement

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ta re mo li ku sen dor vi pa nu".split(),
    "bb": "sch ü berg ach heit zu ö ling pf keit".split(),
    "cc": "да ро ми ст ен ов ка лю бе жи".split(),
}
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=9))
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "12 34 !!",
    "\x00 a\x00 a",
    "no break and\x85 \x1c odd spaces 😀 İß 漢字",
    "x" * 70_000,
    generate_text(99, 60_000),
]


def documents(
    spark: SparkSession, texts: list[str | None], **overrides: list
) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0. ``overrides`` replaces default column values."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return spark.createDataFrame(
        list(zip(*(defaults | overrides).values(), strict=True)), DOCUMENT_SCHEMA
    )


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return connection.sql(statement(name)).fetchall()
