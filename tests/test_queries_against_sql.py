"""Tests that queries with a SQL equivalent return the same columns, types and rows as DuckDB."""

import re
from importlib import resources

import pytest

from stumpline.queries import statements
from stumpline.queries.catalog import QUERIES, main
from tests.rows import to_multiset, values
from tests.sql import run_statement

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]
EXPECTED_ON_EMPTY_TABLES = {"approx_coverage_counts": [("all", 0, 0, 0, 0)]}


def get_documented_columns(query_name: str) -> list[tuple[str, ...]]:
    readme = (resources.files("stumpline.queries") / "README.md").read_text("utf-8")
    schema_text = re.search(
        rf"^### {query_name}$.*?```(.*?)```", readme, re.DOTALL | re.MULTILINE
    )[1]
    return [tuple(column.split()) for column in schema_text.split(",")]


def test_a_query_can_be_run_by_name(spark, sample_tables, tmp_path):
    output_path = str(tmp_path / "result")
    main(["head_to_head", sample_tables, "--output", output_path])
    assert to_multiset(values(spark.read.parquet(output_path))) == to_multiset(
        run_statement("head_to_head", sample_tables)[1]
    )
