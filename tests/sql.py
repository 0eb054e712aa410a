"""Run the library's SQL statements in DuckDB."""

import duckdb

from stumpline.queries import statements
from tests.messy_tables import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_statement(
    name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement on the tables in `data_dir` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(statements.statement(name))
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()
