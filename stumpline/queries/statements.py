"""DuckDB SQL equivalents of the queries, used as an independent check of the Spark code.

Each file in ``sql`` is named for what it computes, and its first line lists the other files it
depends on, which are inlined as CTEs. An entry such as ``cricket_matches=merge_matches`` shadows
the input table, so everything listed after it reads the result of that file instead.
"""

from functools import cache
from importlib import resources

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dir = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    first_line, _, body = _load_sql_files()[name].partition("\n")
    if not first_line.startswith(_USES_PREFIX):
        return _load_sql_files()[name]
    dependencies = (
        entry.partition("=") for entry in first_line.removeprefix(_USES_PREFIX).split()
    )
    ctes = ",\n".join(
        f"{alias} AS (\n{statement(source or alias)})"
        for alias, _, source in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
