"""Reference DuckDB SQL for independently validating the corpus queries, or the parts with exact results."""

from importlib import resources


def statement(name: str) -> str:
    """Load the named statement from the ``sql`` directory. It expects views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
