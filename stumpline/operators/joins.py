"""Null-safe joins and table comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def null_safe_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns from ``left``.

    Put the side that may have duplicate keys on the left. Null-safe keys give each side its own
    shuffle, which lets adaptive query execution split a skewed key across tasks. It cannot do so
    in a plain join that reuses the partitioning of an upstream aggregate.
    """
    aliases = {name: f"_right_{name}" for name in key_cols}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys``, joining on all columns of ``keys``."""
    return null_safe_join(df, keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``; the complement of `semi_join`."""
    return null_safe_join(df, keys, keys.columns, "left_anti")


def diff_rows(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compare two snapshots of a table with unique keys and return the changed rows with their ``change_type``.

    An ``insert`` or ``update`` row has the new values; a ``delete`` row has the old values.
    """
    values = struct(*(name for name in after.columns if name not in key_cols))
    old, new = col("_old"), col("_new")
    joined = before.select(struct(*key_cols).alias("_key"), values.alias("_old")).join(
        after.select(struct(*key_cols).alias("_key"), values.alias("_new")),
        "_key",
        "full",
    )
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .select(
            change_type.alias("change_type"),
            "_key",
            coalesce(new, old).alias("_values"),
        )
        .select("change_type", "_key.*", "_values.*")
        .select("change_type", *after.columns)
    )
