"""Upsert rules for stored tables: string length limits and latest-wins conflict resolution."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, octet_length

from stumpline.operators.ranking import greatest_per_key
from stumpline.schemas import PROVENANCE, TableSpec


def exceeds_length_limit(spec: TableSpec) -> Column:
    """Check whether any string in a row exceeds its column's length limit. Nulls and values at the limit pass."""
    # Byte length is cheap to check and rules out most values before characters are counted.
    violations = (
        (octet_length(name) > limit) & (length(name) > limit)
        for name, limit in spec.text_limits.items()
    )
    return reduce(operator.or_, violations, lit(False)).eqNullSafe(True)


def get_latest_per_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row per merge key by `PROVENANCE`, with the table's columns and the provenance columns.

    Ties are broken by the highest ``position``, if that column exists, then by the greatest row.
    """
    order_cols = [
        *PROVENANCE.fieldNames(),
        *(["position"] if "position" in df.columns else []),
    ]
    return greatest_per_key(
        df.select(*spec.columns, *order_cols), spec.key, order_cols
    ).drop("position")


def resolve_upsert_rows(
    existing: DataFrame, incoming: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the incoming row for each key, or the existing row if its `PROVENANCE` is later.

    ``existing`` must contain only keys present in ``incoming``. Imported rows have no provenance and
    are overwritten by any load. Rows with equal provenance are also overwritten, so reprocessing a
    day replaces the rows from its earlier load.
    """
    with_provenance = existing.filter(col("fetched_at").isNotNull()).withColumn(
        "_incoming", lit(False)
    )
    candidates = with_provenance.unionByName(
        incoming.withColumn("_incoming", lit(True))
    )
    return greatest_per_key(
        candidates, spec.key, [*PROVENANCE.fieldNames(), "_incoming"]
    ).drop("_incoming")
