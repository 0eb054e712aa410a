"""Name normalization, and parsers for values that the feed sends as strings."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

_DECIMAL_NUMBER = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*\z"


def name_key(name: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing it and trimming ASCII spaces. Accents are preserved."""
    return lower(trim(name))


def spelling_key(name: Column | str) -> Column:
    """Collapse each run of whitespace to one space and apply `name_key`. Return null for a blank name."""
    return nullif(name_key(regexp_replace(name, r"[\s\p{Z}]+", " ")), lit(""))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def contains_any(text: Column | str, *phrases: str) -> Column:
    """Check whether the text contains any phrase as a case-insensitive substring. Phrases must be lowercase."""
    lowered = lower(text)
    return reduce(operator.or_, (lowered.contains(phrase) for phrase in phrases))


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, returning null for anything else."""
    lowered = lower(text)
    return when(lowered.isin("true", "false"), lowered == "true")


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for placeholders such as ``-``, ``n/a`` or ``NaN``."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """Parse a number such as ``12`` or ``12.0`` as an integer, truncating any fractional part."""
    return parse_number(text).try_cast("int")
