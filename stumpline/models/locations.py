"""Enrich cities and venues with location data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from stumpline.functions.text import name_key

# Dashboard defaults for cities missing from the lookup table.
UNKNOWN_LOCATION = {
    "country": "Unknown",
    "flag_code": "un",
    "latitude": 0.0,
    "longitude": 0.0,
    "map_x": 250,
    "map_y": 150,
}


def _join_cities(df: DataFrame, geography: DataFrame) -> DataFrame:
    lookup = geography.withColumnRenamed("city", "_city_key")
    return df.join(lookup, name_key("city") == col("_city_key"), "left").drop(
        "_city_key"
    )


def with_country(df: DataFrame, geography: DataFrame) -> DataFrame:
    """Add the ``country`` of each row's ``city``."""
    return _join_cities(df, geography.select("city", "country")).fillna(
        {"country": UNKNOWN_LOCATION["country"]}
    )


def with_location(venues: DataFrame, geography: DataFrame) -> DataFrame:
    """Add each venue's country, flag, coordinates and map position.

    All values are looked up by city. If the venue name contains the city's ``venue_word``, a
    venue-specific map position overrides the city's.
    """
    has_override = lower("venue_name").contains(col("venue_word"))
    position = {
        axis: when(has_override, col(f"word_{axis}")).otherwise(col(axis))
        for axis in ("map_x", "map_y")
    }
    enriched = (
        _join_cities(venues, geography).fillna(UNKNOWN_LOCATION).withColumns(position)
    )
    return enriched.select(*venues.columns, *UNKNOWN_LOCATION)
