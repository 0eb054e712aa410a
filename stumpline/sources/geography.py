"""Default city lookup table for deployments that do not provide their own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from stumpline.schemas import GEOGRAPHY

# Cities on the dashboard map: lookup key, country, flag code, latitude, longitude, map x and map y.
CITIES = (
    ("bengaluru", "India", "in", 12.9716, 77.5946, 280, 170),
    ("brighton", "England", "gb", 50.8225, -0.1372, 130, 95),
    ("bristol", "England", "gb", 51.4545, -2.5879, 115, 95),
    ("centurion", "South Africa", "za", -25.8640, 28.1953, 210, 220),
    ("chelmsford", "England", "gb", 51.7356, 0.4685, 140, 90),
    ("galle", "Sri Lanka", "lk", 6.0535, 80.2210, 282, 190),
    ("hubli", "India", "in", 15.3647, 75.1240, 270, 165),
    ("hyderabad", "India", "in", 17.3850, 78.4867, 290, 150),
    ("kerava", "Finland", "fi", 60.4034, 25.1018, 175, 55),
    ("kingston", "Jamaica", "jm", 17.9716, -76.7936, 60, 140),
    ("leeds", "England", "gb", 53.8008, -1.5491, 125, 70),
    ("london", "England", "gb", 51.5074, -0.1278, 120, 80),
    ("melbourne", "Australia", "au", -37.8136, 144.9631, 420, 240),
    ("mumbai", "India", "in", 18.9750, 72.8258, 280, 160),
    ("north sound", "Antigua", "ag", 17.1189, -61.7617, 70, 135),
    ("nottingham", "England", "gb", 52.9548, -1.1581, 135, 75),
    ("puducherry", "India", "in", 11.9416, 79.8083, 285, 175),
    ("stockholm", "Sweden", "se", 59.3293, 18.0686, 160, 60),
)

# Venue-specific map position overrides, keyed by city: venue name keyword, map x and map y.
VENUE_POSITIONS = {"london": ("oval", 125, 85)}


def default_geography(spark: SparkSession) -> DataFrame:
    """Return the built-in cities as a DataFrame with the ``GEOGRAPHY`` schema."""
    records = [
        (*city, *VENUE_POSITIONS.get(city[0], (None, None, None))) for city in CITIES
    ]
    structs = [struct(*map(lit, record)).cast(GEOGRAPHY) for record in records]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
