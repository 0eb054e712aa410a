"""Date and time helpers. Timestamps are ``timestamp_ntz`` in UTC, and no result depends on the session time zone."""

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    convert_timezone,
    date_format,
    lit,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

# Run dates and published start times use India Standard Time, where the date rolls over at 18:30 UTC.
DEFAULT_TIME_ZONE = "Asia/Kolkata"

_SECONDS_PER_UNIT = {"SECOND": 1, "MINUTE": 60}
_ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_ISO_TIME = r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_ISO_OFFSET = r" ?(Z|[-+]\d{2}(:?\d{2})?)"
_MISSING_SECONDS_PATTERN = r"(?<=[T ]\d{2}:\d{2})(?!:)"


def today(time_zone: str = DEFAULT_TIME_ZONE) -> date:
    """Return the current date in the given time zone."""
    return datetime.now(ZoneInfo(time_zone)).date()


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null for anything else."""
    return when(text.rlike(rf"^{_ISO_DATE}\z"), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as a UTC ``timestamp_ntz``, applying any offset. Return null if invalid."""
    # Spark only parses an offset if the time includes seconds.
    instant = regexp_replace(text, _MISSING_SECONDS_PATTERN, ":00").try_cast(
        "timestamp"
    )
    return when(
        text.rlike(rf"^{_ISO_DATE}({_ISO_TIME})?\z"), text.try_cast("timestamp_ntz")
    ).when(text.rlike(rf"^{_ISO_DATE}{_ISO_TIME}{_ISO_OFFSET}\z"), to_utc_ntz(instant))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def to_local_timestamp(
    utc_timestamp: Column | str, time_zone: str = DEFAULT_TIME_ZONE
) -> Column:
    """Convert a UTC timestamp to local time, using the daylight-saving rules in effect at that time."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def local_date(
    utc_timestamp: Column | str, time_zone: str = DEFAULT_TIME_ZONE
) -> Column:
    """Return the local date of a UTC timestamp."""
    return to_local_timestamp(utc_timestamp, time_zone).cast("date")


def local_time(
    utc_timestamp: Column | str, time_zone: str = DEFAULT_TIME_ZONE
) -> Column:
    """Format a UTC timestamp as 24-hour ``HH:mm`` local time."""
    # date_format would shift times that fall into a daylight-saving gap of the session time zone.
    return substring(
        substring_index(
            to_local_timestamp(utc_timestamp, time_zone).cast("string"), " ", -1
        ),
        1,
        5,
    )


def day_start_utc(day: Column, time_zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Return the UTC timestamp at which a calendar day starts in the given time zone."""
    return convert_timezone(lit(time_zone), lit("UTC"), day.cast("timestamp_ntz"))


def elapsed(unit: str, start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds or minutes between two ``timestamp_ntz`` values, truncated toward zero."""
    # timestamp_diff would shift times that fall into a daylight-saving gap of the session time zone.
    start, end = (
        col(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (start, end)
    )
    return call_function(
        "div", (end - start).cast("long"), lit(_SECONDS_PER_UNIT[unit])
    )


def since_epoch(unit: str, timestamp: Column | str) -> Column:
    """Return the whole seconds or minutes from the Unix epoch to a ``timestamp_ntz`` value."""
    return elapsed(unit, _epoch(), timestamp)


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``undated`` if it is null."""
    return coalesce(date_format(day, "yyyy-MM"), lit("undated"))
