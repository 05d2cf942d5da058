"""Timestamp parsing and UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    last_day,
    left,
    length,
    lit,
    right,
    substring_index,
    unix_seconds,
    when,
)

# JSON option that preserves microseconds; by default Spark writes only milliseconds.
TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}

# Date, time, optional fractional seconds and a required time zone. Year 0 is invalid.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)
_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone; return null if malformed or out of range."""
    # Spark only parses offsets up to 18 hours, so subtract larger ones from the local time.
    local_time = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    zone = when(~text.endswith("Z"), right(text, lit(6)))
    offset = zone.try_cast("interval hour to minute")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        coalesce(text.try_cast("timestamp"), local_time - offset),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_end(timestamp: Column) -> Column:
    """Return the last day of the timestamp's month in UTC."""
    return last_day(to_utc_date(timestamp))


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(date.cast("string"), "-", 2)
