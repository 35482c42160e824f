"""UTC timestamp and date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_HEADER_TIME_PATTERN = r"^(?!0000)\d{4}/\d\d/\d\d \d\d?:[0-5]\d:[0-5]\d"


def parse_header_time(date_time: Column | str) -> Column:
    """Parse the leading ``yyyy/MM/dd H:mm:ss`` of a header's time field; null for other formats or invalid dates."""
    timestamp_str = regexp_extract(date_time, _HEADER_TIME_PATTERN, 0)
    return concat(replace(timestamp_str, lit("/"), lit("-")), lit("Z")).try_cast(
        "timestamp"
    )


def time_bucket_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket that contains ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a number of seconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)
