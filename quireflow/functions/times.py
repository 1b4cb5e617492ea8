"""Timestamp expressions that are independent of the session time zone.

Spark's calendar functions and day intervals depend on the session time zone and its daylight saving
transitions. These helpers use epoch time and UTC instead.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quireflow.functions.numbers import floor_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def window_index(timestamp: Column | str, window_size: timedelta) -> Column:
    """Return the index, counted from the epoch, of the tumbling window containing ``timestamp``."""
    return floor_divide(F.unix_micros(timestamp), to_micros(window_size))


def window_start(timestamp: Column | str, window_size: timedelta) -> Column:
    """Return the start of the epoch-aligned window containing ``timestamp``."""
    return F.timestamp_micros(
        window_index(timestamp, window_size) * to_micros(window_size)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(window_index(timestamp, HOUR), F.lit(24))


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", window_index(timestamp, SECOND), epoch).cast(
        "string"
    )
