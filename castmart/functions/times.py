"""Parsing and conversion of stamps, days and start times.

A *stamp* is a UTC string like ``20240101_T040007Z``, which sorts chronologically. A *day* is a
string like ``20240101``, or the equivalent integer in the fact table. Timestamps are
``timestamp_ntz``. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_add,
    floor,
    hour,
    lit,
    regexp_extract,
    replace,
    substring_index,
    timestamp_seconds,
    to_timestamp_ntz,
    translate,
    trunc,
    unix_seconds,
    when,
)

from castmart.functions import as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_WEEK = 7
_EPOCH = datetime(1970, 1, 1)

# Hours between scheduled snapshots; each observation represents this much viewing time.
SNAPSHOT_HOURS = 4
SLOT_HOURS = list(range(0, 24, SNAPSHOT_HOURS))
# A day is loaded at 00:00 UTC this many days after it starts, to allow for late-arriving files.
LOAD_DELAY_DAYS = 2

# String formats of a stamp, a day and an ISO 8601 start time (capture groups: local time, zone).
STAMP_FORMAT = "yyyyMMdd'_T'HHmmss'Z'"
STAMP_PATTERN = r"\d{8}_T\d{6}Z"
_DAY_PATTERN = r"^(?!0000)\d{8}\z"
_START_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?)"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_stamp(time: Column | str) -> Column:
    """Format a timestamp as a stamp, truncated (not rounded) to whole seconds."""
    digits = translate(
        substring_index(as_column(time).cast("string"), ".", 1), "-:", ""
    )
    return concat(replace(digits, lit(" "), lit("_T")), lit("Z"))


def parse_stamp(stamp: Column | str) -> Column:
    """Parse a stamp into a UTC timestamp."""
    return to_timestamp_ntz(stamp, lit(STAMP_FORMAT))


def stamp_day(stamp: Column | str) -> Column:
    """Extract the day from a stamp: the substring before the first underscore."""
    return substring_index(stamp, "_", 1)


def extract_file_stamp(file_name: Column | str) -> Column:
    """Extract the stamp from a file name like ``streams_<stamp>.parquet``."""
    return regexp_extract(file_name, STAMP_PATTERN, 0)


def parse_day(day: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` day. Return null unless it is a valid date of exactly eight digits."""
    text = as_column(day).cast("string")
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_DAY_PATTERN), iso_date.try_cast("date"))


def format_day(date: Column | str) -> Column:
    """Format a date or timestamp as a ``yyyyMMdd`` string."""
    return translate(as_column(date).cast("date").cast("string"), "-", "")


def scheduled_load_time(day: Column | str) -> Column:
    """Return a day's scheduled load time. Files landing at or after this time are late."""
    return date_add(parse_day(day), LOAD_DELAY_DAYS).cast("timestamp_ntz")


def parse_start(text: Column | str) -> Column:
    """Parse an ISO 8601 start time, returning null if it is missing or malformed.

    Any zone offset is dropped, not applied, and fractional seconds are truncated to microseconds.
    """
    return regexp_extract(text, _START_PATTERN, 1).try_cast("timestamp_ntz")


def extract_start_zone(text: Column | str) -> Column:
    """Extract the zone from a start time string: ``Z``, an offset like ``+02:00``, or empty."""
    return regexp_extract(text, _START_PATTERN, 2)


def is_malformed_start(text: Column | str) -> Column:
    """Return true if a start time string is neither null, empty nor valid ISO 8601."""
    return (coalesce(text, lit("")) != "") & parse_start(text).isNull()


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(as_column(time).cast("date"), "week")


def slot_hour(time: Column | str) -> Column:
    """Round a timestamp's hour down to its scheduled snapshot hour: 0, 4, ... or 20."""
    return hour(time) - hour(time) % SNAPSHOT_HOURS


def epoch_seconds(time: Column | str) -> Column:
    """Convert a UTC timestamp to seconds since the Unix epoch, rounding down."""
    return floor(_seconds_since_epoch(time)).cast("long")


def epoch_micros(time: Column | str) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return (_seconds_since_epoch(time) * MICROS_PER_SECOND).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert seconds since the Unix epoch to a UTC timestamp."""
    return time_literal(_EPOCH) + as_column(seconds).cast("interval second")


def to_zoned_timestamp(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to Spark's zoned timestamp type, which watermarks require."""
    return timestamp_seconds(epoch_seconds(time))


def from_zoned_timestamp(timestamp: Column | str) -> Column:
    """Invert ``to_zoned_timestamp``, returning a UTC ``timestamp_ntz`` in whole seconds."""
    return from_epoch_seconds(unix_seconds(timestamp))


def _seconds_since_epoch(time: Column | str) -> Column:
    return (as_column(time) - time_literal(_EPOCH)).cast("decimal(18, 6)")
