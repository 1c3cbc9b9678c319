"""Parsing, formatting and arithmetic for timezone-naive UTC timestamps.

Spark's ``date_format``, ``date_trunc`` and ``timestamp_diff`` convert these timestamps through the session time zone,
which shifts them by an hour if they fall in a daylight saving time gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    hour,
    left,
    lit,
    make_dt_interval,
    substring,
    substring_index,
    trunc,
    unix_date,
    when,
)

from dealmill.schemas import TIME

MICROS_PER_HOUR = 3_600_000_000

# The catalog database's placeholder for a missing timestamp.
ZERO_DATE = "0000-00-00 00:00:00"

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_TEXT = rf"\A(?!0000)\d\d\d\d-\d\d-\d\d(?:[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"


def parse_date_text(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp truncated to seconds. Return null for malformed or invalid dates."""
    has_seconds = substring(text, 17, 1) == ":"
    local_time = left(text, when(has_seconds, 19).otherwise(16)).try_cast(TIME)
    suffix = substring(text, -6, 6)
    has_offset = suffix.like("+__:__") | suffix.like("-__:__")
    offset = when(
        has_offset & (suffix != "+00:00"), suffix.try_cast("interval hour to minute")
    )
    return when(text.rlike(_DATE_TEXT), local_time - offset.otherwise(hours(0)))


def database_date_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, or return ``ZERO_DATE`` if it is null."""
    return coalesce(substring_index(time.cast("string"), ".", 1), lit(ZERO_DATE))


def time_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a timezone-naive UTC literal. Naive input is assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast(TIME)


def hours(num_hours: int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(time.cast("date"), "month")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (time - time_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def time_slice(time: Column, bucket_hours: int) -> Column:
    """Return the timestamp's bucket index, using buckets of ``bucket_hours`` hours numbered chronologically."""
    return floor(
        (unix_date(time.cast("date")).cast("bigint") * 24 + hour(time)) / bucket_hours
    )
