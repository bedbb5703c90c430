"""Date and time functions on Unix seconds. Always UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# A parked vehicle is polled every two minutes.
PINGS_PER_HOUR = 30

_ISO_INSTANT = (
    r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def time_slot(seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the time bucket of width `bucket_seconds` that contains a timestamp."""
    return F.floor(seconds / bucket_seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two 32-bit timestamps, computed as bigint to avoid overflow."""
    return end.cast("bigint") - start


def utc_date(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC date."""
    return F.date_from_unix_date(time_slot(seconds, DAY).cast("int"))


def utc_day(seconds: Column) -> Column:
    """Format Unix seconds as a yyyy-MM-dd date string."""
    return utc_date(seconds).cast("string")


def utc_day_sql(column: str) -> str:
    """Return `utc_day` as a SQL expression for table layouts, which are declared before a session exists."""
    return f"CAST(date_from_unix_date(CAST(floor({column} / {DAY}) AS int)) AS string)"


def utc_text(seconds: Column) -> Column:
    """Format Unix seconds as yyyy-MM-dd HH:mm:ss."""
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("string")


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of a timestamp, from 0 to 23."""
    return F.pmod(time_slot(seconds, HOUR), F.lit(24)).cast("int")


def is_weekend(seconds: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(utc_date(seconds)) >= 5


def is_date(date_str: Column) -> Column:
    """Check whether the entire string is a valid yyyy-MM-dd date."""
    return (
        date_str.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z")
        & date_str.try_cast("date").isNotNull()
    )


def day_start(date_str: Column) -> Column:
    """Return the start of a date in Unix seconds, or null if the string is not a valid date."""
    return F.unix_date(date_str.try_cast("date")).cast("bigint") * DAY


def parse_instant(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with `Z` or an offset into Unix seconds. Return null for any other input."""
    return F.when(text.rlike(_ISO_INSTANT), F.unix_seconds(text.try_cast("timestamp")))
