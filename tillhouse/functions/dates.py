"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    expr,
    floor,
    regexp_extract,
    trunc,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def midnight_before(reference_time: datetime, days: int) -> datetime:
    """Return the start of the day ``days`` days before ``reference_time``."""
    return datetime.combine(reference_time.date() - timedelta(days=days), time())


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would shift the value by the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def is_not_future(timestamp_col: str, now: datetime | None) -> Column:
    """Check that a date or timestamp column is at or before ``now`` (current UTC time if None)."""
    cutoff = (
        timestamp_ntz_literal(now)
        if now
        else expr("convert_timezone('UTC', localtimestamp())")
    )
    return col(timestamp_col) <= cutoff


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null for any other input."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time, ignoring any time zone.

    Any other input returns null. A plain cast would also accept partial values such as a year.
    """
    local_part = regexp_extract(
        text, rf"^({_DATE_PATTERN}(?:{_TIME_PATTERN}|\z))(?:{_TIMEZONE_PATTERN})?\z", 1
    )
    return local_part.try_cast("timestamp_ntz")


def calendar_date(timestamp_col: str) -> Column:
    """Cast a date or timestamp column to a date."""
    return col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(calendar_date(timestamp_col), "month")


def month_key(timestamp_col: str) -> Column:
    """Format a date or timestamp column as yyyy-MM."""
    return date_format(calendar_date(timestamp_col), "yyyy-MM")


def interval_since_year_one(timestamp_col: str) -> Column:
    """Convert a timestamp column to an interval since 0001-01-01 to allow negation and division."""
    return col(timestamp_col) - timestamp_ntz_literal(datetime.min)


def time_bucket(timestamp_col: str, duration: timedelta) -> Column:
    """Return a timestamp's bucket index, using ``duration`` in whole seconds as the bucket size."""
    seconds = interval_since_year_one(timestamp_col).cast("bigint")
    return floor(seconds / int(duration.total_seconds()))


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")
