"""Time arithmetic on `timestamp_ntz` values in UTC.

Spark's conversions depend on the session time zone, and Python datetimes on the system time
zone. These helpers use neither, so results are the same wherever a job runs.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def as_utc(value: date | datetime) -> datetime:
    """Convert to a naive UTC datetime. Dates become midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def utc_literal(value: date | datetime) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal in UTC."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def utc_date(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch as a long."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    day = timestamp.cast("date")
    # Casting an interval truncates to whole seconds, so scale it first to preserve microseconds.
    micros_since_midnight = ((timestamp - day.cast("timestamp_ntz")) * 1_000_000).cast(
        "long"
    )
    return (
        F.unix_date(day).cast("long") * to_micros(timedelta(days=1))
        + micros_since_midnight
    )


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to a time-zone-aware `timestamp`, for Spark features that require one."""
    return F.timestamp_micros(epoch_micros(timestamp))


def floor_divide(value: Column, divisor: int) -> Column:
    """Integer-divide a long, rounding towards negative infinity rather than zero."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
