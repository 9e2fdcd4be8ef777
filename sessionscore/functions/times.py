"""Epoch-based timestamp arithmetic. Results are in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionscore.functions.columns import ColumnOrName

# Decisions use one-minute windows, which accept late events for ten minutes after they end.
WINDOW = timedelta(minutes=1)
ALLOWED_LATENESS = timedelta(minutes=10)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros))


def shift_timestamp(time: ColumnOrName, offset: timedelta) -> Column:
    """Shift a timestamp by an offset, which may be negative."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def window_start(time: ColumnOrName, size: timedelta = WINDOW) -> Column:
    """The start of the tumbling window of whole seconds that holds the instant."""
    seconds, remainder = divmod(size, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError(
            f"A window must last a positive number of whole seconds, not {size}"
        )
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def utc_date(time: ColumnOrName) -> Column:
    """Return a timestamp's calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
