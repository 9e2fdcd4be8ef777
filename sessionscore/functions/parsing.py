"""Parsers for raw event fields. Malformed input yields null, never an error, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionscore.functions.columns import ColumnOrName, as_column

# Producers write timestamps as "yyyy-MM-dd HH:mm:ss UTC".
EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\z"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse an event timestamp, returning null for other formats and invalid dates.

    The cast reads the time zone from the string, so the session time zone has no effect.
    """
    text = as_column(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price as a 32-bit float, allowing a sign, exponent and padding; null if invalid."""
    # The cast alone would also accept Java literals such as "3f", "12d" and "0x1p3".
    contains = F.lower(text).contains
    is_java_literal = contains("d") | contains("x") | (contains("f") & ~contains("inf"))
    return F.when(~is_java_literal, as_column(text).try_cast("float"))


def zero_fill(number: ColumnOrName) -> Column:
    """Replace null and NaN with 0, preserving the floating-point type."""
    zero = F.lit(0).cast("float")
    return F.coalesce(F.nanvl(number, zero), zero)
