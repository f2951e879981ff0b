"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serial day number (datenum) of the Unix epoch, 1970-01-01.
DATENUM_OF_EPOCH = 719529
_VALID_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division with full 64-bit precision, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def micros_to_interval(micros: Column) -> Column:
    """Convert microseconds to an interval."""
    return F.expr("INTERVAL '0.000001' SECOND") * micros


def interval_to_micros(interval: Column) -> Column:
    return integer_divide(interval, micros_to_interval(F.lit(1)))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return interval_to_micros(timestamp - timestamp_ntz_literal("1970-01-01"))


def from_micros(micros: Column) -> Column:
    return timestamp_ntz_literal("1970-01-01") + micros_to_interval(micros)


def from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, floored to microseconds."""
    return from_micros(integer_divide(nanos, 1000) - (nanos % 1000 < 0).cast("int"))


def parse_packed_date(packed: Column) -> Column:
    """Parse a ``yyyyMMdd`` integer as a date, returning null if it is invalid."""
    year = integer_divide(packed, 10_000)
    month = integer_divide(packed, 100) % 100
    day = (packed % 100).cast("int")
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    date = F.date_add(month_start, day - 1)
    return F.when(F.dayofmonth(date) == day, date)


def packed_time_to_millis(packed: Column) -> Column:
    """Convert an ``HHmmssSSS`` integer to milliseconds since midnight, returning null if it is invalid."""
    hours = integer_divide(packed, 10_000_000)
    minutes = integer_divide(packed, 100_000) % 100
    millis = packed % 100_000
    is_valid = (packed >= 0) & (hours < 24) & (minutes < 60) & (millis < 60_000)
    return F.when(is_valid, (hours * 60 + minutes) * 60_000 + millis)


def packed_datetime_to_micros(date: Column, time: Column) -> Column:
    """Convert a packed date and time to epoch microseconds, returning null if either is invalid."""
    return (
        F.unix_date(parse_packed_date(date)).cast("bigint") * 86_400_000
        + packed_time_to_millis(time)
    ) * 1000


def parse_packed_timestamp(date: Column, time: Column) -> Column:
    return from_micros(packed_datetime_to_micros(date, time))


def datenum_to_timestamp(datenum: Column) -> Column:
    """Convert a datenum to a timestamp, returning null outside years 1 to 9999.

    Values are rounded to the nearest second, with ties rounded to the later second.
    """
    unrounded_seconds = (datenum - DATENUM_OF_EPOCH) * 86_400
    seconds = F.floor(F.when(F.abs(unrounded_seconds) < 1e15, unrounded_seconds) + 0.5)
    return F.when(
        seconds.between(*_VALID_EPOCH_SECONDS_RANGE), from_micros(seconds * 1_000_000)
    )
