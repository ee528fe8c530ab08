"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact at full 64-bit precision."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(time: Column, width: int) -> Column:
    """Return the timestamp's bucket index, using buckets of ``width`` microseconds counted from the epoch."""
    return floor_div(F.unix_micros(time), width)


def utc_floor(time: Column, width: int) -> Column:
    """Truncate the timestamp to a multiple of ``width`` microseconds, such as a UTC second, hour or day."""
    return F.timestamp_micros(time_bucket(time, width) * width)


def utc_date(time: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_month(time: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(time), "month")
