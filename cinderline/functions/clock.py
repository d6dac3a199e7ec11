"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderline.functions.numbers import floor_divide

# Durations in microseconds, the resolution of a Spark timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def epoch_period_index(timestamp: Column | str, length: int) -> Column:
    """Return the index of the `length`-microsecond period containing the timestamp, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(timestamp), length)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        epoch_period_index(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)
