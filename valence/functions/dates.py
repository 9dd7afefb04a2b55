"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the epoch to ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
