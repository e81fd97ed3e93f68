"""Calendar parts of timestamps in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC calendar month of an instant, as a DATE."""
    return F.trunc(utc_day(ts), "month")


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds (negative when ``later`` is earlier)."""
    return F.unix_micros(later) - F.unix_micros(earlier)
