"""Date and time expressions in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, pmod, trunc, unix_seconds


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(moment: Column | str, width: timedelta) -> Column:
    """Return the index of a timestamp's bucket since the Unix epoch, for a ``width`` in whole seconds."""
    return floor(unix_seconds(moment) / width.total_seconds())


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(moment, timedelta(days=1)).cast("int"))


def utc_week(moment: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_day(moment), "week")


def utc_hour(moment: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket(moment, timedelta(hours=1)), 24)
