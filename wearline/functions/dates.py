"""UTC date and month expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: str) -> Column:
    """Return the first day of the UTC month of a timestamp column."""
    return trunc(utc_date(timestamp), "month")
