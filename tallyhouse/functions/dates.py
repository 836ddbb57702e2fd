"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours using epoch time. Adding an interval would follow DST shifts."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * 3_600_000_000)
