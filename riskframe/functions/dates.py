"""Date and time expressions that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp_col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(as_column(timestamp_col)) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(as_column(date_col), "month")


def within_hours(start: ColumnOrName, end: ColumnOrName, hours: int) -> Column:
    """Return whether ``end`` is at most ``hours`` elapsed hours after ``start``, regardless of DST changes."""
    return (
        F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))
        <= hours * MICROS_PER_HOUR
    )
