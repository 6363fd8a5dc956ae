"""UTC calendar periods for timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as 'YYYY-MM'."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")


def month_number(month: Column) -> Column:
    """Return 12 * year + month if the string is exactly a valid 'YYYY-MM', otherwise null."""
    month_index = 12 * month.substr(1, 4).try_cast("int") + month.substr(6, 2).try_cast(
        "int"
    )
    return F.when(month.rlike(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"), month_index)
