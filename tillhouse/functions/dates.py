"""Date helpers. Warehouse dates are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
