"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    unix_seconds,
    year,
)

from wattledger.schemas import YearRange


def is_valid_month(year_range: YearRange) -> Column:
    """Check that `year` is in `year_range` and `month` is 1-12. Null inputs can yield null."""
    return year_range.holds("year") & col("month").between(1, 12)


def month_start() -> Column:
    """Return the first day of the month from the `year` and `month` columns, or null if invalid."""
    return expr(
        "if(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12, make_date(year, month, 1), null)"
    )


def period_start(date_col: str, period_years: int) -> Column:
    """Return the year of `date_col`, rounded down to a multiple of `period_years`."""
    return year(date_col) - year(date_col) % period_years


def utc_year(timestamp_col: str) -> Column:
    """Return the calendar year of a timestamp in UTC."""
    return year(
        date_from_unix_date(floor(unix_seconds(timestamp_col) / 86400).cast("int"))
    )


def utc_hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp_col) / 3600) * 3600)
