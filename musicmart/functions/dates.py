"""Date helpers that are independent of the session time zone.

``date_format`` converts through the session time zone and shifts wall-clock times that fall in a daylight-saving gap.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_col, F.weekday(date_col))


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(timestamp.cast("string"), 1, len("yyyy-MM"))


def format_minute(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.substring(timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm"))


def is_in_dates(date_col: Column, dates: Collection[date]) -> Column:
    """Check whether a date is in ``dates``. Includes a range predicate to enable data skipping on file statistics."""
    if not dates:
        return F.lit(False)
    min_date, max_date = min(dates), max(dates)
    in_range = date_col.between(min_date, max_date)
    return (
        in_range
        if len(set(dates)) > (max_date - min_date).days
        else in_range & date_col.isin(*dates)
    )
