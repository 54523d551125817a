"""Calendar expressions on date columns. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    lit,
    month,
    sequence,
    transform,
    trunc,
    year,
)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after ``day``."""
    return date_add(week_start(day), 6)


def month_starts(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array with the first day of each month that overlaps the inclusive date range."""
    first_month = month_start(start_date)
    month_diff = (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )
    return transform(
        sequence(lit(0), month_diff), lambda offset: add_months(first_month, offset)
    )
