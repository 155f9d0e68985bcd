"""Calendar helpers that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_name(month_num: Column) -> Column:
    """Return the full English name for months 1 to 12, otherwise null. Spark always formats dates in English."""
    return F.when(
        month_num.between(1, 12),
        F.date_format(F.make_date(F.lit(2000), month_num, F.lit(15)), "MMMM"),
    )


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def calendar_months_between(start_date: Column, end_date: Column) -> Column:
    """Return the number of calendar months from `start_date` to `end_date`, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
