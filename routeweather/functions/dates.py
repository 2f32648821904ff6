"""Date expressions: bounds, offsets, calendar parts and month closing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(value: str | dt.date | Column) -> Column:
    """A `yyyy-MM-dd` bound as a DATE literal (constant-folded by Catalyst)."""
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def date_offset(start: Column, days: Column) -> Column:
    """`start` plus `days` days; a NULL offset counts as zero.

    A measurement series carries no dates: element i of a series that starts
    on `start` belongs to day start + i.
    """
    return F.date_add(start, F.coalesce(days, F.lit(0)))


def weekday_index(date: Column) -> Column:
    """Day of the week with Monday = 0 and Sunday = 6."""
    return F.weekday(date)


def date_parts(date: Column) -> dict[str, Column]:
    """Calendar year, month, day of month and ISO-8601 week number.

    The calendar year sits beside the ISO week, so 2017-01-01 is year 2017
    and week 52.
    """
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "week_of_year": F.weekofyear(date),
    }


def observation_calendar(date: Column) -> dict[str, Column]:
    """Integer calendar parts of an observation date, with day of year."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_year": F.dayofyear(date),
    }


def month_close(date: Column, grace_days: int) -> Column:
    """Instant at which the month of `date` closes: 00:00 UTC `grace_days`
    days after the month's last day, as a timestamp.

    The timestamp is built from an explicit UTC offset, so it does not
    depend on the session time zone.
    """
    close_day = F.date_add(F.last_day(date), grace_days)
    return F.to_timestamp(
        F.concat(F.date_format(close_day, "yyyy-MM-dd"), F.lit("T00:00:00Z")),
        "yyyy-MM-dd'T'HH:mm:ssXXX",
    )
