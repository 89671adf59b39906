"""Calendar attributes of a DATE column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9  # the longest English month and weekday names have nine letters


def month_name(d: Column, pad: bool = True) -> Column:
    """English month name, right-padded with spaces to nine characters."""
    name = F.date_format(d, "MMMM")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def day_name(d: Column, pad: bool = True) -> Column:
    """English weekday name, right-padded with spaces to nine characters."""
    name = F.date_format(d, "EEEE")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def iso_week(d: Column) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(d)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(d).isin(1, 7)


def week_start(d: Column) -> Column:
    """The Monday that starts the ISO week of ``d``."""
    return F.date_trunc("week", d).cast("date")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
