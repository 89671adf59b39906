"""The date dimension: one row per day with calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.functions.dates import day_name, is_weekend, iso_week, month_name
from cohortmart.operators.integrity import IntegrityError
from cohortmart.sources.tables import date_series

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
EXTENSION_START = dt.date(2026, 1, 1)
EXTENSION_END = dt.date(2026, 12, 31)

CALENDAR_COLUMNS = [
    "date_id", "year", "quarter", "month", "month_name", "week", "day_of_week", "is_weekend",
]


def calendar_rows(days: DataFrame) -> DataFrame:
    """The eight calendar columns for a one-column DataFrame of ``date_id`` values.

    ``year`` is the calendar year while ``week`` is the ISO week, so
    2023-01-01 is year 2023, week 52.
    """
    d = F.col("date_id")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        iso_week(d).alias("week"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def build_calendar(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included); none if end < start."""
    return calendar_rows(date_series(spark, start, end))


def extend_calendar(calendar: DataFrame, start=EXTENSION_START, end=EXTENSION_END) -> DataFrame:
    """The calendar with the days ``start..end`` added; fails if any of them exists."""
    added = build_calendar(calendar.sparkSession, start, end)
    overlap = calendar.select("date_id").join(added.select("date_id"), "date_id", "left_semi")
    clash = overlap.limit(1).collect()
    if clash:
        raise IntegrityError(f"calendar already has {clash[0]['date_id']}")
    return calendar.select(*CALENDAR_COLUMNS).unionByName(added)


def missing_calendar_dates(dates: DataFrame, calendar: DataFrame, column: str = "session_date") -> DataFrame:
    """Non-NULL dates with no calendar day, with the rows holding each."""
    counted = dates.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("records"))
    days = calendar.select(F.col("date_id").alias(column))
    return counted.join(days, column, "left_anti")
