"""Scanning stored tables and generating integer and date series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw inputs of a care-programme warehouse, one Parquet file each.
RAW_TABLES = (
    "members",
    "therapy_sessions",
    "satisfaction_surveys",
    "city_weights",
    "city_locations",
    "life_stages",
    "care_conditions",
)


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from ``directory``.

    Parquet keeps the schema, so nothing is inferred; filters and column
    choices made later are pushed into the scan by Catalyst.
    """
    return spark.read.parquet(table_path(directory, name))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by one of the jobs (a Parquet folder)."""
    return spark.read.parquet(path)


def int_series(spark: SparkSession, lo: int, hi: int, name: str = "n") -> DataFrame:
    """Integers ``lo..hi``, both ends included; empty when ``hi < lo``."""
    return spark.range(lo, max(hi + 1, lo)).select(F.col("id").alias(name))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_series(spark: SparkSession, start, end, name: str = "date_id") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when end < start."""
    first, last = _as_date(start), _as_date(end)
    days = max((last - first).days + 1, 0)
    return int_series(spark, 0, days - 1).select(F.date_add(F.lit(first), F.col("n").cast("int")).alias(name))
