"""Readers for the raw tables and generated relations (series, calendars)."""

from cohortmart.sources.tables import (
    RAW_TABLES,
    date_series,
    int_series,
    read_table,
    scan_table,
)

__all__ = ["RAW_TABLES", "date_series", "int_series", "read_table", "scan_table"]
