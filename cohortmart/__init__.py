"""cohortmart: a PySpark library for care-programme cohort warehouses.

It loads raw member, session and survey records into a dimensional
warehouse (calendar, lookups, users, sessions, outcomes), keeps that
warehouse consistent through schema changes, backfills and reloads,
generates reproducible synthetic cohorts, and reports cohort metrics such
as completion, dropout, relief by a given session and satisfaction.

Everything is expressed with DataFrame operations and built-in Spark
functions so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
