"""Programme outcomes: one row per member who reached the last session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.plans.ingest import PROGRAMME_LENGTH, latest_member_satisfaction
from cohortmart.operators.ranking import assign_dense_keys

OUTCOME_COLUMNS = [
    "outcome_id", "user_id", "total_sessions_completed", "satisfaction_score", "program_end_date",
]


def completers(sessions: DataFrame, length: int = PROGRAMME_LENGTH) -> DataFrame:
    """Per member with a session numbered ``length``: highest number and latest date."""
    per_user = sessions.groupBy("user_id").agg(
        F.max("session_number").alias("total_sessions_completed"),
        F.max("date_id").alias("program_end_date"),
        F.max((F.col("session_number") == length).cast("int")).alias("_done"),
    )
    return per_user.where(F.col("_done") == 1).drop("_done")


def outcome_rows(sessions: DataFrame, surveys: DataFrame) -> DataFrame:
    """Outcomes of cleaned sessions without ids, satisfaction from each member's latest scored survey."""
    done = completers(sessions)
    scores = latest_member_satisfaction(surveys).select("user_id", "satisfaction_score")
    return done.join(scores, "user_id", "left").select(
        "user_id",
        F.col("total_sessions_completed").cast("int").alias("total_sessions_completed"),
        F.col("satisfaction_score").cast("decimal(3,1)").alias("satisfaction_score"),
        "program_end_date",
    )


def build_outcomes(sessions: DataFrame, surveys: DataFrame, start_id: int = 1) -> DataFrame:
    """``outcome_rows`` with an ``outcome_id``, dense from ``start_id`` in user_id order."""
    rows = outcome_rows(sessions, surveys)
    return assign_dense_keys(rows, ["user_id"], "outcome_id", start=start_id).select(*OUTCOME_COLUMNS)


def upsert_outcomes(existing: DataFrame, current: DataFrame) -> DataFrame:
    """Merge ``current`` outcome rows (ids aren't needed) into ``existing`` without changing existing keys.

    Members already present keep their ``outcome_id`` and take the current
    values; new members get ids after the existing maximum, in user_id
    order; existing members missing from ``current`` stay unchanged.
    """
    ids = existing.select("user_id", F.col("outcome_id").alias("_old_id"))
    matched = current.join(ids, "user_id", "inner").select(
        F.col("_old_id").alias("outcome_id"), *[c for c in OUTCOME_COLUMNS if c != "outcome_id"]
    )
    top = existing.agg(F.max("outcome_id")).first()[0] or 0
    new = current.join(ids, "user_id", "left_anti").drop("outcome_id")
    new = assign_dense_keys(new, ["user_id"], "outcome_id", start=top + 1)
    stale = existing.join(current.select("user_id"), "user_id", "left_anti")
    return (
        matched.select(*OUTCOME_COLUMNS)
        .unionByName(new.select(*OUTCOME_COLUMNS))
        .unionByName(stale.select(*OUTCOME_COLUMNS))
    )


def recorded_before(sessions: DataFrame, surveys: DataFrame, cutoff: dt.datetime):
    """Raw sessions and surveys as they stood at ``cutoff`` (recorded or submitted before it)."""
    ts = F.lit(cutoff).cast("timestamp")
    return sessions.where(F.col("recorded_at") < ts), surveys.where(F.col("submitted_at") < ts)


def limit_outcomes(outcomes: DataFrame, quota: int) -> DataFrame:
    """Outcomes with ``outcome_id`` at most ``quota``."""
    return outcomes.where(F.col("outcome_id") <= F.lit(quota))
