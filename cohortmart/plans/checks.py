"""Integrity reports over the raw feeds, before anything is cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.functions.scalar import clamp
from cohortmart.session import ensure_checkpoint_dir
from cohortmart.operators.dedupe import latest_per_key
from cohortmart.operators.integrity import (
    check_foreign_key,
    check_primary_key,
    check_unique,
)
from cohortmart.operators.schema import ColumnSpec, TableSpec, drop_column
from cohortmart.plans.ingest import SCORE_RANGE, SESSION_FIRST_DAY, SESSION_LAST_DAY

# Text limits of the user dimension (characters, trailing spaces not counted).
USER_TEXT_LIMITS = {"city": 100, "state": 50}


def session_primary_key_violations(sessions: DataFrame) -> DataFrame:
    """Session ids held by more than one raw row, and NULL if any row lacks one."""
    return check_primary_key(sessions, ["session_id"], count_col="rows")


def session_number_collisions(sessions: DataFrame) -> DataFrame:
    """(user_id, session_number) pairs held by more than one distinct session id.

    Each session id counts once, as its latest record.
    """
    ids = latest_per_key(sessions, ["session_id"], ["recorded_at"], columns=["session_id", "recorded_at", "user_id", "session_number"])
    return check_unique(ids, ["user_id", "session_number"], count_col="records")


def session_member_orphans(sessions: DataFrame, members: DataFrame) -> DataFrame:
    """Non-NULL session user ids that match no member, with the rows holding each."""
    return check_foreign_key(sessions, members, {"user_id": "user_id"}, count_col="records")


def session_calendar_orphans(sessions: DataFrame, first=SESSION_FIRST_DAY, last=SESSION_LAST_DAY) -> DataFrame:
    """Non-NULL session dates outside the calendar span, with the rows holding each."""
    d = F.col("session_date")
    outside = sessions.where(d.isNotNull() & ~d.between(F.lit(first), F.lit(last)))
    return outside.groupBy("session_date").agg(F.count(F.lit(1)).alias("records"))


def legacy_condition_conflicts(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Session ids whose stored condition differs from the member's current condition.

    Per session id the latest record carrying a condition decides.
    """
    stored = latest_per_key(
        sessions.where(F.col("condition_id").isNotNull()),
        ["session_id"], ["recorded_at"], columns=["session_id", "recorded_at", "user_id", "condition_id"],
    )
    # Written, so that Spark can split an account with very many sessions in the join.
    ensure_checkpoint_dir(users.sparkSession)
    current = users.where(F.col("condition_id").isNotNull()).select(
        "user_id", F.col("condition_id").alias("member_condition_id")
    ).checkpoint()
    joined = stored.join(current, "user_id")
    return joined.where(F.col("condition_id") != F.col("member_condition_id")).select(
        "session_id", "user_id", F.col("condition_id").alias("session_condition_id"), "member_condition_id"
    )


def survey_user_repeats(surveys: DataFrame) -> DataFrame:
    """Members with more than one survey, with the first and last submission times."""
    per_user = surveys.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    return per_user.where(F.col("surveys") > 1)


def clamp_session_scores(sessions: DataFrame) -> DataFrame:
    """Every raw record's score bounded to 1..7 (a missing score becomes 7)."""
    lo, hi = SCORE_RANGE
    return sessions.select("session_id", "recorded_at", clamp(F.col("pgic_score"), lo, hi).cast("int").alias("clamped_score"))


def member_schema_violations(members: DataFrame, limits=None) -> DataFrame:
    """Raw member values longer than the user dimension allows, per row and column."""
    limits = limits or USER_TEXT_LIMITS
    parts = [
        members.where(F.length(F.rtrim(F.col(c))) > F.lit(n)).select(
            "user_id", "updated_at", F.lit(c).alias("column_name"), F.col(c).alias("raw_value")
        )
        for c, n in limits.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The raw session feed as declared: legacy condition column included.
RAW_SESSION_SPEC = TableSpec(
    name="therapy_sessions",
    columns=(
        ColumnSpec("session_id", "bigint"),
        ColumnSpec("user_id", "bigint"),
        ColumnSpec("session_date", "date"),
        ColumnSpec("session_number", "int"),
        ColumnSpec("condition_id", "bigint"),
        ColumnSpec("pain_relief", "boolean"),
        ColumnSpec("pgic_score", "int"),
        ColumnSpec("recorded_at", "timestamp"),
        ColumnSpec("source", "string"),
        ColumnSpec("note", "string"),
    ),
    primary_key=("session_id", "recorded_at"),
)


def drop_legacy_condition(sessions: DataFrame) -> DataFrame:
    """The raw session records without the legacy ``condition_id``; fails if it is gone already."""
    dropped, _ = drop_column(sessions, RAW_SESSION_SPEC, "condition_id")
    return dropped


def _key_text(cols):
    parts = [F.col(c).cast("string") for c in cols]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return F.when(~any_null, F.concat_ws("|", *parts))


def _report(violations: DataFrame, name: str, cols) -> DataFrame:
    return violations.select(
        F.lit(name).alias("constraint_name"), _key_text(cols).alias("key_value"), F.col("rows").cast("bigint").alias("rows")
    )


def warehouse_integrity_report(
    members: DataFrame, sessions: DataFrame, life_stages: DataFrame, care_conditions: DataFrame, city_locations: DataFrame
) -> DataFrame:
    """Every key and reference violation of the raw tables, one row per constraint and key value."""
    parts = [
        _report(check_primary_key(members, ["user_id"]), "members.user_id pk", ["user_id"]),
        _report(check_primary_key(sessions, ["session_id"]), "therapy_sessions.session_id pk", ["session_id"]),
        _report(
            check_unique(sessions, ["user_id", "session_number"]),
            "therapy_sessions.user_id,session_number unique", ["user_id", "session_number"],
        ),
        _report(check_foreign_key(members, life_stages, {"life_stage_id": "life_stage_id"}), "members.life_stage_id fk", ["life_stage_id"]),
        _report(check_foreign_key(members, care_conditions, {"condition_id": "condition_id"}), "members.condition_id fk", ["condition_id"]),
        _report(check_foreign_key(members, city_locations, {"location_id": "location_id"}), "members.location_id fk", ["location_id"]),
        _report(check_foreign_key(sessions, members, {"user_id": "user_id"}), "therapy_sessions.user_id fk", ["user_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
