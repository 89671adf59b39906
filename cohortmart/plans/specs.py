"""Declared schemas of the seven warehouse tables (final state unless noted)."""

from __future__ import annotations

from dataclasses import replace

from cohortmart.operators.schema import ColumnSpec as C
from cohortmart.operators.schema import ForeignKey, TableSpec

DIM_DATE = TableSpec(
    "dim_date",
    (
        C("date_id", "date"), C("year", "int"), C("quarter", "int"), C("month", "int"),
        C("month_name", "string", 20), C("week", "int"), C("day_of_week", "string", 20), C("is_weekend", "boolean"),
    ),
    primary_key=("date_id",),
)
DIM_LIFE_STAGE = TableSpec(
    "dim_life_stage",
    (C("life_stage_id", "bigint"), C("life_stage_name", "string", 50), C("description", "string")),
    primary_key=("life_stage_id",),
)
DIM_CONDITIONS = TableSpec(
    "dim_conditions",
    (C("condition_id", "bigint"), C("condition_name", "string", 100), C("condition_category", "string", 50)),
    primary_key=("condition_id",),
)
DIM_LOCATIONS = TableSpec(
    "dim_locations",
    (
        C("location_id", "bigint"), C("city", "string", 100), C("state", "string", 50),
        C("country", "string", 50, "United States"), C("latitude", "decimal(9,6)"), C("longitude", "decimal(9,6)"),
    ),
    primary_key=("location_id",),
)
# Before migration: no location column or reference.
DIM_USERS_INITIAL = TableSpec(
    "dim_users",
    (
        C("user_id", "bigint"), C("age", "int"), C("city", "string", 100), C("state", "string", 50),
        C("married", "boolean"), C("has_children", "boolean"), C("hometown_living", "boolean"),
        C("life_stage_id", "bigint"), C("condition_id", "bigint"),
    ),
    primary_key=("user_id",),
    foreign_keys=(
        ForeignKey("users_life_stage", ("life_stage_id",), "dim_life_stage", ("life_stage_id",)),
        ForeignKey("users_condition", ("condition_id",), "dim_conditions", ("condition_id",)),
    ),
)
LOCATION_COLUMN = C("location_id", "bigint")
USERS_LOCATION_FK = ForeignKey("users_location", ("location_id",), "dim_locations", ("location_id",))
# Before migration sessions still carry the user's condition.
FACT_SESSIONS_INITIAL = TableSpec(
    "fact_sessions",
    (
        C("session_id", "bigint"), C("user_id", "bigint"), C("date_id", "date"), C("session_number", "int"),
        C("condition_id", "bigint"), C("pain_relief", "boolean"), C("pgic_score", "int"),
    ),
    primary_key=("session_id",),
    foreign_keys=(
        ForeignKey("sessions_user", ("user_id",), "dim_users", ("user_id",)),
        ForeignKey("sessions_date", ("date_id",), "dim_date", ("date_id",)),
        ForeignKey("sessions_condition", ("condition_id",), "dim_conditions", ("condition_id",)),
    ),
)
# Before migration the end date has no reference to the calendar.
FACT_OUTCOMES_INITIAL = TableSpec(
    "fact_program_outcomes",
    (
        C("outcome_id", "bigint"), C("user_id", "bigint"), C("total_sessions_completed", "int"),
        C("satisfaction_score", "decimal(3,1)"), C("program_end_date", "date"),
    ),
    primary_key=("outcome_id",),
    unique=(("user_id",),),
    foreign_keys=(ForeignKey("outcomes_user", ("user_id",), "dim_users", ("user_id",)),),
)
END_DATE_FK = ForeignKey("outcomes_end_date", ("program_end_date",), "dim_date", ("date_id",))

INITIAL_SPECS = {
    s.name: s for s in (DIM_DATE, DIM_LIFE_STAGE, DIM_CONDITIONS, DIM_USERS_INITIAL, FACT_SESSIONS_INITIAL, FACT_OUTCOMES_INITIAL)
}

# As loaded from the raw feeds, users keep their enrolment day and sessions the id of their record.
LOADED_SPECS = INITIAL_SPECS | {
    "dim_users": replace(DIM_USERS_INITIAL, columns=DIM_USERS_INITIAL.columns + (C("enrolled_on", "date"),)),
    "fact_sessions": replace(FACT_SESSIONS_INITIAL, columns=FACT_SESSIONS_INITIAL.columns + (C("source_session_id", "bigint"),)),
}

# After migration: users link to locations, sessions lose the condition, end dates refer to the calendar.
DIM_USERS = TableSpec(
    "dim_users",
    DIM_USERS_INITIAL.columns + (LOCATION_COLUMN,),
    primary_key=DIM_USERS_INITIAL.primary_key,
    foreign_keys=DIM_USERS_INITIAL.foreign_keys + (USERS_LOCATION_FK,),
)
FACT_SESSIONS = TableSpec(
    "fact_sessions",
    tuple(c for c in FACT_SESSIONS_INITIAL.columns if c.name != "condition_id"),
    primary_key=FACT_SESSIONS_INITIAL.primary_key,
    foreign_keys=tuple(fk for fk in FACT_SESSIONS_INITIAL.foreign_keys if "condition_id" not in fk.columns),
)
FACT_PROGRAM_OUTCOMES = TableSpec(
    "fact_program_outcomes",
    FACT_OUTCOMES_INITIAL.columns,
    primary_key=FACT_OUTCOMES_INITIAL.primary_key,
    unique=FACT_OUTCOMES_INITIAL.unique,
    foreign_keys=FACT_OUTCOMES_INITIAL.foreign_keys + (END_DATE_FK,),
)

FINAL_SPECS = {
    s.name: s
    for s in (DIM_DATE, DIM_LIFE_STAGE, DIM_CONDITIONS, DIM_LOCATIONS, DIM_USERS, FACT_SESSIONS, FACT_PROGRAM_OUTCOMES)
}

# The session fact as loaded, one row per user and session number.
FACT_SESSIONS_BY_YEAR = TableSpec(
    "fact_sessions",
    (
        C("session_id", "bigint"), C("source_session_id", "bigint"), C("user_id", "bigint"), C("date_id", "date"),
        C("session_number", "int"), C("pain_relief", "boolean"), C("pgic_score", "int"),
    ),
    primary_key=("session_id",),
    unique=(("user_id", "session_number"),),
    foreign_keys=FACT_SESSIONS.foreign_keys,
)
