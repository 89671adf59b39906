"""Loading raw member, session and survey records into clean warehouse tables.

Raw feeds repeat records (redeliveries), send later corrections of a
record, double-submit sessions and carry values outside their domain. The
loaders keep the latest version of each record, reject what cannot be
loaded (with the reason, in a side output) and keep one session per member
and session number.

At scale the order of the steps matters: row-level checks and the
per-(member, session number) choice run before the membership check, so the
join with the member table sees at most 16 rows per member even when one
shared account sends a large share of all records.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.functions.dates import utc_date
from cohortmart.functions.scalar import strip_or_null, strip_space
from cohortmart.operators.dedupe import earliest_per_key, latest_per_key
from cohortmart.operators.neighbours import shift_within_key
from cohortmart.operators.ranking import assign_dense_keys
from cohortmart.session import ensure_checkpoint_dir

# Validity rules of the warehouse.
SESSION_FIRST_DAY = dt.date(2023, 1, 1)
SESSION_LAST_DAY = dt.date(2026, 12, 31)
PROGRAMME_LENGTH = 16  # session numbers run 1..16; reaching 16 completes the programme
SCORE_RANGE = (1, 7)  # patient global impression of change
AGE_RANGE = (1, 120)
SATISFACTION_RANGE = (0.0, 10.0)

USER_COLUMNS = [
    "user_id", "age", "city", "state", "married", "has_children", "hometown_living",
    "life_stage_id", "condition_id", "location_id", "enrolled_on",
]
SESSION_COLUMNS = [
    "session_id", "source_session_id", "user_id", "date_id", "session_number",
    "pain_relief", "pgic_score",
]
SURVEY_COLUMNS = [
    "survey_id", "user_id", "submitted_at", "satisfaction_score", "channel", "comment",
]

# Reasons a raw session record is not loaded, in the order they are tested.
REJECT_REASONS = (
    "null_user", "unknown_user", "bad_date", "bad_session_number", "bad_score", "duplicate_step",
)


@dataclass
class Loaded:
    """A cleaned table and the rows or values it rejected."""

    table: DataFrame
    rejects: DataFrame


def member_ids(members: DataFrame) -> DataFrame:
    """Distinct member ids of the raw member feed."""
    return members.select("user_id").distinct()


def known_members(members: DataFrame) -> DataFrame:
    """Member ids with the flag ``_known``, for joins with feeds in which one account may be huge.

    The ids are written (a checkpoint), so both sides of such a join are
    plain shuffles and Spark can split the account's rows over several tasks.
    """
    ensure_checkpoint_dir(members.sparkSession)
    return member_ids(members).withColumn("_known", F.lit(True)).checkpoint()


# ---------------------------------------------------------------- members


def ingest_members(
    members: DataFrame, life_stages: DataFrame, care_conditions: DataFrame, city_locations: DataFrame
) -> Loaded:
    """The user dimension: latest version per member, cleaned, dangling references nulled."""
    latest = latest_per_key(members, ["user_id"], ["updated_at"], columns=["user_id", "updated_at", *USER_COLUMNS[1:]])
    refs = {
        "life_stage_id": life_stages.select(F.col("life_stage_id").alias("_ref")).distinct(),
        "condition_id": care_conditions.select(F.col("condition_id").alias("_ref")).distinct(),
        "location_id": city_locations.select(F.col("location_id").alias("_ref")).distinct(),
    }
    flagged = latest
    for col, ids in refs.items():
        flagged = flagged.join(
            ids.select(F.col("_ref").alias(col), F.lit(True).alias(f"_ok_{col}")), col, "left"
        )
    lo, hi = AGE_RANGE
    clean = {
        "age": F.when(F.col("age").between(lo, hi), F.col("age")),
        "city": strip_or_null(F.col("city")),
        "state": F.upper(strip_or_null(F.col("state"))),
        **{c: F.when(F.col(f"_ok_{c}"), F.col(c)) for c in refs},
    }
    staged = flagged.select(
        *[clean.get(c, F.col(c)).alias(c) for c in USER_COLUMNS],
        *[F.col(c).alias(f"_raw_{c}") for c in clean],
    )
    users = staged.select(*USER_COLUMNS)
    nulled = F.array(*[
        F.when(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").cast("string").alias("raw_value")))
        for c in clean
    ])
    rejects = staged.select("user_id", F.explode(F.filter(nulled, lambda x: x.isNotNull())).alias("r"))
    rejects = rejects.select("user_id", "r.column_name", "r.raw_value")
    return Loaded(users, rejects)


def member_history(members: DataFrame) -> DataFrame:
    """Every distinct version of each member record with its validity interval."""
    versions = members.dropDuplicates(["user_id", "updated_at"])
    # A member with very many versions is cut into chunks, not one window task.
    shifted = shift_within_key(versions, ["user_id"], "updated_at", next_cols=["updated_at"], next_prefix="_next_")
    return shifted.select(
        "user_id",
        F.col("updated_at").alias("valid_from"),
        F.col("_next_updated_at").alias("valid_to"),
        (~F.col("_next_exists")).alias("is_current"),
        "age", "city", "state", "married", "has_children", "hometown_living",
        "life_stage_id", "condition_id", "location_id",
    )


# ---------------------------------------------------------------- sessions

_RECORD_COLUMNS = [
    "session_id", "recorded_at", "user_id", "session_date", "session_number",
    "pain_relief", "pgic_score",
]


def latest_session_records(sessions: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Per session_id, the record with the latest ``recorded_at`` (corrections applied), with ``also`` other columns."""
    return latest_per_key(sessions, ["session_id"], ["recorded_at"], columns=[*_RECORD_COLUMNS, *also])


def row_reason(rec: DataFrame) -> DataFrame:
    """Add ``_row_reason``: the first failing check that needs no other table, else NULL."""
    lo, hi = SCORE_RANGE
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(~F.coalesce(F.col("session_date").between(F.lit(SESSION_FIRST_DAY), F.lit(SESSION_LAST_DAY)), F.lit(False)), F.lit("bad_date"))
        .when(~F.coalesce(F.col("session_number").between(1, PROGRAMME_LENGTH), F.lit(False)), F.lit("bad_session_number"))
        .when(F.col("pgic_score").isNotNull() & ~F.col("pgic_score").between(lo, hi), F.lit("bad_score"))
    )
    return rec.withColumn("_row_reason", reason)


def clean_sessions(sessions: DataFrame, members: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Loadable sessions, one per (user_id, session_number), without surrogate keys.

    Columns: source_session_id, user_id, date_id, session_number,
    pain_relief, pgic_score, recorded_at, and ``also`` other ones of the record.
    """
    return loadable_records(latest_session_records(sessions, also), members, also)


def loadable_records(latest: DataFrame, members: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """``clean_sessions`` from the latest record per session id."""
    valid = row_reason(latest).where(F.col("_row_reason").isNull())
    chosen = earliest_per_key(
        valid, ["user_id", "session_number"], ["recorded_at", "session_id"],
        columns=["user_id", "session_number", "recorded_at", "session_id", "session_date", "pain_relief", "pgic_score", *also],
    )
    # Not a semi join: Spark would move that below the choice, where one account may hold a tenth of all records.
    known = chosen.join(member_ids(members), "user_id")
    return known.select(
        F.col("session_id").alias("source_session_id"),
        "user_id",
        F.col("session_date").alias("date_id"),
        "session_number",
        "pain_relief",
        "pgic_score",
        "recorded_at",
        *also,
    )


def with_session_keys(clean: DataFrame) -> DataFrame:
    """Dense ``session_id`` 1..N in (user_id, session_number) order."""
    keyed = assign_dense_keys(clean, ["user_id", "session_number"], "session_id")
    return keyed.select(*SESSION_COLUMNS)


def rejected_sessions(sessions: DataFrame, members: DataFrame, kept: DataFrame) -> DataFrame:
    """Latest records of a raw feed that were not loaded, with the first failing reason."""
    return rejected_records(latest_session_records(sessions), members, kept)


def rejected_records(latest: DataFrame, members: DataFrame, kept: DataFrame) -> DataFrame:
    """Those of the ``latest`` records per session id that were not loaded, with the first failing reason.

    ``kept`` holds the loaded sessions. A valid record of a known member that
    lost the per-(member, session number) choice is a ``duplicate_step``.
    """
    rec = row_reason(latest).join(known_members(members), "user_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("_known").isNull(), F.lit("unknown_user"))
        .otherwise(F.col("_row_reason"))
    )
    rec = rec.withColumn("reason", reason)
    bad = rec.where(F.col("reason").isNotNull())
    loaded = kept.select(F.col("source_session_id").alias("session_id"))
    dup = rec.where(F.col("reason").isNull()).join(loaded, "session_id", "left_anti")
    dup = dup.withColumn("reason", F.lit("duplicate_step"))
    return bad.unionByName(dup).select(*_RECORD_COLUMNS, "reason")


def quarantine_summary(sessions: DataFrame, members: DataFrame) -> DataFrame:
    """Count of latest session records per load outcome: each reject reason, or 'kept'.

    Records are counted per member before the membership join, so the join
    carries a handful of rows per member whatever the feed's skew.
    """
    rec = row_reason(latest_session_records(sessions))
    per_user = rec.groupBy("user_id", "_row_reason").agg(F.count(F.lit(1)).alias("n"))
    known = member_ids(members).withColumn("_known", F.lit(True))
    per_user = per_user.join(known, "user_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("_known").isNull(), F.lit("unknown_user"))
        .otherwise(F.coalesce(F.col("_row_reason"), F.lit("valid")))
    )
    counts = per_user.groupBy(reason.alias("reason")).agg(F.sum("n").alias("records"))
    # Valid records either were kept or lost the per-(member, session number) choice.
    counts = counts.select(
        F.when(F.col("reason") == "valid", F.lit("duplicate_step")).otherwise(F.col("reason")).alias("reason"),
        "records",
    )
    kept = clean_sessions(sessions, members).agg(F.count(F.lit(1)).alias("records"))
    parts = counts.unionByName(kept.select(F.lit("kept").alias("reason"), "records")).unionByName(
        kept.select(F.lit("duplicate_step").alias("reason"), (-F.col("records")).alias("records"))
    )
    totals = parts.groupBy("reason").agg(F.sum("records").cast("bigint").alias("records"))
    return totals.where(F.col("records") > 0)


def dedupe_report(sessions: DataFrame) -> DataFrame:
    """Per UTC day of recording: records, redeliveries, corrections and double submissions.

    All four counts come from aggregations (no per-group windows), so a
    heavily repeated key is pre-aggregated in every task before it moves:

    - redeliveries: rows beyond the first of each identical (session_id, recorded_at) pair;
    - corrections: pairs that are not the first record of their session_id;
    - double submissions: session ids whose (user_id, session_number), at their first
      record, was already held by a session id first recorded earlier (ties: smaller id).
    """
    pairs = sessions.groupBy("session_id", "recorded_at").agg(F.count(F.lit(1)).alias("copies"))
    by_pair = pairs.groupBy(utc_date(F.col("recorded_at")).alias("day")).agg(
        F.sum("copies").alias("records"),
        F.sum(F.col("copies") - 1).alias("redeliveries"),
        F.count(F.lit(1)).alias("pairs"),
    )
    firsts = earliest_per_key(
        sessions, ["session_id"], ["recorded_at"],
        columns=["session_id", "recorded_at", "user_id", "session_number"],
    )
    by_first = firsts.groupBy(utc_date(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("firsts"),
        F.count_if(F.col("user_id").isNotNull() & F.col("session_number").isNotNull()).alias("keyed_firsts"),
    )
    winners = earliest_per_key(
        firsts.where(F.col("user_id").isNotNull() & F.col("session_number").isNotNull()),
        ["user_id", "session_number"], ["recorded_at", "session_id"],
        columns=["user_id", "session_number", "recorded_at", "session_id"],
    )
    by_winner = winners.groupBy(utc_date(F.col("recorded_at")).alias("day")).agg(F.count(F.lit(1)).alias("winners"))
    out = by_pair.join(by_first, "day", "left").join(by_winner, "day", "left").fillna(0, ["firsts", "keyed_firsts", "winners"])
    return out.select(
        "day",
        F.col("records").cast("bigint").alias("records"),
        F.col("redeliveries").cast("bigint").alias("redeliveries"),
        (F.col("pairs") - F.col("firsts")).cast("bigint").alias("corrections"),
        (F.col("keyed_firsts") - F.col("winners")).cast("bigint").alias("double_submissions"),
    )


def session_source_quality(sessions: DataFrame, members: DataFrame) -> DataFrame:
    """Per source channel: how clean its session feed is.

    - records: raw rows;
    - redelivered: rows beyond the first of each identical (session_id, recorded_at) pair;
    - corrected: distinct pairs recorded after the first record of their session_id;
    - latest_records / rejected: latest records per session_id, and those not loaded
      (a tie on ``recorded_at`` goes to the greatest channel name);
    - late: rows recorded more than a day after the session day;
    - rejected_share and late_share of latest records and of rows.

    Every count is an aggregation over rows pre-combined per task; the two
    joins meet one row per session id, so a channel or id that holds a large
    share of the feed never lands whole in one task.
    """
    lag = F.datediff(utc_date(F.col("recorded_at")), F.col("session_date"))
    rows = sessions.select(
        "session_id", "recorded_at", F.lower(strip_space(F.col("source"))).alias("source"), lag.alias("_lag"),
    )
    # One pre-aggregated pass; every other step reads these (much fewer) pairs.
    pairs = rows.groupBy("source", "session_id", "recorded_at").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(F.col("_lag") > 1).alias("late"),
    )
    first_at = pairs.groupBy("session_id").agg(F.min("recorded_at").alias("_first_at"))
    corrected = pairs.join(first_at, "session_id").where(F.col("recorded_at") > F.col("_first_at"))
    latest = latest_per_key(pairs, ["session_id"], ["recorded_at", "source"], columns=["session_id", "recorded_at", "source"])
    loaded = clean_sessions(sessions, members).select(F.col("source_session_id").alias("_loaded_id"))
    rejected = latest.join(loaded, latest["session_id"].eqNullSafe(loaded["_loaded_id"]), "left_anti")

    zero = F.lit(0).cast("bigint")
    parts = [
        pairs.groupBy("source").agg(
            F.sum("copies").alias("records"), F.sum(F.col("copies") - 1).alias("redelivered"),
            F.sum("late").alias("late"),
        ),
        corrected.groupBy("source").agg(F.count(F.lit(1)).alias("corrected")),
        latest.groupBy("source").agg(F.count(F.lit(1)).alias("latest_records")),
        rejected.groupBy("source").agg(F.count(F.lit(1)).alias("rejected")),
    ]
    counts = ["records", "redelivered", "corrected", "latest_records", "rejected", "late"]
    stacked = None
    for part in parts:
        full = part.select("source", *[
            (F.col(c) if c in part.columns else zero).cast("bigint").alias(c) for c in counts
        ])
        stacked = full if stacked is None else stacked.unionByName(full)
    per_source = stacked.groupBy("source").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
    return per_source.select(
        "source", *counts,
        # A channel whose records were all corrected through others has no latest records.
        F.try_divide("rejected", "latest_records").alias("rejected_share"),
        F.try_divide("late", "records").alias("late_share"),
    )


# ---------------------------------------------------------------- surveys


def ingest_surveys(surveys: DataFrame, members: DataFrame) -> Loaded:
    """Cleaned surveys of known members; surveys without one go to the rejects."""
    flagged = surveys.join(known_members(members), "user_id", "left")
    lo, hi = SATISFACTION_RANGE
    score = F.col("satisfaction_score")
    table = flagged.where(F.col("_known")).select(
        "survey_id",
        "user_id",
        "submitted_at",
        F.when(score.between(lo, hi), score).cast("decimal(3,1)").alias("satisfaction_score"),
        F.lower(strip_or_null(F.col("channel"))).alias("channel"),
        strip_or_null(F.col("comment")).alias("comment"),
    )
    rejects = flagged.where(F.col("_known").isNull()).select(
        *surveys.columns,
        F.when(F.col("user_id").isNull(), F.lit("null_user")).otherwise(F.lit("unknown_user")).alias("reason"),
    )
    return Loaded(table, rejects)


def latest_member_satisfaction(clean_surveys: DataFrame) -> DataFrame:
    """Each member's latest scored survey (ties: larger survey_id) and their count of scored answers."""
    scored = clean_surveys.where(F.col("satisfaction_score").isNotNull())
    agg = scored.groupBy("user_id").agg(
        F.max(F.struct("submitted_at", "survey_id", "satisfaction_score")).alias("l"),
        F.count(F.lit(1)).alias("answers"),
    )
    return agg.select(
        "user_id",
        F.col("l.survey_id").alias("survey_id"),
        F.col("l.submitted_at").alias("submitted_at"),
        F.col("l.satisfaction_score").alias("satisfaction_score"),
        "answers",
    )
