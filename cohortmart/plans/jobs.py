"""Jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the raw Parquet
tables, runs one plan and returns its result as a DataFrame. Jobs that
maintain a warehouse table write it (and any rejected rows) to a fresh
folder below the warehouse root (see ``cohortmart.session``), and return the
stored table once its checks have passed.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.functions.draws import draw_uniform
from cohortmart.operators.integrity import (
    check_foreign_key,
    check_primary_key,
    check_unique,
    require_all_empty,
    require_empty,
)
from cohortmart.plans import calendar as cal
from cohortmart.operators.expand import expand_steps
from cohortmart.operators.quotas import assign_group_quotas
from cohortmart.operators.ranking import assign_dense_keys
from cohortmart.plans import (
    calibration,
    changes,
    checks,
    dimensions,
    disclosure,
    erasure,
    fact_history,
    forecast,
    ingest,
    matching,
    metrics,
    outcomes,
    reference_search,
    research,
    rolling,
    specs,
    synthetic,
    warehouse,
)
from cohortmart.session import fit_tasks, new_run_dir
from cohortmart.sources.tables import RAW_TABLES, scan_table

UPSERT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
QUOTA_PERCENT = 75  # share of members planned to complete, as a whole percentage


class RawTables:
    """Lazy access to the raw tables of one folder and their cleaned forms."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.raw_dir, name)

    @cached_property
    def members(self) -> DataFrame:
        members = self.table("members")
        # Programmes generated for them have a row per session.
        fit_tasks(self.spark, ingest.PROGRAMME_LENGTH * members.count())
        return members

    @cached_property
    def sessions(self) -> DataFrame:
        sessions = self.table("therapy_sessions")
        fit_tasks(self.spark, sessions.count())
        return sessions

    @cached_property
    def surveys(self) -> DataFrame:
        return self.table("satisfaction_surveys")

    @cached_property
    def life_stages(self) -> DataFrame:
        return self.table("life_stages")

    @cached_property
    def care_conditions(self) -> DataFrame:
        return self.table("care_conditions")

    @cached_property
    def city_locations(self) -> DataFrame:
        return self.table("city_locations")

    @cached_property
    def city_weights(self) -> DataFrame:
        return self.table("city_weights")

    @cached_property
    def users_loaded(self) -> ingest.Loaded:
        return ingest.ingest_members(self.members, self.life_stages, self.care_conditions, self.city_locations)

    @property
    def users(self) -> DataFrame:
        """The user dimension as ``ingest_members`` builds it (not written)."""
        return self.users_loaded.table

    @property
    def clean_sessions(self) -> DataFrame:
        """Loadable sessions without surrogate keys (not written)."""
        return ingest.clean_sessions(self.sessions, self.members)

    @property
    def clean_surveys(self) -> DataFrame:
        return ingest.ingest_surveys(self.surveys, self.members).table

    def outcomes(self) -> DataFrame:
        return outcomes.build_outcomes(self.clean_sessions, self.clean_surveys)

    def outcome_rows(self) -> DataFrame:
        """Outcomes without ids, for reports that don't show them."""
        return outcomes.outcome_rows(self.clean_sessions, self.clean_surveys)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ loads


def ingest_members_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write ``dim_users`` and its rejected values; check its keys and references."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "ingest_members")
    loaded = raw.users_loaded
    users = _write(loaded.table, f"{out}/dim_users")
    _write(loaded.rejects, f"{out}/dim_users_rejects")
    refs = (("life_stage_id", raw.life_stages), ("condition_id", raw.care_conditions), ("location_id", raw.city_locations))
    require_all_empty(
        [(check_primary_key(users, ["user_id"]), "dim_users.user_id")]
        + [(check_foreign_key(users, parent, {col: col}), f"dim_users.{col}") for col, parent in refs]
    )
    return users


def ingest_sessions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write ``fact_sessions`` and its rejected records; keys and references checked first."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "ingest_sessions")
    # Both staged once: the rejects come from the same records, and the key assignment reads the sessions twice.
    latest = _write(ingest.latest_session_records(raw.sessions), f"{out}/latest_records")
    clean = _write(ingest.loadable_records(latest, raw.members), f"{out}/staged_sessions")
    fact = ingest.with_session_keys(clean)
    days = cal.extend_calendar(cal.build_calendar(spark))
    require_all_empty([
        (check_unique(clean, ["user_id", "session_number"]), "fact_sessions (user_id, session_number)"),
        (check_foreign_key(clean, raw.members, {"user_id": "user_id"}), "fact_sessions.user_id"),
        (check_foreign_key(clean, days, {"date_id": "date_id"}), "fact_sessions.date_id"),
    ])
    stored = _write(fact, f"{out}/fact_sessions")
    require_empty(check_primary_key(stored, ["session_id"]), "fact_sessions.session_id")
    _write(ingest.rejected_records(latest, raw.members, clean), f"{out}/fact_sessions_rejects")
    return stored


def ingest_surveys_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the cleaned survey table and the surveys with no known member."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "ingest_surveys")
    loaded = ingest.ingest_surveys(raw.surveys, raw.members)
    table = _write(loaded.table, f"{out}/surveys")
    _write(loaded.rejects, f"{out}/surveys_rejects")
    return table


def member_location_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each member version's recorded and city-linked location, flagging link changes."""
    raw = RawTables(spark, raw_dir)
    return dimensions.member_location_history(raw.members, raw.city_locations)


def member_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the member history table (one row per version, with validity)."""
    raw = RawTables(spark, raw_dir)
    return _write(ingest.member_history(raw.members), f"{new_run_dir(spark, 'member_history')}/dim_users_history")


def load_life_stages_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return _write(dimensions.load_life_stages(raw.life_stages), f"{new_run_dir(spark, 'load_life_stages')}/dim_life_stage")


def load_conditions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return _write(dimensions.load_conditions(raw.care_conditions), f"{new_run_dir(spark, 'load_conditions')}/dim_conditions")


def load_locations_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return _write(dimensions.load_locations(raw.city_locations), f"{new_run_dir(spark, 'load_locations')}/dim_locations")


def backfill_user_locations_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rewrite ``dim_users`` with locations linked by city and state; report (user_id, location_id)."""
    raw = RawTables(spark, raw_dir)
    linked = dimensions.backfill_user_locations(raw.users, raw.city_locations)
    stored = _write(linked, f"{new_run_dir(spark, 'backfill_user_locations')}/dim_users")
    dimensions.check_user_locations(stored, raw.city_locations)
    return stored.select("user_id", "location_id")


# ------------------------------------------------------------------ calendar


def build_calendar_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write ``dim_date`` for 2023-2025 and the session dates it lacks."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "build_calendar")
    days = _write(cal.build_calendar(spark), f"{out}/dim_date")
    require_empty(check_primary_key(days, ["date_id"]), "dim_date.date_id")
    _write(cal.missing_calendar_dates(raw.sessions, days), f"{out}/missing_session_dates")
    return days


def extend_calendar_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the calendar extended by 2026 to a new folder; the old one stays as it was."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "extend_calendar")
    base = _write(cal.build_calendar(spark), f"{out}/dim_date")
    extended = _write(cal.extend_calendar(base), f"{out}/dim_date_extended")
    require_empty(check_primary_key(extended, ["date_id"]), "dim_date.date_id")
    _write(cal.missing_calendar_dates(raw.sessions, extended), f"{out}/missing_session_dates")
    return extended


# ------------------------------------------------------------------ outcomes


def build_outcomes_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write ``fact_program_outcomes``; one per user, users and end dates checked."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "build_outcomes")
    staged = _write(raw.clean_sessions, f"{out}/staged_sessions")
    table = _write(outcomes.build_outcomes(staged, raw.clean_surveys), f"{out}/fact_program_outcomes")
    days = cal.extend_calendar(cal.build_calendar(spark))
    require_all_empty([
        (check_unique(table, ["user_id"]), "fact_program_outcomes.user_id"),
        (check_foreign_key(table, raw.members, {"user_id": "user_id"}), "fact_program_outcomes.user_id"),
        (check_foreign_key(table, days, {"program_end_date": "date_id"}), "fact_program_outcomes.program_end_date"),
    ])
    return table


def upsert_outcomes_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the outcomes as of 2025-01-01, then merge in the outcomes of all records."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "upsert_outcomes")
    early_sessions, early_surveys = outcomes.recorded_before(raw.sessions, raw.surveys, UPSERT_CUTOFF)
    early = outcomes.build_outcomes(
        ingest.clean_sessions(early_sessions, raw.members),
        ingest.ingest_surveys(early_surveys, raw.members).table,
    )
    existing = _write(early, f"{out}/fact_program_outcomes")
    merged = outcomes.upsert_outcomes(existing, _write(raw.outcome_rows(), f"{out}/current_outcomes"))
    stored = _write(merged, f"{out}/fact_program_outcomes_merged")
    require_empty(check_unique(stored, ["user_id"]), "fact_program_outcomes.user_id")
    return stored


def limit_outcomes_quota_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcomes with id at most 75% of the user count, the planned number of completers."""
    raw = RawTables(spark, raw_dir)
    n_users = raw.users.count()
    return outcomes.limit_outcomes(raw.outcomes(), QUOTA_PERCENT * n_users // 100)


def add_end_date_foreign_key_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcomes whose end date has no calendar day; the reference is recorded only if there are none.

    The outcomes and the extended calendar are written first. When no
    outcome violates the reference, its declaration is written to the
    run's ``constraints`` table; the violations (possibly none) are returned.
    """
    from cohortmart.operators.integrity import IntegrityError
    from cohortmart.operators.schema import add_foreign_key

    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "add_end_date_foreign_key")
    days = _write(cal.extend_calendar(cal.build_calendar(spark)), f"{out}/dim_date")
    table = _write(raw.outcomes(), f"{out}/fact_program_outcomes")
    bad = table.where(F.col("program_end_date").isNotNull()).join(
        days.select(F.col("date_id").alias("program_end_date")), "program_end_date", "left_anti"
    ).select("outcome_id", "user_id", "program_end_date")
    try:
        spec = add_foreign_key(table, specs.FACT_OUTCOMES_INITIAL, specs.END_DATE_FK, days)
    except IntegrityError:
        return bad
    declared = [(spec.name, fk.name, ",".join(fk.columns), fk.parent, ",".join(fk.parent_columns)) for fk in spec.foreign_keys]
    spark.createDataFrame(declared, "table_name string, constraint_name string, columns string, parent string, parent_columns string").write.parquet(
        f"{out}/constraints"
    )
    return bad


# ------------------------------------------------------------------ reports


def completion_rate_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.completion_rate(raw.users, raw.clean_sessions)


def dropout_curve_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.dropout_curve(raw.users, raw.clean_sessions)


def relief_by_session_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.relief_by_session(raw.users, raw.clean_sessions, k=9)


def relief_by_session_by_life_stage_job(spark, raw_dir):
    """Relief by session 9 per life stage and condition, against the stage's share."""
    raw = RawTables(spark, raw_dir)
    return metrics.relief_by_session_by_life_stage(raw.users, raw.clean_sessions, k=9)


def final_score_rate_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.final_score_rate(raw.users, raw.clean_sessions, t=5)


def score_trend_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.score_trend(raw.users, raw.clean_sessions)


def satisfaction_summary_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.satisfaction_summary(raw.outcome_rows())


def population_mix_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.population_mix(raw.users, raw.life_stages, raw.care_conditions)


def relief_time_distribution_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.relief_time_distribution(raw.users, raw.clean_sessions)


def enrollment_cohort_completion_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.enrollment_cohort_completion(raw.users, raw.clean_sessions)


def weekly_session_volume_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.weekly_session_volume(raw.clean_sessions)


def score_transition_matrix_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.score_transition_matrix(raw.clean_sessions)


def session_gap_stats_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.session_gap_stats(raw.clean_sessions)


def relief_survival_curve_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.relief_survival_curve(raw.users, raw.clean_sessions)


def member_progress_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.member_progress(raw.users, raw.clean_sessions)


def member_session_history_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.member_session_history(raw.clean_sessions)


def top_cities_by_members_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.top_cities_by_members(raw.users, raw.clean_sessions, n=10)


def score_improvement_by_condition_job(spark, raw_dir):
    """Mean score change and the share improved by two points, per condition and life stage."""
    raw = RawTables(spark, raw_dir)
    return metrics.score_improvement_by_condition(raw.users, raw.clean_sessions, points=2)


def completer_time_to_finish_job(spark, raw_dir):
    """Completers per condition with the exact quartiles of their days to finish."""
    raw = RawTables(spark, raw_dir)
    return metrics.completer_time_to_finish(raw.users, raw.clean_sessions)


def score_change_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.score_change(raw.clean_sessions)


def retention_by_week_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.retention_by_week(raw.clean_sessions)


def survey_channel_satisfaction_job(spark, raw_dir):
    """Surveys, members and mean satisfaction per survey channel and condition."""
    raw = RawTables(spark, raw_dir)
    return metrics.survey_channel_satisfaction(raw.users, raw.clean_surveys)


def survey_response_rate_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.survey_response_rate(raw.users, raw.clean_sessions, raw.clean_surveys)


def relief_event_flags_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.relief_event_flags(raw.clean_sessions)


def location_completion_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    users = dimensions.backfill_user_locations(raw.users, raw.city_locations)
    return metrics.location_completion(users, raw.clean_sessions, raw.city_locations)


def life_stage_outcomes_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return metrics.life_stage_outcomes(raw.users, raw.clean_sessions, raw.outcome_rows())


def latest_member_satisfaction_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return ingest.latest_member_satisfaction(raw.clean_surveys)


def session_calendar_enrichment_job(spark, raw_dir):
    """Every loaded session with its calendar attributes and the member's condition."""
    raw = RawTables(spark, raw_dir)
    days = cal.extend_calendar(cal.build_calendar(spark))
    clean = _write(raw.clean_sessions, f"{new_run_dir(spark, 'session_calendar')}/staged_sessions")
    fact = ingest.with_session_keys(clean)
    joined = fact.join(days, "date_id", "left").join(raw.users.select("user_id", "condition_id"), "user_id", "left")
    return joined.select("session_id", "user_id", "date_id", "year", "quarter", "week", "is_weekend", "condition_id")


def dedupe_report_job(spark, raw_dir):
    return ingest.dedupe_report(RawTables(spark, raw_dir).sessions)


def quarantine_summary_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return ingest.quarantine_summary(raw.sessions, raw.members)


def session_source_quality_job(spark, raw_dir):
    """Per source channel: rows, redeliveries, corrections, rejected and late records."""
    raw = RawTables(spark, raw_dir)
    return ingest.session_source_quality(raw.sessions, raw.members)


# ------------------------------------------------------------------ checks


def check_session_primary_key_job(spark, raw_dir):
    return checks.session_primary_key_violations(RawTables(spark, raw_dir).sessions)


def check_session_number_unique_job(spark, raw_dir):
    return checks.session_number_collisions(RawTables(spark, raw_dir).sessions)


def check_session_member_orphans_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return checks.session_member_orphans(raw.sessions, raw.members)


def check_session_calendar_orphans_job(spark, raw_dir):
    return checks.session_calendar_orphans(RawTables(spark, raw_dir).sessions)


def check_legacy_condition_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return checks.legacy_condition_conflicts(raw.sessions, raw.users)


def check_survey_user_unique_job(spark, raw_dir):
    return checks.survey_user_repeats(RawTables(spark, raw_dir).surveys)


def clamp_session_scores_job(spark, raw_dir):
    return checks.clamp_session_scores(RawTables(spark, raw_dir).sessions)


def conform_member_schema_job(spark, raw_dir):
    return checks.member_schema_violations(RawTables(spark, raw_dir).members)


def drop_legacy_condition_job(spark, raw_dir):
    return checks.drop_legacy_condition(RawTables(spark, raw_dir).sessions)


def warehouse_integrity_report_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    return checks.warehouse_integrity_report(raw.members, raw.sessions, raw.life_stages, raw.care_conditions, raw.city_locations)


# ------------------------------------------------------------------ draws and sampling


def _members(spark, raw_dir):
    return ingest.member_ids(RawTables(spark, raw_dir).members)


def draw_uniform_job(spark, raw_dir):
    return synthetic.uniform_draw(_members(spark, raw_dir), "a")


def draw_int_job(spark, raw_dir):
    return synthetic.life_stage_draw(_members(spark, raw_dir))


def draw_bool_job(spark, raw_dir):
    return synthetic.flag_draws(_members(spark, raw_dir))


def draw_banded_age_job(spark, raw_dir):
    return synthetic.banded_age_draw(_members(spark, raw_dir))


def draw_mixture_relief_job(spark, raw_dir):
    users = RawTables(spark, raw_dir).users
    return users.select("user_id", synthetic.relief_session_draw(F.col("condition_id")).cast("int").alias("relief_session"))


def draw_decimal_satisfaction_job(spark, raw_dir):
    return _members(spark, raw_dir).select("user_id", synthetic.satisfaction_draw().alias("satisfaction_score"))


def draw_date_offset_job(spark, raw_dir):
    return synthetic.session_date_draw(RawTables(spark, raw_dir).clean_sessions)


def random_rank_members_job(spark, raw_dir):
    return synthetic.random_rank(_members(spark, raw_dir), "rank")


def assign_completer_quota_job(spark, raw_dir):
    ids = _members(spark, raw_dir)
    return synthetic.completer_quota(ids, QUOTA_PERCENT, ids.count(), "quota")


def sample_exact_members_job(spark, raw_dir):
    return synthetic.sample_members(_members(spark, raw_dir), 1000, "sample")


def shuffle_members_job(spark, raw_dir):
    return synthetic.random_rank(_members(spark, raw_dir), "shuffle")


def replicate_cities_job(spark, raw_dir):
    return synthetic.replicate_cities(RawTables(spark, raw_dir).city_weights, synthetic.UNIFORM_COPIES)


def expand_weighted_cities_job(spark, raw_dir):
    return synthetic.weighted_pool(RawTables(spark, raw_dir).city_weights, synthetic.WEIGHTED_COPIES)


def sample_weighted_cities_job(spark, raw_dir):
    pool = synthetic.weighted_pool(RawTables(spark, raw_dir).city_weights, synthetic.WEIGHTED_COPIES)
    return synthetic.draw_from_pool(pool, 10_000, "pool").select("position", "city", "state", "copy")


def expand_member_steps_job(spark, raw_dir):
    raw = RawTables(spark, raw_dir)
    bound = metrics.member_summary(raw.clean_sessions).select("user_id", "last_session")
    users = raw.users.select("user_id").join(bound, "user_id", "left")
    return expand_steps(users, "last_session", ingest.PROGRAMME_LENGTH, "step").select("user_id", "step")


# ------------------------------------------------------------------ synthetic cohort


def build_users_job(spark, raw_dir):
    """Write a weighted-city cohort of as many users as there are members."""
    raw = RawTables(spark, raw_dir)
    users = synthetic.build_users(raw.city_weights, ingest.member_ids(raw.members).count())
    return _write(users, f"{new_run_dir(spark, 'build_users')}/dim_users")


def build_users_uniform_job(spark, raw_dir):
    """Write a uniform-city cohort (25 pool copies per distinct city)."""
    raw = RawTables(spark, raw_dir)
    users = synthetic.build_users_uniform(raw.city_weights, ingest.member_ids(raw.members).count())
    return _write(users, f"{new_run_dir(spark, 'build_users_uniform')}/dim_users")


def build_user_params_job(spark, raw_dir):
    return synthetic.build_user_params(RawTables(spark, raw_dir).users, QUOTA_PERCENT)


def build_sessions_job(spark, raw_dir):
    """Write the synthetic session fact of the loaded users' drawn parameters."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "build_sessions")
    params = _write(synthetic.build_user_params(raw.users, QUOTA_PERCENT), f"{out}/user_params")
    return _write(synthetic.build_sessions(params), f"{out}/fact_sessions")


def build_synthetic_outcomes_job(spark, raw_dir):
    """Write outcomes rolled up from the synthetic sessions."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "build_synthetic_outcomes")
    params = _write(synthetic.build_user_params(raw.users, QUOTA_PERCENT), f"{out}/user_params")
    sessions = _write(synthetic.build_sessions(params), f"{out}/fact_sessions")
    return _write(synthetic.build_synthetic_outcomes(sessions), f"{out}/fact_program_outcomes")


# ------------------------------------------------------------------ whole warehouse


def _initial(spark, raw, out):
    n = ingest.member_ids(raw.members).count()
    return warehouse.build_initial_warehouse(spark, out, raw.city_weights, n, raw.life_stages, raw.care_conditions)


def build_initial_warehouse_job(spark, raw_dir):
    """Build the first warehouse and report rows and columns per table."""
    raw = RawTables(spark, raw_dir)
    return _initial(spark, raw, new_run_dir(spark, "initial_warehouse")).summary()


def unmigrated_warehouse(spark, raw: RawTables, out: str) -> warehouse.Warehouse:
    """The loaded warehouse as it was before its migration.

    The calendar ends with 2025, sessions carry the condition of their
    record, and neither locations nor links to them exist.
    """
    _write(cal.build_calendar(spark), f"{out}/dim_date")
    _write(dimensions.load_life_stages(raw.life_stages), f"{out}/dim_life_stage")
    _write(dimensions.load_conditions(raw.care_conditions), f"{out}/dim_conditions")
    _write(raw.users.drop("location_id"), f"{out}/dim_users")
    clean = _write(ingest.clean_sessions(raw.sessions, raw.members, ("condition_id",)), f"{out}/staged_sessions")
    fact = assign_dense_keys(clean, ["user_id", "session_number"], "session_id")
    _write(fact.select(*ingest.SESSION_COLUMNS, "condition_id"), f"{out}/fact_sessions")
    _write(outcomes.build_outcomes(clean, raw.clean_surveys), f"{out}/fact_program_outcomes")
    return warehouse.Warehouse(spark, {n: f"{out}/{n}" for n in specs.LOADED_SPECS}, specs.LOADED_SPECS)


def _migrated(spark, raw: RawTables, name: str) -> tuple[warehouse.Warehouse, warehouse.Warehouse]:
    out = new_run_dir(spark, name)
    before = unmigrated_warehouse(spark, raw, f"{out}/loaded")
    return before, warehouse.migrate_warehouse(before, f"{out}/migrated", raw.city_locations)


def migrate_warehouse_job(spark, raw_dir):
    """Load the warehouse, migrate it with all its sessions, and report the migrated tables."""
    return _migrated(spark, RawTables(spark, raw_dir), "migrate_warehouse")[1].summary()


def migration_reconciliation_job(spark, raw_dir):
    """Migrate the loaded warehouse and account for rows, links and broken references per table."""
    return warehouse.reconcile_migration(*_migrated(spark, RawTables(spark, raw_dir), "migration_reconciliation"))


def append_session_years_job(spark, raw_dir):
    """Create an empty session fact and append the loaded sessions one year at a time."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "append_session_years")
    users = _write(ingest.member_ids(raw.members), f"{out}/member_ids")  # checked against once per year
    parents = {"dim_users": users, "dim_date": cal.extend_calendar(cal.build_calendar(spark))}
    return warehouse.append_sessions_by_year(spark, out, raw.clean_sessions, parents)


def reload_warehouse_job(spark, raw_dir):
    """Build and migrate a warehouse, then reload its users and facts under the weighted profile."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "reload_warehouse")
    migrated = warehouse.migrate_warehouse(_initial(spark, raw, f"{out}/initial"), f"{out}/migrated", raw.city_locations)
    n = ingest.member_ids(raw.members).count()
    return warehouse.reload_warehouse(migrated, f"{out}/reloaded", raw.city_weights, n).summary()


def loaded_warehouse(spark, raw: RawTables, out: str) -> warehouse.Warehouse:
    """The warehouse loaded from the raw tables: calendar 2023-2026, lookups, users, sessions, outcomes."""
    days = _write(cal.extend_calendar(cal.build_calendar(spark)), f"{out}/dim_date")
    _write(dimensions.load_life_stages(raw.life_stages), f"{out}/dim_life_stage")
    _write(dimensions.load_conditions(raw.care_conditions), f"{out}/dim_conditions")
    _write(dimensions.load_locations(raw.city_locations), f"{out}/dim_locations")
    _write(raw.users, f"{out}/dim_users")
    clean = _write(raw.clean_sessions, f"{out}/staged_sessions")
    _write(ingest.with_session_keys(clean), f"{out}/fact_sessions")
    _write(outcomes.build_outcomes(clean, raw.clean_surveys), f"{out}/fact_program_outcomes")
    del days
    paths = {n: f"{out}/{n}" for n in warehouse.TABLE_ORDER}
    return warehouse.Warehouse(spark, paths, specs.FINAL_SPECS)


def truncate_cascade_job(spark, raw_dir):
    """Empty dim_users and every table that refers to it; rows before and after per table."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "truncate_cascade")
    before = loaded_warehouse(spark, raw, f"{out}/loaded")
    after = warehouse.truncate_cascade(before, f"{out}/truncated", ["dim_users"])
    b = before.summary().select("table_name", F.col("rows").alias("rows_before"))
    a = after.summary().select("table_name", F.col("rows").alias("rows_after"))
    return b.join(a, "table_name").select("table_name", "rows_before", "rows_after")


# ------------------------------------------------------------------ planning and history reports


def channel_outcome_bias_job(spark, raw_dir):
    """Scores and relief per source channel and condition, to spot channels that report differently."""
    raw = RawTables(spark, raw_dir)
    sessions = ingest.clean_sessions(raw.sessions, raw.members, ("source",))
    return metrics.channel_outcome_bias(raw.users, sessions)


def active_programmes_per_day_job(spark, raw_dir):
    """Members in the middle of their programme per day and condition, to plan coaching capacity."""
    raw = RawTables(spark, raw_dir)
    return metrics.active_programmes_per_day(raw.users, raw.clean_sessions, cal.extend_calendar(cal.build_calendar(spark)))


def session_member_as_of_job(spark, raw_dir):
    """Every loaded session with its member's record as it stood on the day of the session."""
    raw = RawTables(spark, raw_dir)
    versions = raw.members.withColumnRenamed("updated_at", "valid_from")
    return metrics.session_member_as_of(raw.clean_sessions, versions)


def session_fact_history_job(spark, raw_dir):
    """Write every state the session fact has had, so that any past report can be reproduced."""
    raw = RawTables(spark, raw_dir)
    history = fact_history.session_fact_history(raw.sessions, raw.members)
    return _write(history.select(*fact_history.HISTORY_COLUMNS), f"{new_run_dir(spark, 'session_fact_history')}/history")


def research_export_job(spark, raw_dir):
    """Write the results to publish for research, and beside them the number of users withheld."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "research_export")
    results = _write(research.member_results(raw.users, raw.outcome_rows()), f"{out}/results")
    published, withheld = research.research_export(results)
    _write(withheld.agg(F.count(F.lit(1)).alias("withheld_users")), f"{out}/withheld")
    return _write(published, f"{out}/export")


def synthetic_target_report_job(spark, raw_dir):
    """Generate programmes, sessions and outcomes and compare them with the generator's targets."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "synthetic_target_report")
    params = _write(synthetic.build_user_params(raw.users, QUOTA_PERCENT), f"{out}/user_params")
    sessions = _write(synthetic.build_sessions(params), f"{out}/fact_sessions")
    return metrics.synthetic_target_report(params, sessions, synthetic.build_synthetic_outcomes(sessions))


# ------------------------------------------------------------------ approximate and chain reports


def approx_distinct_members_per_day_job(spark, raw_dir):
    return metrics.approx_distinct_members_per_day(RawTables(spark, raw_dir).sessions)


def approx_lag_quantiles_job(spark, raw_dir):
    return metrics.approx_lag_quantiles(RawTables(spark, raw_dir).sessions)


def late_arrival_report_job(spark, raw_dir):
    return metrics.late_arrival_report(RawTables(spark, raw_dir).sessions)


def score_chain_stationary_job(spark, raw_dir):
    from cohortmart.plans.chains import stationary_distribution

    raw = RawTables(spark, raw_dir)
    return stationary_distribution(metrics.score_transition_matrix(raw.clean_sessions))


# ------------------------------------------------------------------ models


def dropout_risk_model_job(spark, raw_dir):
    from cohortmart.plans import models

    raw = RawTables(spark, raw_dir)
    return models.dropout_risk_model(raw.users, raw.clean_sessions).select("user_id", "completion_probability")


def satisfaction_model_job(spark, raw_dir):
    from cohortmart.plans import models

    raw = RawTables(spark, raw_dir)
    return models.satisfaction_model(raw.users, raw.clean_sessions, raw.outcome_rows())


def member_trajectory_clusters_job(spark, raw_dir):
    from cohortmart.plans import models

    return models.member_trajectory_clusters(RawTables(spark, raw_dir).clean_sessions)


def programme_kpis_job(spark, raw_dir):
    """Headline figures of the loaded programme in one row."""
    raw = RawTables(spark, raw_dir)
    return metrics.programme_kpis(raw.users, raw.clean_sessions, raw.outcome_rows())


# ------------------------------------------------------------------ protection, planning and exchange


RETENTION_DATE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
CHANGES_SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
FORECAST_FROM = dt.date(2026, 1, 1)
TRIAL_PERCENT = 25


def assign_trial_arms_job(spark, raw_dir):
    """Assign a quarter of all users at random to a trial, in proportion to every life stage and condition."""
    users = _write(RawTables(spark, raw_dir).users, f"{new_run_dir(spark, 'assign_trial_arms')}/dim_users")
    drawn = users.select("user_id", "life_stage_id", "condition_id", draw_uniform(["user_id"], "trial").alias("_u"))
    return assign_group_quotas(drawn, ["life_stage_id", "condition_id"], TRIAL_PERCENT, "_u", ["user_id"], "trial").drop("_u")


def link_misspelt_cities_job(spark, raw_dir):
    """Write the users linked to the location nearest to their city, and the cities left in doubt."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "link_misspelt_cities")
    linked = _write(matching.link_misspelt_cities(raw.users, raw.city_locations), f"{out}/dim_users")
    _write(matching.doubtful_cities(linked), f"{out}/doubtful_cities")
    return linked.select("user_id", "location_id", "distance")


def find_reference_candidates_job(spark, raw_dir):
    """Columns that could refer to another table's key; the values that would break the reference are written."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "find_reference_candidates")
    tables = {name: raw.table(name) for name in RAW_TABLES} | {"dim_date": cal.extend_calendar(cal.build_calendar(spark))}
    values = _write(reference_search.column_values(tables), f"{out}/values")
    found = _write(reference_search.reference_candidates(tables, values), f"{out}/candidates")
    _write(reference_search.unmatched_values(values, found), f"{out}/unmatched_values")
    return found


def erase_inactive_members_job(spark, raw_dir):
    """Erase everyone without activity since the retention date from the raw tables and the warehouse loaded from them."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "erase_inactive_members")
    erased = _write(erasure.inactive_people(raw.members, raw.sessions, raw.surveys, RETENTION_DATE), f"{out}/erased")
    users = _write(raw.users, f"{out}/loaded/dim_users")
    sessions = _write(ingest.with_session_keys(raw.clean_sessions), f"{out}/loaded/fact_sessions")
    results = _write(outcomes.build_outcomes(sessions, raw.clean_surveys), f"{out}/loaded/fact_program_outcomes")
    facts = {"fact_sessions": sessions, "fact_program_outcomes": results}
    tables = {"members": raw.members, "therapy_sessions": raw.sessions, "satisfaction_surveys": raw.surveys, "dim_users": users, **facts}
    erasure.erase_people(tables, erased, f"{out}/kept")
    counted = {"loaded_sessions": facts["fact_sessions"], "loaded_outcomes": facts["fact_program_outcomes"]}
    return _write(erasure.erasure_receipt(erased, counted), f"{out}/receipt")


def publish_warehouse_changes_job(spark, raw_dir):
    """Write what changed in users, sessions and outcomes since 2025-01-01, checked by applying it to the earlier state."""
    raw = RawTables(spark, raw_dir)
    out = new_run_dir(spark, "publish_warehouse_changes")
    sessions, surveys = outcomes.recorded_before(raw.sessions, raw.surveys, CHANGES_SINCE)
    earlier = RawTables(spark, raw_dir)
    earlier.members, earlier.sessions, earlier.surveys = raw.members.where(F.col("updated_at") < F.lit(CHANGES_SINCE)), sessions, surveys
    tables = {
        "dim_users": (["user_id"], ingest.USER_COLUMNS[1:]),
        "fact_sessions": (["user_id", "session_number"], ["source_session_id", "date_id", "pain_relief", "pgic_score"]),
        "fact_program_outcomes": (["user_id"], ["total_sessions_completed", "satisfaction_score", "program_end_date"]),
    }
    states = []
    for name, state in (("earlier", earlier), ("later", raw)):
        clean = _write(state.clean_sessions, f"{out}/{name}/fact_sessions")
        results = outcomes.outcome_rows(clean, state.clean_surveys)
        states.append({"dim_users": _write(state.users, f"{out}/{name}/dim_users"), "fact_sessions": clean,
                       "fact_program_outcomes": _write(results, f"{out}/{name}/fact_program_outcomes")})
    report, checked = None, []
    for name, (keys, columns) in tables.items():
        before, after = (state[name] for state in states)
        found = _write(changes.table_changes(before, after, keys, columns), f"{out}/changes/{name}")
        applied = changes.apply_changes(before, found, keys, columns)
        checked.append((changes.table_changes(applied, after, keys, columns), f"{name}: the changes don't lead to the later state"))
        number = F.col("session_number") if "session_number" in keys else F.lit(None).cast("int")
        rows = found.select(F.lit(name).alias("table_name"), "user_id", number.alias("session_number"), "change", "changed_columns")
        report = rows if report is None else report.unionByName(rows)
    require_all_empty(checked)
    return report


def calibrate_generator_job(spark, raw_dir):
    """Estimate the generator's parameters from the loaded sessions."""
    raw = RawTables(spark, raw_dir)
    return calibration.calibrate_generator(raw.users, raw.clean_sessions)


def publishable_member_counts_job(spark, raw_dir):
    """Users per state and condition with all totals, small counts safely hidden."""
    return disclosure.publishable_counts(RawTables(spark, raw_dir).users)


def rolling_active_members_job(spark, raw_dir):
    """Store a summary of the active members of every day; answer 7, 28 and 91 days from the summaries."""
    raw = RawTables(spark, raw_dir)
    summaries = _write(rolling.daily_summaries(raw.clean_sessions), f"{new_run_dir(spark, 'rolling_active_members')}/daily_summaries")
    return rolling.active_members(summaries, cal.extend_calendar(cal.build_calendar(spark)), (7, 28, 91))


def forecast_remaining_sessions_job(spark, raw_dir):
    """Forecast the sessions of members in the programme for six weeks, beside those that came."""
    raw = RawTables(spark, raw_dir)
    start = F.lit(dt.datetime(*FORECAST_FROM.timetuple()[:3], tzinfo=dt.timezone.utc)).cast("timestamp")
    path = new_run_dir(spark, "forecast_remaining_sessions")
    known = _write(ingest.clean_sessions(raw.sessions.where(F.col("recorded_at") < start), raw.members), f"{path}/known_sessions")
    return forecast.forecast_remaining_sessions(raw.users, known, raw.clean_sessions, FORECAST_FROM)
