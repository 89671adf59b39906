"""Reproducible synthetic cohorts: users over cities, programme parameters,
sessions and outcomes.

Every random choice is a keyed hash draw (``cohortmart.functions.draws``),
so a cohort is the same on any cluster and after any retry. Exact counts
(pool sizes, completer quotas, surrogate keys) come from the bucketed
ranking operators, never from a single-partition window.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.functions.draws import (
    DEFAULT_SEED,
    draw_banded,
    draw_bool,
    draw_date,
    draw_decimal,
    draw_int,
    draw_mixture,
    draw_uniform,
)
from cohortmart.functions.scalar import clamp, flag_event, strip_space
from cohortmart.operators.expand import expand_steps, expand_weighted, replicate_rows
from cohortmart.operators.integrity import IntegrityError
from cohortmart.operators.ranking import assign_dense_keys, assign_quota, rank_by_uniform, sample_exact
from cohortmart.plans.ingest import PROGRAMME_LENGTH

# Age band (youngest, oldest) of each life stage 1..6.
AGE_BANDS = {1: (18, 35), 2: (22, 35), 3: (23, 36), 4: (40, 49), 5: (50, 59), 6: (60, 74)}
# A flag is true when its draw exceeds the threshold: P(married) 0.55, P(children) 0.60, P(hometown) 0.45.
FLAG_THRESHOLDS = {"married": ("married", 0.45), "has_children": ("children", 0.40), "hometown_living": ("hometown", 0.55)}
STAGES = 6
CONDITIONS = 3
# Score ranges of sessions before the last one, by session number band: 1-4, 5-8, 9-12, 13 on.
SCORE_BANDS = ((4, 1, 3), (8, 2, 4), (12, 3, 5), (None, 4, 6))
SESSION_BASE_DATE = dt.date(2023, 1, 1)
SESSION_OFFSET_DAYS = 600
SESSION_SPACING_DAYS = 2
UNIFORM_COPIES = 25  # pool copies per city in the uniform profile
WEIGHTED_COPIES = 55  # pool copies per unit of weight for 10,000 users in the weighted profile


@dataclass(frozen=True)
class Profile:
    """Parameters that differ between the first build and a reload."""

    name: str
    completer_percent: int
    keep_session_condition: bool


INITIAL = Profile("initial", 85, True)
RELOAD = Profile("reload", 75, False)


def _u(tag: str, keys=("user_id",), seed: int = DEFAULT_SEED):
    return draw_uniform(list(keys), tag, seed)


# ------------------------------------------------------------------ draws per member


def uniform_draw(ids: DataFrame, tag: str = "a") -> DataFrame:
    return ids.select("user_id", _u(tag).alias("u"))


def life_stage_draw(ids: DataFrame) -> DataFrame:
    return ids.select("user_id", draw_int(1, STAGES, _u("stage")).alias("stage"))


def flag_draws(ids: DataFrame) -> DataFrame:
    return ids.select("user_id", *[draw_bool(_u(tag), above).alias(col) for col, (tag, above) in FLAG_THRESHOLDS.items()])


def banded_age_draw(ids: DataFrame) -> DataFrame:
    stage = draw_int(1, STAGES, _u("stage"))
    return ids.select("user_id", stage.alias("stage"), draw_banded(stage, AGE_BANDS, _u("age")).alias("age"))


def relief_session_draw(condition) -> F.Column:
    """Planned first-relief session by condition; each branch flips its own coin."""
    return draw_mixture(
        [
            ((condition == 1) & (_u("r1") < 0.60), draw_int(4, 11, _u("r1v"))),
            (condition == 1, F.lit(None).cast("int")),
            ((condition == 2) & (_u("r2") < 0.67), draw_int(5, 9, _u("r2v"))),
            (condition == 2, draw_int(10, 16, _u("r2w"))),
            ((condition == 3) & (_u("r3") < 0.55), draw_int(6, 13, _u("r3v"))),
        ],
        default=F.lit(None).cast("int"),
    )


def satisfaction_draw(keys=("user_id",)) -> F.Column:
    """10.0 w.p. 0.25, else 9.0 w.p. 0.75, else 8.0 w.p. 0.90, else uniform 6.0-8.0; one coin per branch."""
    return draw_mixture(
        [
            (_u("s10", keys) < 0.25, F.lit(10.0).cast("decimal(3,1)")),
            (_u("s9", keys) < 0.75, F.lit(9.0).cast("decimal(3,1)")),
            (_u("s8", keys) < 0.90, F.lit(8.0).cast("decimal(3,1)")),
        ],
        default=draw_decimal(6.0, 8.0, 1, _u("s", keys)),
    )


def session_date_draw(sessions: DataFrame) -> DataFrame:
    u = _u("d", ("user_id", "session_number"))
    return sessions.select(
        "user_id", "session_number",
        draw_date(SESSION_BASE_DATE, SESSION_OFFSET_DAYS, F.col("session_number"), SESSION_SPACING_DAYS, u).alias("drawn_date"),
    )


def random_rank(ids: DataFrame, tag: str = "rank") -> DataFrame:
    """Members numbered 1..N in a reproducible random order."""
    drawn = ids.select("user_id", _u(tag).alias("_u"))
    return rank_by_uniform(drawn, "_u", ["user_id"], out="position").select("user_id", "position")


def completer_quota(ids: DataFrame, percent: int, n: int, tag: str = "quota") -> DataFrame:
    """Exactly ``percent * n // 100`` members flagged as planned completers; other columns stay."""
    drawn = ids.withColumn("_u", _u(tag))
    return assign_quota(drawn, percent * n // 100, "_u", ["user_id"], out="completer").drop("_u")


def sample_members(ids: DataFrame, n: int, tag: str = "sample") -> DataFrame:
    """Exactly ``min(n, N)`` members uniformly without replacement, with their position."""
    drawn = ids.select("user_id", _u(tag).alias("_u"))
    return sample_exact(drawn, n, "_u", ["user_id"]).select("user_id", "position")


# ------------------------------------------------------------------ city pools


def replicate_cities(cities: DataFrame, copies: int = UNIFORM_COPIES) -> DataFrame:
    return replicate_rows(cities.select("city", "state"), copies, "copy")


def weighted_pool(cities: DataFrame, multiplier: int = WEIGHTED_COPIES) -> DataFrame:
    """``w * multiplier`` numbered copies of each city row; none for NULL or weights below 1."""
    return expand_weighted(cities.select("city", "state", "w"), "w", multiplier, "copy")


def draw_from_pool(pool: DataFrame, n: int, tag: str = "pool") -> DataFrame:
    """``min(n, pool size)`` pool rows without replacement, numbered 1.. in draw order."""
    keys = ("city", "state", "copy")
    drawn = pool.withColumn("_u", _u(tag, keys))
    return sample_exact(drawn, n, "_u", list(keys)).drop("_u")


def distinct_cities(city_weights: DataFrame) -> DataFrame:
    """One row per (city, state), compared trimmed and case-insensitively."""
    c, s = strip_space(F.col("city")), strip_space(F.col("state"))
    return city_weights.groupBy(F.lower(c).alias("_c"), F.lower(s).alias("_s")).agg(
        F.max(c).alias("city"), F.max(s).alias("state")
    ).select("city", "state")


def _user_attributes(sampled: DataFrame) -> DataFrame:
    stage = draw_int(1, STAGES, _u("stage"))
    return sampled.select(
        F.col("position").cast("bigint").alias("user_id"), "city", "state",
    ).select(
        "user_id",
        draw_banded(stage, AGE_BANDS, _u("age")).alias("age"),
        "city",
        "state",
        *[draw_bool(_u(tag), above).alias(col) for col, (tag, above) in FLAG_THRESHOLDS.items()],
        stage.cast("bigint").alias("life_stage_id"),
        draw_int(1, CONDITIONS, _u("condition")).cast("bigint").alias("condition_id"),
    )


def build_users(city_weights: DataFrame, n: int) -> DataFrame:
    """``n`` users over weighted cities: a pool of ``w * ceil(55 n / 10000)`` copies per city row."""
    multiplier = math.ceil(WEIGHTED_COPIES * n / 10000)
    pool = weighted_pool(city_weights, multiplier)
    size = pool.count()
    if size < n:
        raise IntegrityError(f"city pool of {size} rows cannot give {n} users")
    users = _user_attributes(draw_from_pool(pool, n))
    return users.withColumn("location_id", F.lit(None).cast("bigint"))


def build_users_uniform(city_weights: DataFrame, n_members: int, copies: int | None = UNIFORM_COPIES) -> DataFrame:
    """Users over distinct cities with equal shares: ``copies`` pool rows per city, ``min(n, pool)`` drawn.

    Without ``copies`` the pool is as large as the number of members needs.
    """
    cities = distinct_cities(city_weights)
    n_cities = cities.count()
    copies = copies or math.ceil(n_members / max(n_cities, 1))
    pool = expand_weighted(cities.withColumn("w", F.lit(copies)), "w", 1).drop("w")
    return _user_attributes(draw_from_pool(pool, min(n_members, copies * n_cities)))


# ------------------------------------------------------------------ programme


def build_user_params(users: DataFrame, completer_percent: int = 75) -> DataFrame:
    """Per user: planned session count (exact completer quota), relief session and final score."""
    ids = users.select("user_id", "condition_id")
    quota = completer_quota(ids, completer_percent, ids.count())
    cond = F.col("condition_id")
    final_high = _u("final") < 0.81
    return quota.select(
        "user_id",
        "condition_id",
        F.when(F.col("completer"), F.lit(PROGRAMME_LENGTH)).otherwise(draw_int(4, PROGRAMME_LENGTH - 1, _u("sessions"))).cast("int").alias("max_sessions"),
        relief_session_draw(cond).cast("int").alias("relief_session"),
        F.when(final_high, draw_int(5, 7, _u("final_high"))).otherwise(draw_int(1, 4, _u("final_low"))).cast("int").alias("final_pgic"),
    )


def _trend_score(n) -> F.Column:
    u = _u("score", ("user_id", "session_number"))
    expr = None
    for upper, lo, hi in SCORE_BANDS:
        value = draw_int(lo, hi, u)
        if upper is None:
            expr = expr.otherwise(value)
        else:
            expr = F.when(n <= upper, value) if expr is None else expr.when(n <= upper, value)
    return expr


def build_sessions(params: DataFrame, keep_condition: bool = False) -> DataFrame:
    """One row per user and session 1..max_sessions, with date, relief flag and score."""
    steps = expand_steps(params, "max_sessions", PROGRAMME_LENGTH, "session_number")
    n = F.col("session_number")
    u_date = _u("d", ("user_id", "session_number"))
    rows = steps.select(
        "user_id",
        draw_date(SESSION_BASE_DATE, SESSION_OFFSET_DAYS, n, SESSION_SPACING_DAYS, u_date).alias("date_id"),
        n.cast("int").alias("session_number"),
        *(["condition_id"] if keep_condition else []),
        flag_event(n, F.col("relief_session")).alias("pain_relief"),
        clamp(F.when(n == F.col("max_sessions"), F.col("final_pgic")).otherwise(_trend_score(n)), 1, 7).cast("int").alias("pgic_score"),
    )
    keyed = assign_dense_keys(rows, ["user_id", "session_number"], "session_id")
    cols = ["session_id", "user_id", "date_id", "session_number"] + (["condition_id"] if keep_condition else []) + ["pain_relief", "pgic_score"]
    return keyed.select(*cols)


def build_synthetic_outcomes(sessions: DataFrame) -> DataFrame:
    """One outcome per user who reached the last session, with a drawn satisfaction score."""
    per_user = sessions.groupBy("user_id").agg(
        F.max("session_number").alias("total_sessions_completed"),
        F.max("date_id").alias("program_end_date"),
    ).where(F.col("total_sessions_completed") == PROGRAMME_LENGTH)
    scored = per_user.select(
        "user_id",
        F.col("total_sessions_completed").cast("int"),
        satisfaction_draw().alias("satisfaction_score"),
        "program_end_date",
    )
    keyed = assign_dense_keys(scored, ["user_id"], "outcome_id")
    return keyed.select("outcome_id", "user_id", "total_sessions_completed", "satisfaction_score", "program_end_date")
