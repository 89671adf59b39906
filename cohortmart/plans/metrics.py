"""Cohort metrics over a user table and a session table.

Users carry one row per member (``user_id`` plus grouping columns such as
``condition_id``); sessions carry at most one row per member and session
number. Everything per member is computed by one aggregation of the
sessions by ``user_id`` (``member_summary``), then joined to the users, so
members without sessions still count in the denominators. Grouping keys may
be NULL; a NULL key is its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.functions.dates import is_weekend, week_start
from cohortmart.functions.scalar import flag_event, strip_space
from cohortmart.plans.ingest import PROGRAMME_LENGTH


def member_summary(sessions: DataFrame, length: int = PROGRAMME_LENGTH) -> DataFrame:
    """Per member: sessions, last number, last date, first relief, last score, completion."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("session_number").alias("last_session"),
        F.max("date_id").alias("last_date"),
        F.min(F.when(F.col("pain_relief"), F.col("session_number"))).alias("first_relief_session"),
        F.max_by("pgic_score", "session_number").alias("last_score"),
        (F.max("session_number") == F.lit(length)).alias("completed"),
    )


def users_with_summary(users: DataFrame, sessions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every user with the grouping columns and their session summary (NULL when none)."""
    return users.select("user_id", *by).join(member_summary(sessions), "user_id", "left")


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def _share(num, den):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def completion_rate(users: DataFrame, sessions: DataFrame, by: Sequence[str] = ("condition_id",), length: int = PROGRAMME_LENGTH) -> DataFrame:
    """Per group: users, their sessions, completers (reached ``length``) and the completion share."""
    s = users_with_summary(users, sessions, by)
    agg = s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.count_if(F.col("last_session") == length).alias("completers"),
    )
    return agg.withColumn("completion_rate", _share("completers", "users"))


def dropout_curve(users: DataFrame, sessions: DataFrame, by: Sequence[str] = ("condition_id",)) -> DataFrame:
    """Per group and session number 1..the group's highest: users who reached it and who stopped there."""
    s = users_with_summary(users, sessions, by).where(F.col("last_session").isNotNull())
    hist = s.groupBy(*by, F.col("last_session").alias("session_number")).agg(F.count(F.lit(1)).alias("stopped"))
    grid = hist.groupBy(*by).agg(F.max("session_number").alias("_top")).select(
        *by, F.explode(F.sequence(F.lit(1), F.col("_top"))).alias("session_number")
    )
    curve = null_safe_join(grid, hist, [*by, "session_number"]).fillna(0, ["stopped"])
    down = Window.partitionBy(*by).orderBy(F.col("session_number").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return curve.select(
        *by,
        F.col("session_number").cast("int").alias("session_number"),
        F.sum("stopped").over(down).cast("bigint").alias("reached"),
        F.col("stopped").cast("bigint").alias("stopped"),
    )


def relief_by_session(users: DataFrame, sessions: DataFrame, k: int = 9, by: Sequence[str] = ("condition_id",)) -> DataFrame:
    """Per group: all users, those whose first relief came by session ``k``, and the share."""
    s = users_with_summary(users, sessions, by)
    agg = s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("first_relief_session") <= k).alias("relieved"),
    )
    return agg.withColumn("rate", _share("relieved", "users"))


def relief_by_session_by_life_stage(users: DataFrame, sessions: DataFrame, k: int = 9) -> DataFrame:
    """Relief by session ``k`` per life stage and condition, next to the life stage's own share.

    ``difference`` is the condition's share minus the share of the whole life
    stage, so a condition effect that holds within every stage shows the same
    sign in each. The window runs over the aggregated rows (one per stage and
    condition), never over members.
    """
    by = ["life_stage_id", "condition_id"]
    per_cell = relief_by_session(users, sessions, k=k, by=by)
    stage = Window.partitionBy("life_stage_id")
    stage_rate = F.sum("relieved").over(stage) / F.sum("users").over(stage)
    return per_cell.select(
        *by, "users", "relieved", "rate",
        stage_rate.alias("stage_rate"),
        (F.col("rate") - stage_rate).alias("difference"),
    )


def final_score_rate(users: DataFrame, sessions: DataFrame, t: int = 5, by: Sequence[str] = ("condition_id",)) -> DataFrame:
    """Per group: all users, those whose highest-numbered session scored at least ``t``, and the share."""
    s = users_with_summary(users, sessions, by)
    agg = s.groupBy(*by).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("last_score") >= t).alias("at_least_t"),
    )
    return agg.withColumn("rate", _share("at_least_t", "users"))


def sessions_with_user_columns(users: DataFrame, sessions: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sessions of known users with the given user columns attached."""
    return sessions.join(users.select("user_id", *cols), "user_id", "inner")


def score_trend(users: DataFrame, sessions: DataFrame, by: Sequence[str] = ("condition_id",)) -> DataFrame:
    """Per group and session number: sessions, scored sessions and the mean score."""
    s = sessions_with_user_columns(users, sessions, by)
    return s.groupBy(*by, "session_number").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("pgic_score").alias("scored"),
        F.avg(F.col("pgic_score").cast("double")).alias("mean_score"),
    )


def satisfaction_summary(outcomes: DataFrame) -> DataFrame:
    """Per satisfaction score (NULL included): outcomes, share of all outcomes, overall mean."""
    per_score = outcomes.groupBy("satisfaction_score").agg(
        F.count(F.lit(1)).alias("outcomes")
    )
    # The grouped result has one row per distinct score, so a global window over it is small.
    everything = Window.partitionBy()
    total = F.sum("outcomes").over(everything)
    scored = F.sum(F.when(F.col("satisfaction_score").isNotNull(), F.col("outcomes"))).over(everything)
    score_sum = F.sum(F.col("satisfaction_score").cast("decimal(20,1)") * F.col("outcomes")).over(everything)
    return per_score.select(
        "satisfaction_score",
        "outcomes",
        (F.col("outcomes").cast("double") / total.cast("double")).alias("share"),
        (score_sum.cast("double") / scored.cast("double")).alias("mean_satisfaction"),
    )


def population_mix(users: DataFrame, life_stages: DataFrame, care_conditions: DataFrame) -> DataFrame:
    """Per (life stage name, condition name): users, share of all users, age range."""
    named = (
        users.select("user_id", "age", "life_stage_id", "condition_id")
        .join(life_stages.select("life_stage_id", "life_stage_name"), "life_stage_id", "left")
        .join(care_conditions.select("condition_id", "condition_name"), "condition_id", "left")
    )
    agg = named.groupBy("life_stage_name", "condition_name").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )
    # One row per name pair: small enough for a global window.
    share = F.col("users").cast("double") / F.sum("users").over(Window.partitionBy()).cast("double")
    return agg.select("life_stage_name", "condition_name", "users", share.alias("share"), "min_age", "max_age")


def relief_time_distribution(users: DataFrame, sessions: DataFrame, by: Sequence[str] = ("condition_id",)) -> DataFrame:
    """Per group and first-relief session number: how many users first reported relief there."""
    s = users_with_summary(users, sessions, by).where(F.col("first_relief_session").isNotNull())
    return s.groupBy(*by, "first_relief_session").agg(F.count(F.lit(1)).alias("users"))


def enrollment_cohort_completion(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per month of enrolment: users, completers and the completion share."""
    s = users.select("user_id", F.trunc("enrolled_on", "month").alias("cohort_month")).join(
        member_summary(sessions).select("user_id", "completed"), "user_id", "left"
    )
    agg = s.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("completed")).alias("completers"),
    )
    return agg.withColumn("rate", _share("completers", "users"))


def weekly_session_volume(sessions: DataFrame) -> DataFrame:
    """Per week (starting Monday): sessions, distinct active users and weekend sessions."""
    return sessions.groupBy(week_start(F.col("date_id")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("active_users"),
        F.count_if(is_weekend(F.col("date_id"))).alias("weekend_sessions"),
    )


def _consecutive(sessions: DataFrame) -> DataFrame:
    """Each session with the same user's previous-numbered session, when it is exactly n-1.

    The window is per user, and a user holds at most 16 sessions.
    """
    w = Window.partitionBy("user_id").orderBy("session_number")
    prev = sessions.select(
        "user_id", "session_number", "date_id", "pgic_score",
        F.lag("session_number").over(w).alias("_prev_n"),
        F.lag("date_id").over(w).alias("_prev_date"),
        F.lag("pgic_score").over(w).alias("_prev_score"),
    )
    return prev.where(F.col("_prev_n") == F.col("session_number") - 1)


def score_transition_matrix(sessions: DataFrame) -> DataFrame:
    """Probability of each next score given the current one, over consecutive scored sessions."""
    pairs = _consecutive(sessions).where(F.col("pgic_score").isNotNull() & F.col("_prev_score").isNotNull())
    counts = pairs.groupBy(F.col("_prev_score").alias("from_score"), F.col("pgic_score").alias("to_score")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    # At most one row per score pair, so the per-origin window is small.
    out_of = F.sum("transitions").over(Window.partitionBy("from_score"))
    return counts.withColumn("probability", F.col("transitions").cast("double") / out_of.cast("double"))


def session_gap_stats(sessions: DataFrame) -> DataFrame:
    """Per session number: consecutive pairs, mean day gap from n-1, backwards and same-day pairs."""
    gaps = _consecutive(sessions).withColumn("_gap", F.datediff("date_id", "_prev_date"))
    return gaps.groupBy("session_number").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("_gap").cast("double")).alias("mean_gap_days"),
        F.count_if(F.col("_gap") < 0).alias("backwards"),
        F.count_if(F.col("_gap") == 0).alias("same_day"),
    )


def relief_survival_curve(users: DataFrame, sessions: DataFrame, by: Sequence[str] = ("condition_id",), length: int = PROGRAMME_LENGTH) -> DataFrame:
    """Kaplan-Meier share still without relief at each session, dropouts censored.

    At session n a user is at risk when their last session is at least n
    and they had no relief before n; an event is a first relief at n. Each
    user expands to at most ``length`` risk rows.
    """
    s = users_with_summary(users, sessions, by).where(F.col("last_session").isNotNull())
    risk_end = F.least(F.col("last_session"), F.coalesce(F.col("first_relief_session"), F.col("last_session")), F.lit(length))
    at_risk = s.select(*by, F.explode(F.sequence(F.lit(1), risk_end)).alias("session_number")).groupBy(
        *by, "session_number"
    ).agg(F.count(F.lit(1)).alias("at_risk"))
    events = s.where(F.col("first_relief_session").isNotNull()).groupBy(
        *by, F.col("first_relief_session").alias("session_number")
    ).agg(F.count(F.lit(1)).alias("events"))
    grid = s.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(1), F.lit(length))).alias("session_number"))
    table = null_safe_join(null_safe_join(grid, at_risk, [*by, "session_number"]), events, [*by, "session_number"])
    table = table.fillna(0, ["at_risk", "events"])
    factor = F.when(F.col("at_risk") > 0, F.lit(1.0) - F.col("events").cast("double") / F.col("at_risk").cast("double")).otherwise(F.lit(1.0))
    upto = Window.partitionBy(*by).orderBy("session_number").rowsBetween(Window.unboundedPreceding, 0)
    factors = F.collect_list(factor).over(upto)
    return table.select(
        *by,
        F.col("session_number").cast("int").alias("session_number"),
        F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("events").cast("bigint").alias("events"),
        F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x).alias("survival"),
    )


def member_progress(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """One progress row per user, users without sessions included."""
    s = users_with_summary(users, sessions, [])
    return s.select(
        "user_id",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.col("last_session").cast("int").alias("last_session"),
        "last_date",
        F.col("first_relief_session").cast("int").alias("first_relief_session"),
        F.col("last_score").cast("int").alias("last_score"),
        F.coalesce(F.col("completed"), F.lit(False)).alias("completed"),
    )


def member_session_history(sessions: DataFrame) -> DataFrame:
    """Each user's sessions as one list ordered by session number (at most 16 entries)."""
    item = F.struct(
        F.col("session_number").cast("int").alias("session_number"),
        F.col("date_id").alias("date_id"),
        F.col("pain_relief").alias("pain_relief"),
        F.col("pgic_score").cast("int").alias("pgic_score"),
    )
    return sessions.groupBy("user_id").agg(F.sort_array(F.collect_list(item)).alias("history"))


def top_cities_by_members(users: DataFrame, sessions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with the most users (ties by name), with completers and rank."""
    s = users_with_summary(users.withColumn("_city", F.lower(F.trim(F.col("city")))), sessions, ["_city"])
    per_city = s.where(F.col("_city").isNotNull()).groupBy(F.col("_city").alias("city")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("completed")).alias("completers"),
    )
    top = per_city.orderBy(F.col("users").desc(), F.col("city").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("users").desc(), F.col("city").asc()))
    return top.select("city", "users", "completers", rank.cast("int").alias("rank"))


def score_change(sessions: DataFrame) -> DataFrame:
    """Per user with two or more scored sessions: first and last score and the change."""
    scored = sessions.where(F.col("pgic_score").isNotNull())
    per_user = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("pgic_score", "session_number").alias("first_score"),
        F.max_by("pgic_score", "session_number").alias("last_score"),
    )
    change = F.col("last_score") - F.col("first_score")
    return per_user.where(F.col("_n") >= 2).select(
        "user_id",
        F.col("first_score").cast("int").alias("first_score"),
        F.col("last_score").cast("int").alias("last_score"),
        change.cast("int").alias("change"),
        (change > 0).alias("improved"),
    )


def score_improvement_by_condition(users: DataFrame, sessions: DataFrame, points: int = 2) -> DataFrame:
    """Per condition and life stage: members with two or more scored sessions, the mean change
    from first to last score, and the share whose score rose by ``points`` or more.

    Both sides of the join are aggregated on ``user_id`` first, so it meets
    one row per member on each side.
    """
    per_member = score_change(sessions).join(users.select("user_id", "condition_id", "life_stage_id"), "user_id")
    return per_member.groupBy("condition_id", "life_stage_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("change").cast("double")).alias("mean_change"),
        (F.count_if(F.col("change") >= points) / F.count(F.lit(1))).alias("improved_share"),
    )


def completer_time_to_finish(users: DataFrame, sessions: DataFrame, length: int = PROGRAMME_LENGTH) -> DataFrame:
    """Per condition: completers and the exact spread of their days to finish.

    Days to finish run from a completer's earliest session date to the
    programme end date (the latest session date). Quartiles are the smallest
    day count reached by at least a quarter, half and three quarters of the
    group's completers. They come from a histogram of (condition, days), so
    no group's values are ever held together, and the window runs over the
    histogram, which is bounded by the number of distinct day counts.
    """
    done = sessions.groupBy("user_id").agg(
        F.max("session_number").alias("_last"),
        F.datediff(F.max("date_id"), F.min("date_id")).alias("days"),
    ).where(F.col("_last") == length)
    done = done.join(users.select("user_id", "condition_id"), "user_id")
    hist = done.groupBy("condition_id", "days").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("condition_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("condition_id")
    hist = hist.select(
        "condition_id", "days", "_n",
        F.sum("_n").over(upto).alias("_cum"), F.sum("_n").over(whole).alias("_all"),
    )

    def reached(num: int, den: int) -> Column:
        return F.min(F.when(F.col("_cum") * den >= F.col("_all") * num, F.col("days")))

    return hist.groupBy("condition_id").agg(
        F.sum("_n").cast("bigint").alias("completers"),
        F.min("days").alias("min_days"),
        reached(1, 4).alias("p25_days"),
        reached(1, 2).alias("median_days"),
        reached(3, 4).alias("p75_days"),
        F.max("days").alias("max_days"),
        (F.sum(F.col("days") * F.col("_n")) / F.sum("_n")).alias("mean_days"),
    )


def retention_by_week(sessions: DataFrame) -> DataFrame:
    """Per start-month cohort and week since a user's first session: active and cohort users."""
    w = Window.partitionBy("user_id")
    s = sessions.select("user_id", "date_id", F.min("date_id").over(w).alias("_start"))
    s = s.select(
        "user_id",
        F.trunc("_start", "month").alias("cohort_month"),
        F.floor(F.datediff("date_id", "_start") / F.lit(7)).cast("int").alias("week_index"),
    )
    active = s.groupBy("cohort_month", "week_index").agg(F.countDistinct("user_id").alias("active_users"))
    cohort = s.groupBy("cohort_month").agg(F.countDistinct("user_id").alias("cohort_users"))
    return active.join(cohort, "cohort_month")


def survey_response_rate(users: DataFrame, sessions: DataFrame, surveys: DataFrame, by: Sequence[str] = ("condition_id",)) -> DataFrame:
    """Per group: completers, completers with a survey, non-completers with a survey, response share."""
    answered = surveys.select("user_id").distinct().withColumn("_answered", F.lit(True))
    s = users_with_summary(users, sessions, by).join(answered, "user_id", "left")
    done = F.coalesce(F.col("completed"), F.lit(False))
    got = F.coalesce(F.col("_answered"), F.lit(False))
    agg = s.groupBy(*by).agg(
        F.count_if(done).alias("completers"),
        F.count_if(done & got).alias("responders"),
        F.count_if(~done & got).alias("other_responders"),
    )
    return agg.withColumn(
        "response_rate", F.when(F.col("completers") > 0, _share("responders", "completers"))
    )


def survey_channel_satisfaction(users: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per survey channel and member condition: surveys, members, scored surveys, mean satisfaction.

    Surveys are combined per (channel, member) before the join with the
    members, so a member who answers very often adds a single row per
    channel to it.
    """
    per_member = surveys.groupBy("channel", "user_id").agg(
        F.count(F.lit(1)).alias("_surveys"),
        F.count("satisfaction_score").alias("_scored"),
        F.sum(F.col("satisfaction_score").cast("double")).alias("_total"),
    )
    joined = per_member.join(users.select("user_id", "condition_id"), "user_id")
    agg = joined.groupBy("channel", "condition_id").agg(
        F.sum("_surveys").cast("bigint").alias("surveys"),
        F.count(F.lit(1)).alias("members"),
        F.sum("_scored").cast("bigint").alias("scored"),
        F.sum("_total").alias("_total"),
    )
    return agg.select(
        "channel", "condition_id", "surveys", "members", "scored",
        (F.col("_total") / F.col("scored")).alias("mean_satisfaction"),
    )


def relief_event_flags(sessions: DataFrame) -> DataFrame:
    """Every session with ``first_relief``: true exactly at the user's first reported relief."""
    w = Window.partitionBy("user_id")
    step = F.min(F.when(F.col("pain_relief"), F.col("session_number"))).over(w)
    return sessions.select(
        "user_id", "session_number", flag_event(F.col("session_number"), step).alias("first_relief")
    )


def location_completion(users: DataFrame, sessions: DataFrame, locations: DataFrame) -> DataFrame:
    """Per linked location: users, completers, users with any relief, both shares, and its state."""
    s = users_with_summary(users, sessions, ["location_id"])
    agg = s.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("completed")).alias("completers"),
        F.count_if(F.col("first_relief_session").isNotNull()).alias("relieved"),
    )
    states = locations.select("location_id", "state")
    out = agg.join(states, "location_id", "left")
    return out.select(
        "location_id", "state", "users", "completers", "relieved",
        _share("completers", "users").alias("completion_rate"),
        _share("relieved", "users").alias("relief_rate"),
    )


def life_stage_outcomes(users: DataFrame, sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per life stage: users, users whose last session scored 5 or more, outcomes, mean satisfaction."""
    s = users_with_summary(users, sessions, ["life_stage_id"]).join(
        outcomes.select("user_id", "satisfaction_score", F.lit(True).alias("_has_outcome")), "user_id", "left"
    )
    return s.groupBy("life_stage_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("last_score") >= 5).alias("final_at_least_5"),
        F.count_if(F.col("_has_outcome")).alias("outcomes"),
        F.avg(F.col("satisfaction_score").cast("double")).alias("mean_satisfaction"),
    )


def approx_distinct_members_per_day(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members per session day (HyperLogLog++, ``rsd`` relative error)."""
    return sessions.where(F.col("session_date").isNotNull()).groupBy("session_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_members")
    )


def approx_lag_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source channel: records and approximate median and 99th percentile of arrival lag in hours.

    The lag runs from midnight UTC of the session day to ``recorded_at``;
    ``accuracy`` bounds the rank error at ``records / accuracy``.
    """
    day_start_us = F.unix_date("session_date").cast("bigint") * F.lit(86_400_000_000)
    lag = (F.unix_micros("recorded_at") - day_start_us).cast("double") / F.lit(3_600_000_000.0)
    rows = sessions.where(F.col("session_date").isNotNull()).select(
        F.lower(strip_space(F.col("source"))).alias("source"), lag.alias("lag_hours")
    )
    agg = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag_hours", [0.5, 0.99], accuracy).alias("_q"),
    )
    return agg.select("source", "records", F.col("_q")[0].alias("p50_lag_hours"), F.col("_q")[1].alias("p99_lag_hours"))


def late_arrival_report(sessions: DataFrame) -> DataFrame:
    """Per source channel: records, late (over a day), early (before the session day), largest lag in days."""
    from cohortmart.functions.dates import utc_date

    rows = sessions.where(F.col("session_date").isNotNull()).select(
        F.lower(strip_space(F.col("source"))).alias("source"),
        F.datediff(utc_date(F.col("recorded_at")), F.col("session_date")).alias("lag_days"),
    )
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_days") > 1).alias("late"),
        F.count_if(F.col("lag_days") < 0).alias("early"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def programme_kpis(users: DataFrame, sessions: DataFrame, outcomes: DataFrame, k: int = 9, t: int = 5) -> DataFrame:
    """One row with the programme's headline figures.

    Users, sessions, completers, outcomes, and the shares of all users who
    completed, who first reported relief by session ``k``, and whose last
    session scored at least ``t``; plus the mean satisfaction of outcomes.
    """
    s = users_with_summary(users, sessions, []).join(
        outcomes.select("user_id", F.col("satisfaction_score").cast("double").alias("_sat"), F.lit(1).alias("_has_outcome")),
        "user_id", "left",
    )
    agg = s.agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.count_if(F.col("completed")).alias("completers"),
        F.count("_has_outcome").alias("outcomes"),
        F.count_if(F.col("first_relief_session") <= k).alias("_relieved"),
        F.count_if(F.col("last_score") >= t).alias("_scored"),
        F.avg("_sat").alias("mean_satisfaction"),
    )
    return agg.select(
        "users", "sessions", "completers", "outcomes",
        _share("completers", "users").alias("completion_rate"),
        _share("_relieved", "users").alias("relief_by_session_rate"),
        _share("_scored", "users").alias("final_score_rate"),
        "mean_satisfaction",
    )


def channel_outcome_bias(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per source channel and condition: sessions, mean score and the share with relief.

    ``sessions`` carry the raw ``source`` of the record they were loaded from;
    its case and surrounding spaces don't matter.
    """
    # One row per user, channel and condition before the join with users.
    per_user = sessions.groupBy("user_id", F.lower(strip_space(F.col("source"))).alias("channel")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pgic_score").alias("score"), F.count("pgic_score").alias("scored"),
        F.count_if("pain_relief").alias("relieved"), F.count("pain_relief").alias("answered"),
    )
    totals = per_user.join(users.select("user_id", "condition_id"), "user_id").groupBy("channel", "condition_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "score", "scored", "relieved", "answered")]
    )
    return totals.select(
        "channel", "condition_id", F.col("n").alias("sessions"),
        _share("score", "scored").alias("mean_score"), _share("relieved", "answered").alias("relief_share"),
    )


def active_programmes_per_day(users: DataFrame, sessions: DataFrame, days: DataFrame) -> DataFrame:
    """Per day and condition: programmes running, starting and ending.

    A programme runs from a user's first to their last session day. Running
    programmes are all started so far less those that ended before the day.
    """
    spans = sessions.groupBy("user_id").agg(F.min("date_id").alias("first"), F.max("date_id").alias("last"))
    spans = users.select("user_id", "condition_id").join(spans, "user_id")
    edges = spans.select("condition_id", F.explode(F.array(
        F.struct(F.col("first").alias("date_id"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col("last").alias("date_id"), F.lit(0).alias("started"), F.lit(1).alias("ended")),
    )).alias("edge")).select("condition_id", "edge.*")
    # Every day of every condition, so that quiet days show too: a few thousand rows.
    grid = users.select("condition_id").distinct().join(days.select("date_id")).withColumns({"started": F.lit(0), "ended": F.lit(0)})
    daily = edges.unionByName(grid).groupBy("condition_id", "date_id").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("condition_id").orderBy("date_id")
    return daily.select(
        "date_id", "condition_id",
        (F.sum(F.col("started") - F.col("ended")).over(so_far) + F.col("ended")).alias("active"), "started", "ended",
    )


def session_member_as_of(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Each session with the member version in force at the end of its day, else the member's earliest.

    Loaded sessions are at most 16 per member, so a member with very many
    versions meets a few rows, and the versions are reduced in every task
    before they move.
    """
    version = F.struct("valid_from", "city", "state", "life_stage_id", "condition_id", "location_id")
    # The end of the day in UTC, whatever the session's time zone.
    in_force = F.col("valid_from") < F.timestamp_seconds((F.unix_date("date_id") + 1).cast("bigint") * 86400)
    taken = sessions.join(history, "user_id").groupBy("source_session_id", "user_id", "date_id").agg(
        F.coalesce(F.max(F.when(in_force, version)), F.min(version)).alias("version")
    )
    return taken.select("source_session_id", "user_id", "date_id", "version.*")


def synthetic_target_report(users: DataFrame, sessions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Generated sessions and outcomes against the targets that the generator is meant to meet.

    One row per target: the users or outcomes covered, the stated and the
    measured value, and their difference (null if nothing is covered).
    """
    per_user = users_with_summary(users, sessions, ["condition_id"])
    second = F.col("condition_id") == 2

    def share(flag):
        return F.avg(F.coalesce(flag, F.lit(False)).cast("double"))

    of_users = per_user.agg(
        F.count(F.lit(1)).alias("users"), F.count_if(second).alias("second"),
        share(F.col("completed")).alias("completion"),
        F.avg(F.when(second, F.coalesce(F.col("first_relief_session") <= 9, F.lit(False)).cast("double"))).alias("relief"),
        share(F.col("last_score") >= 5).alias("final"),
    )
    of_outcomes = outcomes.agg(
        F.count("satisfaction_score").alias("outcomes"), F.avg(F.col("satisfaction_score").cast("double")).alias("satisfaction"))
    targets = [
        ("completion", "users", 0.75, "completion"),
        ("relief_by_session_9", "second", 0.67, "relief"),
        ("final_score_at_least_5", "users", 0.81, "final"),
        ("mean_satisfaction", "outcomes", 9.0, "satisfaction"),
    ]
    rows = F.array(*[
        F.struct(F.lit(name).alias("target"), F.col(n).alias("counted"), F.lit(stated).alias("stated"), F.col(value).alias("measured"))
        for name, n, stated, value in targets
    ])
    # Both sides are single rows.
    report = of_users.join(of_outcomes, how="cross").select(F.explode(rows).alias("t")).select("t.*")
    return report.withColumn("difference", F.col("measured") - F.col("stated"))
