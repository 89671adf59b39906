"""Forecasting the sessions that members in the programme will still have."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS = 6
IDLE_DAYS = 60  # members without a session for longer are expected to have none
HISTORY_WEEKS = 52
LATE_WEEKS = 9  # records of a week may arrive that much later


def _programmes(sessions: DataFrame) -> DataFrame:
    """Each user's sessions as one list of at most 16."""
    return sessions.groupBy("user_id").agg(F.collect_list(F.struct("session_number", "date_id", "recorded_at")).alias("held"))


def _standing(programmes: DataFrame, day: Column) -> DataFrame:
    """Where each user stood on the morning of ``day``, as far as was known then: last number and days since the last session."""
    start = F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
    known = F.filter("held", lambda x: x["recorded_at"] < start)
    idle = F.datediff(day, F.array_max(F.transform(known, lambda x: x["date_id"])))
    number = F.array_max(F.transform(known, lambda x: x["session_number"]))
    # Sessions dated ahead count as just held.
    return programmes.withColumns({"number": number, "idle": F.greatest(idle, F.lit(0))}).where(F.col("idle") <= IDLE_DAYS)


def weekly_rates(programmes: DataFrame, cutoff: dt.date) -> DataFrame:
    """number, idle, rates: mean sessions in each of the next six weeks of users who stood there in the past year.

    The past days are early enough for the records of their following weeks to have arrived.
    """
    back = F.sequence(F.lit(WEEKS + LATE_WEEKS), F.lit(WEEKS + LATE_WEEKS + HISTORY_WEEKS - 1))
    first = F.array_min(F.transform("held", lambda x: x["date_id"]))
    last = F.array_max(F.transform("held", lambda x: x["date_id"]))
    days = F.transform(back, lambda k: F.date_sub(F.lit(cutoff), k * 7))
    near = F.filter(days, lambda d: (d >= first) & (d <= F.date_add(last, IDLE_DAYS)))
    past = _standing(programmes.withColumn("day", F.explode(near)), F.col("day"))
    ahead = lambda k: F.size(F.filter("held", lambda x: F.datediff(x["date_id"], F.col("day")).between(7 * k, 7 * k + 6)))
    return past.groupBy("number", "idle").agg(F.array(*[F.avg(ahead(k)) for k in range(WEEKS)]).alias("rates"))


def forecast_remaining_sessions(users: DataFrame, known: DataFrame, actual: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected and actual sessions per condition and week after ``cutoff`` of the users with a known session.

    ``known`` are the sessions recorded before the cut-off; ``actual`` ones only fill their own column.
    """
    programmes = _programmes(known)
    rates = weekly_rates(programmes, cutoff)  # at most 16 x 61 rows
    covered = known.select("user_id").distinct().join(users.select("user_id", "condition_id"), "user_id")
    now = _standing(programmes, F.lit(cutoff)).select("user_id", "number", "idle").join(F.broadcast(rates), ["number", "idle"])
    week = lambda k: F.date_add(F.lit(cutoff), k * 7)
    expected = now.select("user_id", F.posexplode("rates").alias("k", "expected")).join(covered, "user_id")
    expected = expected.groupBy("condition_id", "k").agg(F.sum("expected").alias("expected"), F.lit(0).alias("actual"))
    k = F.floor(F.datediff("date_id", F.lit(cutoff)) / 7).cast("int")
    came = actual.select("user_id", k.alias("k")).where(F.col("k").between(0, WEEKS - 1)).join(covered, "user_id")
    came = came.groupBy("condition_id", "k").agg(F.lit(0.0).alias("expected"), F.count(F.lit(1)).alias("actual"))
    grid = covered.select("condition_id").distinct().select("condition_id", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))).alias("k"))
    every = grid.withColumns({"expected": F.lit(0.0), "actual": F.lit(0)}).unionByName(expected).unionByName(came)
    return every.groupBy("condition_id", "k").agg(F.sum("expected").alias("expected_sessions"), F.sum("actual").alias("actual_sessions")).select(
        "condition_id", (F.col("k") + 1).alias("week"), week(F.col("k")).alias("week_start"), "expected_sessions", "actual_sessions"
    )
