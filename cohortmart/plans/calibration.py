"""Estimating the generator's parameters from loaded sessions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.plans.ingest import PROGRAMME_LENGTH

#: First relief of each condition: its likely sessions, and the later ones that it otherwise falls on (none: never).
RELIEF_SESSIONS = {1: (range(4, 12), range(0)), 2: (range(5, 10), range(10, 17)), 3: (range(6, 14), range(0))}
_STEPS = 60  # halvings of the interval that holds the estimate


def relief_chances(condition: int, last: int, first: int | None) -> tuple[float, float]:
    """How likely a user's observation is if relief is due in the likely sessions, and if it isn't.

    ``last`` is the highest session attended, ``first`` the session of the first
    reported relief. Relief due after ``last`` is not observed.
    """
    likely, other = RELIEF_SESSIONS[condition]
    if first is not None:
        return (first in likely) / len(likely), (first in other) / max(len(other), 1)
    return sum(s > last for s in likely) / len(likely), sum(s > last for s in other) / len(other) if other else 1.0


def most_likely_share(chances: Iterable[tuple[float, float, int]]) -> float | None:
    """The p in 0..1 that maximises the sum of n * log(p * a + (1 - p) * b); None if every p does.

    The sum is concave, so its slope changes sign once at most.
    """
    terms = [(a, b, n) for a, b, n in chances if a != b]
    if not terms:
        return None
    slope = lambda p: sum(n * (a - b) / max(p * a + (1 - p) * b, 1e-300) for a, b, n in terms)
    low, high = 0.0, 1.0
    if slope(low) <= 0:
        return low
    if slope(high) >= 0:
        return high
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return (low + high) / 2


def _estimate(condition: int, rows: Iterable[Mapping]) -> tuple:
    users = completers = scored = high = impossible = 0
    possible = []
    for r in rows:
        a, b = relief_chances(condition, r["last"], r["first"])
        users += r["users"]
        completers += r["users"] * (r["last"] == PROGRAMME_LENGTH)
        scored, high = scored + r["scored"], high + r["high"]
        if a or b:
            possible.append((a, b, r["users"]))
        else:
            impossible += r["users"]
    share = lambda part, whole: part / whole if whole else None
    return condition, users, share(completers, users), share(high, scored), most_likely_share(possible), impossible


def calibrate_generator(users: DataFrame, sessions: DataFrame, high_score: int = 5) -> DataFrame:
    """Per condition: users with a session, completers, high last scores and the chance of relief in its likely sessions.

    The users are reduced to their last session and first relief. There are at
    most 16 x 17 combinations per condition, from which the estimates follow.
    """
    per_user = sessions.groupBy("user_id").agg(
        F.max("session_number").alias("last"), F.min(F.when(F.col("pain_relief"), F.col("session_number"))).alias("first"),
        F.max(F.struct("session_number", "pgic_score"))["pgic_score"].alias("score"),
    )
    known = users.select("user_id", "condition_id").where(F.col("condition_id").isin(list(RELIEF_SESSIONS)))
    counted = per_user.join(known, "user_id").groupBy("condition_id", "last", "first").agg(
        F.count(F.lit(1)).alias("users"), F.count("score").alias("scored"), F.count_if(F.col("score") >= high_score).alias("high")
    ).collect()
    rows = [_estimate(c, [r for r in counted if r["condition_id"] == c]) for c in RELIEF_SESSIONS]
    return users.sparkSession.createDataFrame(
        rows, "condition_id bigint, users bigint, completer_share double, high_score_share double, relief_probability double, impossible bigint"
    )
