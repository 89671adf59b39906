"""Synthetic cohorts: exact invariants and distributions within four standard errors."""

import math

import pytest
from pyspark.sql import functions as F

from cohortmart.plans import synthetic
from cohortmart.operators.integrity import IntegrityError


def within(share, expected, n):
    return abs(share - expected) <= 4 * math.sqrt(expected * (1 - expected) / n)


@pytest.fixture(scope="module")
def cities(spark):
    # Made-up cities with weights 14..23 (summing to 185), one NULL weight and one zero weight.
    rows = [(f"City{i}", "ST", 13 + i) for i in range(1, 11)] + [("Nowhere", "ST", None), ("Zero", "ST", 0)]
    return spark.createDataFrame(rows, "city string, state string, w int")


@pytest.fixture(scope="module")
def users(spark, cities):
    return synthetic.build_users(cities, 20000).cache()


def test_users_invariants_and_shares(users):
    n = users.count()
    assert n == 20000
    assert sorted(r.user_id for r in users.select("user_id").collect()) == list(range(1, n + 1))
    ages = users.groupBy("life_stage_id").agg(F.min("age").alias("lo"), F.max("age").alias("hi"), F.count("*").alias("c")).collect()
    for r in ages:
        lo, hi = synthetic.AGE_BANDS[r.life_stage_id]
        assert lo <= r.lo and r.hi <= hi
        assert within(r.c / n, 1 / 6, n)
    flags = users.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in ("married", "has_children", "hometown_living")]).first()
    assert within(flags.married, 0.55, n) and within(flags.has_children, 0.60, n) and within(flags.hometown_living, 0.45, n)
    assert users.where(F.col("city").isin("Nowhere", "Zero")).count() == 0


def test_pool_too_small_fails(spark, cities):
    with pytest.raises(IntegrityError):
        synthetic.build_users(cities.limit(1), 5000)


def test_params_sessions_outcomes(spark, users):
    params = synthetic.build_user_params(users, 75).cache()
    n = params.count()
    assert params.where(F.col("max_sessions") == 16).count() == 75 * n // 100
    assert params.where((F.col("max_sessions") < 4) | (F.col("max_sessions") > 16)).count() == 0
    c2 = params.where("condition_id = 2")
    assert within(c2.where("relief_session <= 9").count() / c2.count(), 0.67, c2.count())
    sessions = synthetic.build_sessions(params).cache()
    assert sessions.count() == params.agg(F.sum("max_sessions")).first()[0]
    per_user = sessions.groupBy("user_id").agg(F.count_if("pain_relief").alias("flags"), F.max("session_number").alias("top"), F.count("*").alias("c"))
    assert per_user.where("flags > 1 OR top <> c").count() == 0
    assert sessions.where("pgic_score = 7").join(params, "user_id").where("session_number <> max_sessions").count() == 0
    outcomes = synthetic.build_synthetic_outcomes(sessions)
    assert outcomes.count() == 75 * n // 100
    mean = outcomes.agg(F.avg(F.col("satisfaction_score").cast("double"))).first()[0]
    assert abs(mean - 9.04375) <= 4 * 0.706 / math.sqrt(outcomes.count())


def test_uniform_users_fill_each_city(spark, cities):
    users = synthetic.build_users_uniform(cities, 10**6)
    per_city = users.groupBy("city").count().collect()
    assert len(per_city) == 12 and all(r["count"] == 25 for r in per_city)
