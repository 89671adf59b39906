"""The fact's history, the research export and the generator's targets."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortmart.plans import jobs
from cohortmart.plans.ingest import PROGRAMME_LENGTH, SESSION_FIRST_DAY, SESSION_LAST_DAY
from cohortmart.plans.research import EXPORT_COLUMNS, PROFILE, research_export

MEMBERS = (1, 2, 3, 4)


def fact_at(rows, t):
    """The loaded sessions of the records up to ``t``, in plain Python."""
    latest = {}
    for r in rows:
        if r[7] <= t and (r[0] not in latest or r[7] > latest[r[0]][7]):
            latest[r[0]] = r
    fact = {}
    for sid, user, day, number, _, relief, score, at, *_ in sorted(latest.values(), key=lambda r: (r[7], r[0])):
        valid = (user in MEMBERS and day and SESSION_FIRST_DAY <= day <= SESSION_LAST_DAY
                 and number and 1 <= number <= PROGRAMME_LENGTH and (score is None or 1 <= score <= 7))
        if valid:
            fact.setdefault((user, number), (sid, day, relief, score))
    return fact


def test_history_ends_in_the_loaded_fact(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    columns = ["user_id", "session_number", "source_session_id", "date_id", "pain_relief", "pgic_score"]
    now = jobs.session_fact_history_job(spark, raw).where("known_to IS NULL").select(*columns)
    want = jobs.RawTables(spark, raw).clean_sessions.select(*columns)
    assert Counter(map(tuple, now.collect())) == Counter(map(tuple, want.collect()))


def test_export_hides_or_withholds_rare_profiles(spark):
    schema = "age_band int, state string, state_hidden boolean, life_stage_id long, condition_id long, completed boolean, satisfaction_score decimal(3,1)"
    row = lambda state, stage: (30, state, False, stage, None, False, None)
    # Six share a profile; 3 + 2 do so without their state; one is alone; five have no state at all.
    rows = [row("NY", 1)] * 6 + [row("CA", 1)] * 3 + [row("TX", 1)] * 2 + [row("NY", 2)] + [row(None, 3)] * 5
    published, withheld = research_export(spark.createDataFrame(rows, schema))
    assert Counter((r.state, r.state_hidden, r.life_stage_id) for r in published.collect()) == {
        ("NY", False, 1): 6, (None, True, 1): 5, (None, False, 3): 5}
    assert [r.life_stage_id for r in withheld.collect()] == [2]


def test_exported_profiles_are_shared(spark, data_dir):
    got = jobs.research_export_job(spark, f"{data_dir}/sf0.01")
    assert got.columns == EXPORT_COLUMNS
    assert got.groupBy(*PROFILE).count().where("count < 5").count() == 0


def test_generated_rows_meet_their_targets(spark, data_dir):
    rows = {r.target: r for r in jobs.synthetic_target_report_job(spark, f"{data_dir}/sf0.01").collect()}
    n = rows["completion"].counted
    assert rows["completion"].measured == pytest.approx((75 * n // 100) / n)
    for target, expected, deviation in (
        ("relief_by_session_9", 0.628125, 0.5), ("final_score_at_least_5", 0.81, 0.4), ("mean_satisfaction", 9.04375, 1.5),
    ):
        r = rows[target]
        assert abs(r.measured - expected) <= 4 * deviation / r.counted ** 0.5
        assert r.difference == pytest.approx(r.measured - r.stated)
