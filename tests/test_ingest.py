"""Load rules on a small made-up feed with every kind of dirty record."""

import datetime as dt

from pyspark.sql import functions as F

from cohortmart.plans import ingest, metrics

UTC = dt.timezone.utc
MEMBERS = "user_id long, updated_at timestamp, age int, city string, state string, married boolean, has_children boolean, hometown_living boolean, life_stage_id long, condition_id long, location_id long, enrolled_on date"
SESSIONS = "session_id long, user_id long, session_date date, session_number int, condition_id long, pain_relief boolean, pgic_score int, recorded_at timestamp, source string, note string"


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def members(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (1, ts(1), 30, " Oslo ", " ab ", True, None, False, 1, 1, None, d),
        (1, ts(5), 999, "  Oslo", "ab", True, None, False, 1, 9, 2, d),  # later version: bad age, unknown condition
        (1, ts(5), 999, "  Oslo", "ab", True, None, False, 1, 9, 2, d),  # exact redelivery
        (2, ts(2), 40, "   ", None, None, True, True, 7, 2, None, d),
        (3, ts(2), None, "Bergen", "CD", False, False, False, 2, 3, 1, d),
    ]
    return spark.createDataFrame(rows, MEMBERS)


def lookups(spark):
    stages = spark.createDataFrame([(i, f"stage {i}", None) for i in range(1, 7)], "life_stage_id long, life_stage_name string, description string")
    conds = spark.createDataFrame([(i, f"c{i}", "cat") for i in (1, 2, 3)], "condition_id long, condition_name string, condition_category string")
    locs = spark.createDataFrame([(1, "Bergen", "CD", None, None, 0), (2, "Oslo", "AB", "Norway", None, 0)],
                                 "location_id long, city string, state string, country string, latitude decimal(9,6), longitude int")
    return stages, conds, locs.withColumn("longitude", F.col("longitude").cast("decimal(9,6)"))


def d(day):
    return dt.date(2024, 2, day)


def sessions(spark):
    rows = [
        (10, 1, d(1), 1, None, False, 3, ts(2), "app", None),
        (10, 1, d(1), 1, None, True, 5, ts(9), "app", None),    # correction of 10
        (11, 1, d(3), 2, None, True, 4, ts(3), "web", None),
        (11, 1, d(3), 2, None, True, 4, ts(3), "web", None),    # redelivery of 11
        (12, 1, d(3), 2, None, False, 2, ts(4), "web", None),   # double submission of step 2
        (13, 1, d(5), 3, None, None, 9, ts(4), "app", None),    # bad score
        (14, 2, None, 1, None, False, 3, ts(4), "app", None),   # no date
        (15, 99, d(5), 1, None, False, 3, ts(4), "app", None),  # unknown member
        (16, None, d(5), 1, None, False, 3, ts(4), "app", None),
        (17, 2, d(6), 17, None, False, 3, ts(4), "app", None),  # number out of range
        (18, 2, d(7), 16, None, False, None, ts(4), "app", None),
        (19, 2, d(2), 1, None, True, 6, ts(5), "app", None),
    ]
    return spark.createDataFrame(rows, SESSIONS)


def test_members_latest_version_cleaned(spark):
    stages, conds, locs = lookups(spark)
    loaded = ingest.ingest_members(members(spark), stages, conds, locs)
    users = {r.user_id: r for r in loaded.table.collect()}
    assert set(users) == {1, 2, 3}
    u1 = users[1]
    assert (u1.age, u1.city, u1.state, u1.condition_id, u1.location_id) == (None, "Oslo", "AB", None, 2)
    assert (users[2].city, users[2].state, users[2].life_stage_id) == (None, None, None)
    rejects = {(r.user_id, r.column_name, r.raw_value) for r in loaded.rejects.collect()}
    assert rejects == {(1, "age", "999"), (1, "condition_id", "9"), (2, "city", "   "), (2, "life_stage_id", "7")}


def test_sessions_rules(spark):
    kept = ingest.clean_sessions(sessions(spark), members(spark))
    got = {(r.user_id, r.session_number): (r.source_session_id, r.pain_relief, r.pgic_score) for r in kept.collect()}
    assert got == {(1, 1): (10, True, 5), (1, 2): (11, True, 4), (2, 16): (18, False, None), (2, 1): (19, True, 6)}
    keyed = ingest.with_session_keys(kept).orderBy("session_id").collect()
    assert [(r.session_id, r.user_id, r.session_number) for r in keyed] == [(1, 1, 1), (2, 1, 2), (3, 2, 1), (4, 2, 16)]


def test_quarantine_and_rejects(spark):
    s, m = sessions(spark), members(spark)
    summary = {r.reason: r.records for r in ingest.quarantine_summary(s, m).collect()}
    assert summary == {"kept": 4, "duplicate_step": 1, "bad_score": 1, "bad_date": 1, "unknown_user": 1, "null_user": 1, "bad_session_number": 1}
    rej = {r.session_id: r.reason for r in ingest.rejected_sessions(s, m, ingest.clean_sessions(s, m)).collect()}
    assert rej == {12: "duplicate_step", 13: "bad_score", 14: "bad_date", 15: "unknown_user", 16: "null_user", 17: "bad_session_number"}


def test_dedupe_report(spark):
    rows = {r.day: r for r in ingest.dedupe_report(sessions(spark)).collect()}
    assert sum(r.records for r in rows.values()) == 12
    assert sum(r.redeliveries for r in rows.values()) == 1
    assert rows[dt.date(2024, 1, 9)].corrections == 1
    assert rows[dt.date(2024, 1, 4)].double_submissions == 1
    assert rows[dt.date(2024, 1, 5)].double_submissions == 1  # session 19 repeats (2, 1) first held by 14


def test_metrics_count_members_without_sessions(spark):
    stages, conds, locs = lookups(spark)
    users = ingest.ingest_members(members(spark), stages, conds, locs).table
    kept = ingest.clean_sessions(sessions(spark), members(spark))
    rate = {r.condition_id: (r.users, r.sessions, r.completers) for r in metrics.completion_rate(users, kept).collect()}
    assert rate == {None: (1, 2, 0), 2: (1, 2, 1), 3: (1, 0, 0)}
    progress = {r.user_id: r for r in metrics.member_progress(users, kept).collect()}
    assert progress[3].sessions == 0 and progress[3].completed is False and progress[3].last_session is None
    # The highest session number decides the last score, whatever the dates say.
    assert progress[2].last_session == 16 and progress[2].last_score is None


def test_surveys_cleaned(spark):
    rows = [(1, 1, ts(3), 9.5, "  Fine \t", " Email "), (2, 99, ts(3), 5.0, None, "app"), (3, 2, ts(4), 12.5, "", None), (4, None, ts(4), 1.0, None, None)]
    surveys = spark.createDataFrame(rows, "survey_id long, user_id long, submitted_at timestamp, satisfaction_score double, comment string, channel string")
    surveys = surveys.withColumn("satisfaction_score", F.col("satisfaction_score").cast("decimal(3,1)"))
    loaded = ingest.ingest_surveys(surveys, members(spark))
    got = {r.survey_id: (r.satisfaction_score, r.channel, r.comment) for r in loaded.table.collect()}
    assert {k: (None if v[0] is None else float(v[0]), v[1], v[2]) for k, v in got.items()} == {1: (9.5, "email", "Fine"), 3: (None, None, None)}
    assert {r.survey_id: r.reason for r in loaded.rejects.collect()} == {2: "unknown_user", 4: "null_user"}


def test_channel_with_only_superseded_records_has_no_rejected_share(spark):
    from cohortmart.plans.ingest import session_source_quality

    t = dt.datetime(2024, 1, 1)
    rows = [(1, 5, t.date(), 1, True, 4, t, "sms"), (1, 5, t.date(), 1, True, 5, t + dt.timedelta(hours=1), "app")]
    sessions = spark.createDataFrame(rows, "session_id long, user_id long, session_date date, session_number int, pain_relief boolean, pgic_score int, recorded_at timestamp, source string")
    found = {r.source: r for r in session_source_quality(sessions, spark.createDataFrame([(5,)], "user_id long")).collect()}
    assert found["sms"].latest_records == 0 and found["sms"].rejected_share is None
    assert found["app"].rejected_share == 0


def test_session_lists_are_ordered_by_number(spark):
    rows = [(1, 3, dt.date(2024, 1, 9), None, 4), (1, 1, dt.date(2024, 1, 20), True, None), (2, 16, None, False, 7)]
    sessions = spark.createDataFrame(rows, "user_id long, session_number int, date_id date, pain_relief boolean, pgic_score int")
    found = {r.user_id: [tuple(x) for x in r.history] for r in metrics.member_session_history(sessions).collect()}
    assert found == {1: [(1, dt.date(2024, 1, 20), True, None), (3, dt.date(2024, 1, 9), None, 4)], 2: [(16, None, False, 7)]}


def test_long_run_scores_of_a_chain_solved_by_hand(spark):
    from cohortmart.plans.chains import stationary_distribution

    # Scores 1 and 2 alternate with chances 1/2 and 1/4 (long run 1:2); 3 moves to 2; the others stay.
    moves = [(1, 1, 0.5), (1, 2, 0.5), (2, 1, 0.25), (2, 2, 0.75), (3, 2, 1.0)]
    table = spark.createDataFrame(moves, "from_score int, to_score int, probability double")
    found = {r.score: r.probability for r in stationary_distribution(table).collect()}
    want = {1: 1 / 7, 2: 2 / 7, 3: 0.0, 4: 1 / 7, 5: 1 / 7, 6: 1 / 7, 7: 1 / 7}
    assert all(abs(found[k] - want[k]) < 1e-9 for k in want)
