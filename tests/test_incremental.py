"""Merging session records batch by batch ends where one batch load ends."""

import datetime as dt
import os
import random
import uuid

import pytest

from cohortmart.plans.ingest import clean_sessions, rejected_sessions
from cohortmart.session import shared_dir
from cohortmart.streaming.sessions import land_by_arrival_day, run_daily_batches

SESSIONS = "session_id long, user_id long, session_date date, session_number int, condition_id long, pain_relief boolean, pgic_score int, recorded_at timestamp, source string, note string"
COLS = ["source_session_id", "user_id", "date_id", "session_number", "pain_relief", "pgic_score"]


def feed(seed: int, n: int = 120):
    """A made-up feed with corrections, redeliveries, double submissions and invalid rows."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for sid in range(1, n + 1):
        user = rng.choice([1, 2, 3, 4, None, 99])
        number = rng.choice([1, 2, 3, 4, 16, 17, None])
        day = rng.choice([dt.date(2024, 2, 1), dt.date(2024, 3, 1), None, dt.date(2022, 1, 1)])
        at = start + dt.timedelta(hours=rng.randrange(0, 2000))
        score = rng.choice([1, 4, 7, None, 9])
        rows.append((sid, user, day, number, None, rng.random() < 0.3, score, at, "app", None))
        if rng.random() < 0.3:  # a later correction, sometimes turning a valid record invalid
            rows.append((sid, user, day, number, None, rng.random() < 0.5, rng.choice([2, 5, 0]), at + dt.timedelta(hours=rng.randrange(1, 500)), "app", None))
        if rng.random() < 0.2:  # an exact redelivery
            rows.append(rows[-1])
    return rows


def stored_files(root):
    return {os.path.join(d, f) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_days_are_merged_singly_and_once(spark):
    rows = [r[:7] + (r[7].replace(month=1, day=1 + r[7].day % 5),) + r[8:] for r in feed(11, 60)]
    members = spark.createDataFrame([(u,) for u in (1, 2, 3, 4)], "user_id long")
    root = f"{shared_dir(spark)}/test-daily-{uuid.uuid4().hex}"
    raw = spark.createDataFrame(rows, SESSIONS).dropDuplicates(["session_id", "recorded_at"])
    raw.write.parquet(f"{root}/raw")
    raw = spark.read.parquet(f"{root}/raw")
    days = land_by_arrival_day(raw, f"{root}/landing")
    assert days == 5
    first = run_daily_batches(spark, f"{root}/landing", members, f"{root}/state", stop_after_days=2)
    assert len(first.done_tags()) == 2
    merges = f"{root}/state/state/kind=merge"
    before = stored_files(merges)
    second = run_daily_batches(spark, f"{root}/landing", members, f"{root}/state")
    assert len(before) == 2 and before <= stored_files(merges)
    assert len(second.done_tags()) == len(stored_files(merges)) == days
    want = clean_sessions(raw, members)
    assert sorted(map(tuple, second.fact().select(*COLS).collect())) == sorted(map(tuple, want.select(*COLS).collect()))
