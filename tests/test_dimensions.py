"""Lookup loads refuse bad input, and versions are taken by UTC days."""

import datetime as dt

import pytest
from cohortmart.plans import metrics

STAGES = "life_stage_id long, life_stage_name string, description string"
CONDITIONS = "condition_id long, condition_name string, condition_category string"
PLACES = "location_id long, city string, state string, country string, latitude decimal(9,6), longitude decimal(9,6)"


def _place(i, city, state="CA", country=None):
    return i, city, state, country, None, None


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_member_version_of_a_day_ends_at_midnight_utc(spark, zone):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)
    history = "user_id long, valid_from timestamp, city string, state string, life_stage_id long, condition_id long, location_id long"
    versions = [(1, at(1, 0), "first"), (1, at(10, 23), "late that day"), (1, at(11, 0), "next day")]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        members = spark.createDataFrame([(*v, None, None, None, None) for v in versions], history)
        sessions = spark.createDataFrame([(5, 1, dt.date(2024, 3, 10))], "source_session_id long, user_id long, date_id date")
        assert [r.city for r in metrics.session_member_as_of(sessions, members).collect()] == ["late that day"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
