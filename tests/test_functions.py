import datetime as dt

from pyspark.sql import functions as F

from cohortmart.functions import (
    clamp,
    day_name,
    draw_int,
    draw_uniform,
    flag_event,
    is_weekend,
    iso_week,
    month_name,
    strip_or_null,
    utc_date,
    week_start,
)
from cohortmart.plans.calendar import build_calendar, extend_calendar
from cohortmart.operators.integrity import IntegrityError


def test_uniform_draw_matches_known_values(spark):
    rows = spark.range(3).select(draw_uniform(["id"], "a").alias("u")).orderBy(F.monotonically_increasing_id()).collect()
    assert [r.u for r in rows] == [0.9167967574985789, 0.8529124272851394, 0.3737517079763233]


def test_uniform_draw_ignores_partitioning(spark):
    df = spark.range(2000)
    one = df.coalesce(1).select("id", draw_uniform(["id"], "t").alias("u"))
    many = df.repartition(7).select("id", draw_uniform(["id"], "t").alias("u"))
    assert sorted(one.collect()) == sorted(many.collect())


def test_uniform_draw_is_in_unit_interval_and_tags_differ(spark):
    df = spark.range(20000).select(draw_uniform(["id"], "x").alias("a"), draw_uniform(["id"], "y").alias("b"))
    r = df.agg(F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")).first()
    assert 0 <= r[0] and r[1] < 1
    assert abs(r[2] - 0.5) < 4 * (1 / 12 / 20000) ** 0.5
    assert abs(r[3]) < 0.05


def test_draw_int_reaches_both_ends(spark):
    df = spark.range(5000).select(draw_int(1, 6, draw_uniform(["id"], "stage")).alias("s"))
    assert sorted(r.s for r in df.distinct().collect()) == [1, 2, 3, 4, 5, 6]


def test_calendar_attributes(spark):
    cal = {r.date_id: r for r in build_calendar(spark, "2023-01-01", "2025-12-31").collect()}
    first = cal[dt.date(2023, 1, 1)]
    assert (first.year, first.week, first.month_name, first.day_of_week, first.is_weekend) == (2023, 52, "January  ", "Sunday   ", True)
    d = cal[dt.date(2024, 12, 30)]
    assert (d.year, d.week, d.month_name, d.day_of_week, d.is_weekend) == (2024, 1, "December ", "Monday   ", False)
    assert len(cal) == 1096


def test_calendar_spans(spark):
    assert build_calendar(spark, "2024-02-28", "2024-03-01").count() == 3
    assert build_calendar(spark, "2024-03-01", "2024-02-28").count() == 0
    base = build_calendar(spark, "2023-01-01", "2025-12-31")
    assert extend_calendar(base, "2026-01-01", "2026-12-31").count() == 1461
    try:
        extend_calendar(base, "2025-12-31", "2026-01-05")
    except IntegrityError:
        pass
    else:
        raise AssertionError("overlapping extension must fail")


def test_clamp_and_event_flag(spark):
    df = spark.createDataFrame([(0, None), (4, 4), (9, 20), (None, None)], "v int, e int")
    out = df.select(clamp(F.col("v"), 1, 7).alias("c"), flag_event(F.col("v"), F.col("e")).alias("f")).collect()
    assert [r.c for r in out] == [1, 4, 7, 7]
    assert [r.f for r in out] == [False, True, False, False]


def test_strip_and_dates(spark):
    # Made-up values with padding of spaces and tabs.
    df = spark.createDataFrame([("  Oslo \t",), ("   ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_or_null(F.col("s"))).collect()] == ["Oslo", None, None]
    d = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date").select(
        week_start(F.col("d")), is_weekend(F.col("d")), iso_week(F.col("d")), month_name(F.col("d"), pad=False), day_name(F.col("d"))
    ).first()
    assert tuple(d) == (dt.date(2024, 1, 1), True, 1, "January", "Sunday   ")


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 2, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert ts.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
