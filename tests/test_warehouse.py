"""Whole-warehouse jobs on the smallest tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortmart import session
from cohortmart.operators import schema
from cohortmart.operators.integrity import IntegrityError, check_foreign_key
from cohortmart.plans import calendar as cal
from cohortmart.plans import jobs, specs, warehouse


def _counts(df):
    return {r.table_name: r for r in df.collect()}


def test_build_migrate_reload(spark, data_dir):
    raw = f"{data_dir}/sf0.001"
    first = _counts(jobs.build_initial_warehouse_job(spark, raw))
    assert first["dim_date"].rows == 1096 and "dim_locations" not in first
    assert first["fact_sessions"].columns == 7
    users = first["dim_users"].rows
    members = spark.read.parquet(f"{raw}/members.parquet").select("user_id").distinct().count()
    assert users == members
    assert first["fact_program_outcomes"].rows == 85 * users // 100
    reloaded = _counts(jobs.reload_warehouse_job(spark, raw))
    assert reloaded["dim_users"].rows == members
    assert reloaded["fact_program_outcomes"].rows == 75 * members // 100
    assert reloaded["dim_date"].rows == 1461


def test_migration_keeps_the_loaded_sessions_and_links_users(spark, data_dir):
    raw = jobs.RawTables(spark, f"{data_dir}/sf0.001")
    before, after = jobs._migrated(spark, raw, "migration_test")
    assert "condition_id" in before.table("fact_sessions").columns
    assert "condition_id" not in after.table("fact_sessions").columns
    kept = [c for c in after.table("fact_sessions").columns]
    assert not before.table("fact_sessions").select(kept).exceptAll(after.table("fact_sessions")).count()
    rows = _counts(warehouse.reconcile_migration(before, after))
    assert rows["fact_sessions"].rows_after == raw.clean_sessions.count() and rows["fact_sessions"].broken_before > 0
    assert all(r.broken_after == 0 for r in rows.values())
    assert all(r.rows_before == r.rows_after for name, r in rows.items() if name not in ("dim_date", "dim_locations"))
    assert rows["dim_date"].rows_before == 1096 and rows["dim_date"].rows_after == 1461
    assert 0 < rows["dim_users"].linked <= rows["dim_users"].rows_after and rows["dim_locations"].rows_before is None


def test_truncated_tables_keep_their_columns(spark, data_dir, tmp_path):
    full = jobs.loaded_warehouse(spark, jobs.RawTables(spark, f"{data_dir}/sf0.001"), f"{tmp_path}/full")
    emptied = warehouse.truncate_cascade(full, f"{tmp_path}/emptied", ["dim_users"])
    for name in full.paths:
        assert emptied.table(name).dtypes == full.table(name).dtypes


def test_refused_append_leaves_the_stored_table(spark, tmp_path):
    rows = [(1, 10, 1, dt.date(2024, 5, 1), 1, True, 5), (2, 11, 1, dt.date(2024, 5, 2), 2, None, None)]
    table = spark.createDataFrame(rows, specs.FACT_SESSIONS_BY_YEAR.struct())
    path = f"{tmp_path}/fact"
    schema.create_table(spark, specs.FACT_SESSIONS_BY_YEAR, path)
    assert schema.append_rows(table, specs.FACT_SESSIONS_BY_YEAR, path).count() == 2
    with pytest.raises(IntegrityError):
        schema.append_rows(table.limit(1).withColumn("session_id", F.lit(9).cast("bigint")), specs.FACT_SESSIONS_BY_YEAR, path)
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(Exception, match="(?i)exist"):
        schema.create_table(spark, specs.FACT_SESSIONS_BY_YEAR, path)


def _appended(spark, rows, out, monkeypatch):
    """Append sessions of users 1 and 2 by year; the stored table and the folders that each append read."""
    read = []

    def append(df, *args):
        read.append({os.path.basename(os.path.dirname(r[0])) for r in df.select("_metadata.file_path").distinct().collect()})
        return schema.append_rows(df, *args)

    monkeypatch.setattr(warehouse, "append_rows", append)
    clean = spark.createDataFrame(rows, "source_session_id long, user_id long, date_id date, session_number int, pain_relief boolean, pgic_score int")
    parents = {"dim_users": spark.createDataFrame([(1,), (2,)], "user_id long"), "dim_date": cal.build_calendar(spark)}
    return warehouse.append_sessions_by_year(spark, out, clean, parents), read


def test_every_append_reads_its_own_year_alone(spark, tmp_path, monkeypatch):
    day = dt.date
    rows = [(7, 2, day(2024, 1, 5), 1, None, None), (8, 1, day(2025, 3, 1), 2, True, 4), (9, 1, day(2024, 6, 1), 1, False, 7),
            (5, 2, day(2023, 9, 9), 3, True, None), (6, 1, None, 4, True, 1)]
    stored, read = _appended(spark, rows, f"{tmp_path}/out", monkeypatch)
    assert read == [{"year=2023"}, {"year=2024"}, {"year=2025"}]
    assert sorted((r.session_id, r.source_session_id, r.pgic_score) for r in stored.collect()) == [(1, 5, None), (2, 9, 7), (3, 7, None), (4, 8, 4)]
    assert _appended(spark, [], f"{tmp_path}/none", monkeypatch)[0].count() == 0


@pytest.mark.parametrize("user,number", [(1, 1), (3, 1)])
def test_a_refused_year_leaves_the_years_before(spark, tmp_path, monkeypatch, user, number):
    """The second year repeats a stored session number, or names an unknown user."""
    rows = [(7, 1, dt.date(2024, 1, 5), 1, None, None), (8, user, dt.date(2025, 1, 5), number, None, None), (9, 2, dt.date(2025, 1, 5), 1, None, None)]
    with pytest.raises(IntegrityError):
        _appended(spark, rows, f"{tmp_path}/out", monkeypatch)
    assert [r.source_session_id for r in spark.read.parquet(f"{tmp_path}/out/fact_sessions").collect()] == [7]


def test_truncate_cascade(spark, data_dir):
    rows = _counts(jobs.truncate_cascade_job(spark, f"{data_dir}/sf0.001"))
    for name in ("dim_users", "fact_sessions", "fact_program_outcomes"):
        assert rows[name].rows_after == 0 and rows[name].rows_before > 0
    for name in ("dim_date", "dim_life_stage", "dim_conditions", "dim_locations"):
        assert rows[name].rows_after == rows[name].rows_before


def test_upsert_keeps_existing_keys(spark, data_dir):
    merged = jobs.upsert_outcomes_job(spark, f"{data_dir}/sf0.001")
    assert merged.groupBy("user_id").count().where("count > 1").count() == 0
    assert merged.groupBy("outcome_id").count().where("count > 1").count() == 0
    full = jobs.RawTables(spark, f"{data_dir}/sf0.001").outcomes()
    assert full.join(merged, "user_id", "left_anti").count() == 0
    same = full.alias("f").join(merged.alias("m"), "user_id").where(
        (F.col("f.program_end_date") != F.col("m.program_end_date")) | (F.col("f.total_sessions_completed") != F.col("m.total_sessions_completed"))
    )
    assert same.count() == 0


def test_tasks_stay_small_when_tables_grow(spark, data_dir, monkeypatch):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum", "spark.sql.adaptive.coalescePartitions.minPartitionNum")
    before = {key: spark.conf.get(key, None) for key in keys}
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    try:
        rows = jobs.RawTables(spark, f"{data_dir}/sf0.001").sessions.count()
        assert all(int(spark.conf.get(key)) >= rows / 20 > 8 for key in keys)
        session.fit_tasks(spark, 1)
        assert int(spark.conf.get(keys[0])) > 8  # never lowered
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _joins_after_grouping(df):
    """Whether the outermost join of the optimized plan stands above all grouping."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "Join" in plan and plan.index("Join") < plan.index("Aggregate")


def test_repeated_keys_are_reduced_before_joins(spark, data_dir):
    raw = jobs.RawTables(spark, f"{data_dir}/sf0.001")
    assert _joins_after_grouping(raw.clean_sessions.select("user_id", "pgic_score"))
    assert _joins_after_grouping(check_foreign_key(raw.sessions, raw.members, {"user_id": "user_id"}))
