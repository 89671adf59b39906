"""Whole-warehouse jobs: first build, migration, truncation and reload.

A warehouse is a folder with one Parquet table per name. No job changes a
stored table in place: each writes the tables it changes to a new folder
(after every check has passed) and returns the new set of paths, so a
failed step leaves the previous warehouse readable.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmart.operators.ranking import assign_dense_keys
from cohortmart.operators.schema import (
    TableSpec,
    add_column,
    add_foreign_key,
    append_rows,
    conform_schema,
    create_table,
    drop_column,
    validate,
)
from cohortmart.plans import calendar as cal
from cohortmart.plans import dimensions, specs, synthetic

TABLE_ORDER = (
    "dim_date", "dim_life_stage", "dim_conditions", "dim_locations", "dim_users", "fact_sessions", "fact_program_outcomes",
)


class Warehouse:
    """Paths and specs of one warehouse state."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str], table_specs: Mapping[str, TableSpec]):
        self.spark = spark
        self.paths = dict(paths)
        self.specs = dict(table_specs)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in self.paths}

    def summary(self) -> DataFrame:
        """One row per table: name, rows and column count (row counts run as one job)."""
        parts = [
            self.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(n).alias("table_name"), F.col("rows").cast("bigint"), F.lit(len(self.specs[n].columns)).alias("columns")
            )
            for n in TABLE_ORDER if n in self.paths
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _stored_params(users: DataFrame, percent: int, path: str) -> DataFrame:
    """The users' drawn parameters, written because numbering the sessions reads them twice."""
    synthetic.build_user_params(users, percent).write.mode("errorifexists").parquet(path)
    return users.sparkSession.read.parquet(path)


def write_checked(df: DataFrame, spec: TableSpec, path: str, parents: Mapping[str, DataFrame]) -> str:
    """Conform ``df`` to ``spec``, write it, then enforce its keys and references on the stored copy."""
    conformed = conform_schema(df, spec)
    conformed.write.mode("errorifexists").parquet(path)
    validate(df.sparkSession.read.parquet(path), spec, parents)
    return path


def build_initial_warehouse(spark: SparkSession, out_dir: str, city_weights: DataFrame, n_members: int,
                            life_stages: DataFrame, care_conditions: DataFrame) -> Warehouse:
    """Calendar 2023-2025, two lookups, and a uniform-city cohort with sessions and outcomes."""
    s = specs.INITIAL_SPECS
    paths: dict[str, str] = {}
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> None:
        paths[name] = write_checked(df, s[name], f"{out_dir}/{name}", written)
        written[name] = spark.read.parquet(paths[name])

    put("dim_date", cal.build_calendar(spark))
    put("dim_life_stage", dimensions.load_life_stages(life_stages))
    put("dim_conditions", dimensions.load_conditions(care_conditions))
    put("dim_users", synthetic.build_users_uniform(city_weights, n_members, copies=None))
    params = _stored_params(written["dim_users"], synthetic.INITIAL.completer_percent, f"{out_dir}/user_params")
    put("fact_sessions", synthetic.build_sessions(params, keep_condition=True))
    put("fact_program_outcomes", synthetic.build_synthetic_outcomes(written["fact_sessions"]))
    return Warehouse(spark, paths, s)


def migrate_warehouse(wh: Warehouse, out_dir: str, city_locations: DataFrame) -> Warehouse:
    """Drop the sessions' legacy condition, extend the calendar by 2026, declare the
    end-date reference, add the location dimension and link users to it."""
    spark = wh.spark
    paths, table_specs = dict(wh.paths), dict(wh.specs)

    sessions, table_specs["fact_sessions"] = drop_column(wh.table("fact_sessions"), table_specs["fact_sessions"], "condition_id")
    sessions.write.mode("errorifexists").parquet(f"{out_dir}/fact_sessions")
    paths["fact_sessions"] = f"{out_dir}/fact_sessions"

    extended = cal.extend_calendar(wh.table("dim_date"))
    paths["dim_date"] = write_checked(extended, table_specs["dim_date"], f"{out_dir}/dim_date", {})
    days = spark.read.parquet(paths["dim_date"])

    table_specs["fact_program_outcomes"] = add_foreign_key(
        wh.table("fact_program_outcomes"), table_specs["fact_program_outcomes"], specs.END_DATE_FK, days
    )

    locations = dimensions.load_locations(city_locations)
    paths["dim_locations"] = write_checked(locations, specs.DIM_LOCATIONS, f"{out_dir}/dim_locations", {})
    table_specs["dim_locations"] = specs.DIM_LOCATIONS
    loc = spark.read.parquet(paths["dim_locations"])

    users, users_spec = wh.table("dim_users"), table_specs["dim_users"]
    if "location_id" not in users.columns:
        users, users_spec = add_column(users, users_spec, specs.LOCATION_COLUMN)
    linked = dimensions.backfill_user_locations(users, loc)
    users_spec = replace(users_spec, foreign_keys=users_spec.foreign_keys + (specs.USERS_LOCATION_FK,))
    paths["dim_users"] = write_checked(linked, users_spec, f"{out_dir}/dim_users", {"dim_locations": loc})
    table_specs["dim_users"] = users_spec
    return Warehouse(spark, paths, table_specs)


def referencing_closure(table_specs: Mapping[str, TableSpec], names) -> list[str]:
    """``names`` and every table that refers to one of them, directly or not."""
    closed = set(names)
    changed = True
    while changed:
        changed = False
        for spec in table_specs.values():
            if spec.name not in closed and any(fk.parent in closed for fk in spec.foreign_keys):
                closed.add(spec.name)
                changed = True
    return [n for n in TABLE_ORDER if n in closed]


def truncate_cascade(wh: Warehouse, out_dir: str, names) -> Warehouse:
    """Empty ``names`` and every table referring to them; parents stay as they are.

    Emptied tables are written as new tables with the stored columns and types, so keys
    restart on the next load and nothing else changes.
    """
    paths = dict(wh.paths)
    for name in referencing_closure(wh.specs, names):
        path = f"{out_dir}/{name}"
        wh.table(name).limit(0).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return Warehouse(wh.spark, paths, wh.specs)


def reload_warehouse(wh: Warehouse, out_dir: str, city_weights: DataFrame, n_users: int) -> Warehouse:
    """Empty users and both facts, then regenerate them under the weighted-city profile.

    Users are linked to locations before they are written, saving a rewrite.
    """
    spark = wh.spark
    emptied = truncate_cascade(wh, f"{out_dir}/truncated", ["dim_users"])
    paths, s = dict(emptied.paths), dict(emptied.specs)
    parents = {n: emptied.table(n) for n in ("dim_date", "dim_life_stage", "dim_conditions", "dim_locations") if n in paths}
    users = synthetic.build_users(city_weights, n_users)
    if "dim_locations" in paths:
        users = dimensions.backfill_user_locations(users, emptied.table("dim_locations"))
    paths["dim_users"] = write_checked(users, s["dim_users"], f"{out_dir}/dim_users", parents)
    parents["dim_users"] = spark.read.parquet(paths["dim_users"])
    params = _stored_params(parents["dim_users"], synthetic.RELOAD.completer_percent, f"{out_dir}/user_params")
    sessions = synthetic.build_sessions(params, keep_condition="condition_id" in s["fact_sessions"].column_names)
    paths["fact_sessions"] = write_checked(sessions, s["fact_sessions"], f"{out_dir}/fact_sessions", parents)
    outcomes = synthetic.build_synthetic_outcomes(spark.read.parquet(paths["fact_sessions"]))
    paths["fact_program_outcomes"] = write_checked(outcomes, s["fact_program_outcomes"], f"{out_dir}/fact_program_outcomes", parents)
    return Warehouse(spark, paths, s)


#: Columns that refer to another table wherever they occur: table and key they refer to.
REFERENCES = {
    "user_id": ("dim_users", "user_id"),
    "life_stage_id": ("dim_life_stage", "life_stage_id"),
    "condition_id": ("dim_conditions", "condition_id"),
    "location_id": ("dim_locations", "location_id"),
    "date_id": ("dim_date", "date_id"),
    "program_end_date": ("dim_date", "date_id"),
}


def broken_rows(wh: Warehouse, name: str) -> DataFrame:
    """Stored rows of one table, with the number of those that refer to a row that doesn't exist."""
    table, broken = wh.table(name), F.lit(False)
    refs = {c: ref for c, ref in REFERENCES.items() if c in table.columns and ref != (name, c)}
    table = table.select(*refs)
    for column, (parent, key) in refs.items():
        known = wh.table(parent).select(F.col(key).alias(column), F.lit(True).alias(f"_known_{column}"))
        table = table.join(known, column, "left")
        broken = broken | (F.col(column).isNotNull() & F.col(f"_known_{column}").isNull())
    return table.agg(F.count(F.lit(1)).alias("rows"), F.count_if(broken).alias("broken"))


def reconcile_migration(before: Warehouse, after: Warehouse) -> DataFrame:
    """Per table: rows, broken references before and after a migration, and users linked to a location."""
    out = None
    for name in TABLE_ORDER:
        new = broken_rows(after, name).select(F.col("rows").alias("rows_after"), F.col("broken").alias("broken_after"))
        if name in before.paths:
            old = broken_rows(before, name).select(F.col("rows").alias("rows_before"), F.col("broken").alias("broken_before"))
        else:
            old = before.spark.range(1).select(F.lit(None).cast("bigint").alias("rows_before"), F.lit(None).cast("bigint").alias("broken_before"))
        linked = after.table(name).agg(F.count("location_id" if name == "dim_users" else F.lit(None)).alias("linked"))
        # Three tables of one row each.
        row = old.join(new).join(linked).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_after",
            (F.col("linked") if name == "dim_users" else F.lit(None).cast("bigint")).alias("linked"), "broken_before", "broken_after",
        )
        out = row if out is None else out.unionByName(row)
    return out


def append_sessions_by_year(spark: SparkSession, out_dir: str, clean: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Create the session fact and append loaded sessions year by year, earliest first.

    All sessions are numbered at once, by year first, so the keys of each year go
    on after those of the year before. They are stored in parts by year, and an
    append reads its own part alone. An append that repeats a stored (user,
    session number) or breaks a reference is refused whole.
    """
    spec = specs.FACT_SESSIONS_BY_YEAR
    stored = create_table(spark, spec, f"{out_dir}/fact_sessions")
    dated = clean.where(F.col("date_id").isNotNull()).withColumn("year", F.year("date_id"))
    dated = dated.select(*[c for c in spec.column_names if c != "session_id"], "year")
    keyed = assign_dense_keys(dated, ["year", "user_id", "session_number"], "session_id")
    keyed.write.mode("errorifexists").partitionBy("year").parquet(f"{out_dir}/keyed_sessions")
    keyed = spark.read.schema(keyed.schema).parquet(f"{out_dir}/keyed_sessions")
    for (year,) in keyed.select("year").distinct().orderBy("year").collect():  # a few
        stored = append_rows(keyed.where(F.col("year") == year), spec, f"{out_dir}/fact_sessions", parents)
    return stored
