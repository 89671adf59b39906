"""Erasing people and every row that refers to them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.operators.integrity import require_all_empty


def inactive_people(members: DataFrame, sessions: DataFrame, surveys: DataFrame, before: dt.datetime) -> DataFrame:
    """People whose latest record in any of the raw tables is older than ``before``, with their rows per table."""
    tables = {"member_rows": (members, "updated_at"), "session_rows": (sessions, "recorded_at"), "survey_rows": (surveys, "submitted_at")}
    every = None
    for name, (table, at) in tables.items():
        seen = table.where("user_id is not null").groupBy("user_id").agg(F.max(at).alias("at"), F.count(F.lit(1)).alias("n"))
        seen = seen.select("user_id", "at", *[(F.col("n") if name == c else F.lit(0).cast("bigint")).alias(c) for c in tables])
        every = seen if every is None else every.unionByName(seen)
    people = every.groupBy("user_id").agg(F.max("at").alias("last_activity"), *[F.sum(c).alias(c) for c in tables])
    return people.where(F.col("last_activity") < F.lit(before).cast("timestamp"))


def erase_people(tables: Mapping[str, DataFrame], erased: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write every table without the rows of ``erased`` (user_id) and return the stored copies.

    Rows without a user stay, and so does every other row as it was. Fails if a
    stored copy still refers to an erased person.
    """
    spark, left = erased.sparkSession, {}
    ids = erased.select("user_id")
    for name, table in tables.items():
        table.join(ids, "user_id", "left_anti").select(*table.columns).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        left[name] = spark.read.parquet(f"{out_dir}/{name}")
    require_all_empty([
        (table.join(ids, "user_id", "left_semi").select("user_id"), f"{name} still refers to an erased person") for name, table in left.items()
    ])
    return left


def erasure_receipt(erased: DataFrame, counted: Mapping[str, DataFrame]) -> DataFrame:
    """``erased`` with the number of rows that each table of ``counted`` held of every person."""
    for name, table in counted.items():
        mine = table.join(erased.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
        erased = erased.join(mine, "user_id", "left").fillna(0, [name])
    return erased
