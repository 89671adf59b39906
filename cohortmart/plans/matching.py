"""Linking users to locations whose city they misspell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.functions.scalar import strip_space
from cohortmart.session import ensure_checkpoint_dir

MOST = 2  # characters to insert, remove or replace


def _without_one(name: Column) -> Column:
    """All texts that lack one character of ``name``."""
    cut = lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))
    return F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), cut)).otherwise(F.array().cast("array<string>"))


def name_index(name: Column) -> Column:
    """The texts that ``name`` becomes when up to two characters are removed.

    Two names at most two edits apart always have one of them in common, so
    joining on them misses no pair and compares only similar names.
    """
    one = _without_one(name)
    return F.array_distinct(F.concat(F.array(name), one, F.flatten(F.transform(one, _without_one))))


def _key(column: str) -> Column:
    return F.lower(strip_space(F.col(column)))


def closest_locations(places: DataFrame, city_locations: DataFrame) -> DataFrame:
    """For each (city, state) of ``places``, the one nearest location: city, state, location_id, distance.

    Both tables are compared trimmed and in lower case. A null state fits every
    state. Places without a location within two edits, or with several at the
    smallest distance, are left out.
    """
    known = city_locations.select("location_id", _key("city").alias("name"), _key("state").alias("region")).distinct()
    known = known.select("*", F.explode(name_index(F.col("name"))).alias("part"))
    asked = places.select("city", "state", F.explode(name_index(F.col("city"))).alias("part"))
    fits = F.col("state").isNull() | (F.col("state") == F.col("region"))
    pairs = asked.join(known, "part").where(fits).select("city", "state", "name", "location_id").distinct()
    near = pairs.withColumn("distance", F.levenshtein("city", "name")).where(F.col("distance") <= MOST)
    counted = near.groupBy("city", "state", "distance").agg(F.count(F.lit(1)).alias("n"), F.min("location_id").alias("location_id"))
    best = counted.groupBy("city", "state").agg(F.min(F.struct("distance", "n", "location_id")).alias("best"))
    return best.where("best.n = 1").select("city", "state", "best.location_id", "best.distance")


def link_misspelt_cities(users: DataFrame, city_locations: DataFrame) -> DataFrame:
    """Users with the location nearest to their city, and its ``distance`` (null if none was taken).

    Each spelling is looked up once, however many users share it.
    """
    ensure_checkpoint_dir(users.sparkSession)
    keyed = users.withColumns({"_city": _key("city"), "_state": _key("state")})
    places = keyed.where("_city is not null").select(F.col("_city").alias("city"), F.col("_state").alias("state")).distinct()
    # Written, so that Spark knows its size and can split a city with very many users.
    links = closest_locations(places, city_locations).toDF("_c", "_s", "_location", "distance").checkpoint()
    joined = keyed.join(links, (F.col("_city") == F.col("_c")) & F.col("_state").eqNullSafe(F.col("_s")), "left")
    return joined.withColumn("location_id", F.coalesce("_location", "location_id")).select(*users.columns, "distance")


def doubtful_cities(linked: DataFrame) -> DataFrame:
    """Cities (trimmed, in lower case) for which no single location was found, with their users."""
    left = linked.where("city is not null and distance is null")
    return left.groupBy(_key("city").alias("city"), _key("state").alias("state")).agg(F.count(F.lit(1)).alias("users"))
