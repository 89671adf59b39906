"""Programme results for research: no identifiers, and no profile that few members share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmart.plans.metrics import null_safe_join

PROFILE = ["age_band", "state", "state_hidden", "life_stage_id", "condition_id"]
EXPORT_COLUMNS = [*PROFILE, "completed", "satisfaction_score"]


def member_results(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each user's profile and result, without the user id."""
    results = outcomes.select("user_id", F.lit(True).alias("_done"), "satisfaction_score")
    return users.join(results, "user_id", "left").select(
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "state", F.lit(False).alias("state_hidden"),
        "life_stage_id", "condition_id", F.coalesce("_done", F.lit(False)).alias("completed"), "satisfaction_score")


def _split_rare(rows: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose profile at least ``k`` rows share, and the others."""
    rare = rows.groupBy(*PROFILE).count().where(F.col("count") < k).select(*PROFILE, F.lit(True).alias("_rare"))
    marked = null_safe_join(rows, rare, PROFILE)
    return marked.where("_rare IS NULL").drop("_rare"), marked.where("_rare").drop("_rare")


def research_export(results: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """The rows to publish and those withheld.

    Rows with a rare profile lose their state. Those whose profile is still
    rare among such rows are withheld.
    """
    common, rare = _split_rare(results, k)
    hidden = rare.withColumn("state", F.lit(None).cast("string")).withColumn("state_hidden", F.lit(True))
    shared, withheld = _split_rare(hidden, k)
    return common.unionByName(shared).select(*EXPORT_COLUMNS), withheld.select(*EXPORT_COLUMNS)
