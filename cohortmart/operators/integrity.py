"""Key and reference checks.

Each check returns a DataFrame of violations (empty when the data is
sound) so that it can be reported, written or enforced. ``require_empty``
enforces a check before a write; only a single row ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """A key, reference or type constraint does not hold."""


def check_primary_key(df: DataFrame, cols: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Key values that are NULL (in any part) or held by more than one row."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
    return counted.where((F.col(count_col) > 1) | any_null)


def check_unique(df: DataFrame, cols: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Non-NULL key values held by more than one row (NULLs may repeat)."""
    counted = df.dropna(subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
    return counted.where(F.col(count_col) > 1)


def check_foreign_key(
    child: DataFrame,
    parent: DataFrame,
    on: Mapping[str, str],
    count_col: str = "rows",
) -> DataFrame:
    """Non-NULL child key values with no parent row, with the rows holding each.

    Child keys are counted before the join, so a repeated key travels as one
    row. An anti join would not do: Spark moves it below the counting.
    """
    child_cols = list(on.keys())
    keys = child.dropna(subset=child_cols).groupBy(*child_cols).agg(
        F.count(F.lit(1)).alias(count_col)
    )
    parents = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    found = keys.join(parents.withColumn("_found", F.lit(True)), child_cols, "left")
    return found.where(F.col("_found").isNull()).drop("_found")


def check_max_length(df: DataFrame, limits: Mapping[str, int], keys: Sequence[str]) -> DataFrame:
    """One row per row and text column longer than its limit (in characters)."""
    parts = [
        df.where(F.length(F.col(c)) > F.lit(n)).select(
            *keys, F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value")
        )
        for c, n in limits.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` if the check found anything."""
    require_all_empty([(violations, message)])


def require_all_empty(checks: Sequence[tuple[DataFrame, str]]) -> None:
    """Run several checks as one Spark job; raise on the first violation found.

    Each check's rows are rendered as JSON text and the checks are unioned,
    so only one row of one check ever reaches the driver.
    """
    if not checks:
        return
    parts = [
        v.select(F.lit(message).alias("check"), F.to_json(F.struct(*[F.col(c) for c in v.columns])).alias("row"))
        for v, message in checks
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    first = union.limit(1).collect()
    if first:
        raise IntegrityError(f"{first[0]['check']}: {first[0]['row']}")
