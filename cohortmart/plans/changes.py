"""What changed in a table between two loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key that differs: the keys, change, changed_columns and the new ``columns``.

    ``change`` is insert, update or delete. ``changed_columns`` names the
    columns that an update changes, in alphabetical order. Null equals null.
    Keys are unique and never null; columns not named are not compared.
    """
    old = before.select(*keys, F.struct(*columns).alias("_old"))
    both = old.join(after.select(*keys, F.struct(*columns).alias("_new")), list(keys), "full")
    differs = lambda c: F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), c)
    update = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    changed = F.when(update, F.concat_ws(",", *[differs(c) for c in sorted(columns)]))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    rows = both.select(*keys, change.alias("change"), changed.alias("changed_columns"), *[F.col(f"_new.{c}").alias(c) for c in columns])
    return rows.where("change <> 'update' or changed_columns <> ''")


def apply_changes(before: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The later state of a table, from the earlier one and its changes."""
    kept = before.join(changes.select(*keys), list(keys), "left_anti").select(*keys, *columns)
    return kept.unionByName(changes.where("change <> 'delete'").select(*keys, *columns))
