"""Finding columns that could refer to another table's key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PERCENT = 90  # of a column's rows must hold a value of the key


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """kind, value, columns: in which columns a value occurs and in how many rows.

    Keys are the first columns of the tables; only columns of a key's type take
    part. Each table is read once. A value is counted in every task before it
    moves, so a value that fills a column is one row per task.
    """
    kinds = {df.dtypes[0][1] for df in tables.values()}
    pairs = None
    for name, df in tables.items():
        cells = [
            F.struct(F.lit(kind).alias("kind"), F.lit(f"{name}.{c}").alias("column"), df[c].cast("string").alias("value"))
            for c, kind in df.dtypes if kind in kinds
        ]
        cells = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("value is not null")
        pairs = cells if pairs is None else pairs.unionByName(cells)
    counted = pairs.groupBy("kind", "value", "column").agg(F.count(F.lit(1)).alias("rows"))
    return counted.groupBy("kind", "value").agg(F.collect_list(F.struct("column", "rows")).alias("columns"))


def reference_candidates(tables: Mapping[str, DataFrame], values: DataFrame) -> DataFrame:
    """Columns of which at least 90% of the non-null rows hold a value of another table's key.

    ``values`` is the stored result of ``column_values``.
    """
    keys = [f"{name}.{df.columns[0]}" for name, df in tables.items()]
    seen = values.select("kind", "value", "columns", F.explode("columns").alias("child"))
    totals = seen.groupBy("child.column").agg(F.sum("child.rows").alias("child_rows"), F.count(F.lit(1)).alias("child_values"))
    parents = F.filter(F.transform("columns", lambda x: x["column"]), lambda c: c.isin(keys) & (c != F.col("child.column")))
    matched = seen.select("child", F.explode(parents).alias("parent")).groupBy("child.column", "parent").agg(
        F.sum("child.rows").alias("matched_rows"), F.count(F.lit(1)).alias("parent_values_used")
    )
    # One row per column and per pair of columns.
    found = matched.join(totals, "column").where(F.col("matched_rows") * 100 >= F.col("child_rows") * LEAST_PERCENT)
    part = lambda c, k: F.split_part(F.col(c), F.lit("."), F.lit(k))
    return found.select(
        part("column", 1).alias("child_table"), part("column", 2).alias("child_column"),
        part("parent", 1).alias("parent_table"), part("parent", 2).alias("parent_column"),
        "child_rows", (F.col("child_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        (F.col("child_values") - F.col("parent_values_used")).alias("unmatched_values"), "parent_values_used",
    )


def unmatched_values(values: DataFrame, candidates: DataFrame) -> DataFrame:
    """The values of every candidate that the key lacks, with their rows."""
    name = lambda side: F.concat_ws(".", f"{side}_table", f"{side}_column")
    pairs = candidates.select("child_table", "child_column", "parent_table", "parent_column", name("child").alias("_child"), name("parent").alias("_parent"))
    seen = values.select("value", "columns.column", F.explode("columns").alias("at"))
    # A few rows, one per pair of columns.
    return seen.join(F.broadcast(pairs), (F.col("at.column") == F.col("_child")) & ~F.array_contains("column", F.col("_parent"))).select(
        "child_table", "child_column", "parent_table", "parent_column", "value", "at.rows"
    )
