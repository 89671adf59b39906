"""Turning one row into many: copies, weighted copies and numbered steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies that one row makes in one task; a row with more is spread over several.
CHUNK = 10_000


def _guarded_steps(n: Column) -> Column:
    """1..n, or no element when n is NULL or below 1 (``sequence(1, 0)`` would count down)."""
    return F.when(n >= 1, F.sequence(F.lit(1), n.cast("int")))


def replicate_rows(df: DataFrame, n: int, copy_col: str = "copy") -> DataFrame:
    """``n`` numbered copies (1..n) of every row."""
    return df.select("*", F.explode(_guarded_steps(F.lit(n))).alias(copy_col))


def expand_steps(df: DataFrame, bound: str, cap: int, step_col: str = "step") -> DataFrame:
    """One row per step 1..min(bound, cap); a NULL bound or one below 1 gives none."""
    b = F.col(bound)
    n = F.when(b.isNotNull(), F.least(b, F.lit(cap)))
    return df.select("*", F.explode(_guarded_steps(n)).alias(step_col))


def expand_weighted(df: DataFrame, weight: str, m: int, copy_col: str = "copy") -> DataFrame:
    """``weight * m`` numbered copies of every row; none when that is NULL or below 1.

    Every row first becomes one row per chunk of copies. The chunks are
    spread over all tasks and then expanded, so a small table that grows
    into very many rows keeps the whole cluster busy.
    """
    copies = F.col("_copies")
    counted = df.withColumn("_copies", F.col(weight).cast("bigint") * F.lit(m)).where(copies >= 1)
    chunks = counted.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("bigint"), copies, F.lit(CHUNK).cast("bigint"))))
    spread = chunks.repartition(*df.columns, "_from")
    each = F.sequence(F.col("_from"), F.least(copies, F.col("_from") + F.lit(CHUNK - 1)))
    return spread.select(*df.columns, F.explode(each.cast("array<int>")).alias(copy_col))
