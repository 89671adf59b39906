"""Keeping one row per key: the latest version, or the first record.

Both are aggregations rather than windows: ``max``/``min`` of a struct whose
first fields are the ordering columns. Spark computes a partial aggregate
before the shuffle, so a key that holds a large share of the rows is
reduced to one row per task before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], columns, fn) -> DataFrame:
    columns = list(columns) if columns is not None else list(df.columns)
    rest = [c for c in columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(fn(packed).alias("_picked"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_picked.{c}").alias(c) for c in columns]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], columns=None
) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (compared in order)."""
    return _pick(df, keys, order_cols, columns, F.max)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], columns=None
) -> DataFrame:
    """One row per key: the row with the smallest ``order_cols`` (compared in order)."""
    return _pick(df, keys, order_cols, columns, F.min)
