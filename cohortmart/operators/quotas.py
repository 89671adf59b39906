"""Exact quotas in proportion to the sizes of groups, filled at random."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.operators.ranking import _asc, _in_buckets, default_buckets


def _same(columns: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in columns])


def proportional_quotas(sizes: DataFrame, by: Sequence[str], percent: int) -> DataFrame:
    """Add ``quota``: the group's part of ``floor(percent * total / 100)`` places.

    ``sizes`` has one row per group (``by`` and ``size``). Every group gets its
    share rounded down; the places left over go to the largest remainders, ties
    to the smaller ``by`` values, null after all others.
    """
    every = Window.partitionBy()
    by_rest = every.orderBy(F.desc("_rest"), *[F.col(c).asc_nulls_last() for c in by])
    shared = (
        sizes.withColumn("_total", F.sum("size").over(every))
        .withColumn("_places", F.expr(f"_total * {percent} div 100"))
        .withColumn("_exact", F.expr("cast(_places as decimal(19, 0)) * cast(size as decimal(19, 0))"))
        .withColumn("_whole", F.expr("_exact div _total"))
        .withColumn("_rest", F.expr("_exact % _total"))
    )
    left = F.col("_places") - F.sum("_whole").over(every)
    quota = F.col("_whole") + (F.row_number().over(by_rest) <= left).cast("bigint")
    return shared.withColumn("quota", quota).select(*sizes.columns, "quota")


def assign_group_quotas(df: DataFrame, by: Sequence[str], percent: int, u: str, tie_cols: Sequence[str], out: str) -> DataFrame:
    """Keep every row; flag ``percent`` percent of them, in proportion to every group of ``by``.

    Within a group the rows first in ``(u, tie_cols)`` order are flagged. The
    counts per range of ``u`` show in which range a group's quota ends. Only the
    rows of that range are sorted, so a group may hold most of the table.
    """
    bucketed = _in_buckets(df, u, default_buckets(df))
    counts = bucketed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    quotas = proportional_quotas(counts.groupBy(*by).agg(F.sum("_n").alias("size")), by, percent)
    quotas = quotas.select(*[F.col(c).alias(f"_q_{c}") for c in by], "quota")
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    last = counts.join(quotas, _same(by, "_q_")).where("_before < quota and quota <= _before + _n").select(
        *[F.col(c).alias(f"_l_{c}") for c in by], F.col("_bucket").alias("_last"), (F.col("quota") - F.col("_before")).alias("_take")
    )
    # One row per group; a group without places has none.
    rows = bucketed.join(F.broadcast(last), _same(by, "_l_"), "left")
    ends = F.col("_bucket").eqNullSafe(F.col("_last"))
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*_asc([u, *tie_cols])))
    sure = rows.where(~ends).withColumn(out, F.coalesce(F.col("_bucket") < F.col("_last"), F.lit(False)))
    return sure.unionByName(rows.where(ends).withColumn(out, place <= F.col("_take"))).select(*df.columns, out)
