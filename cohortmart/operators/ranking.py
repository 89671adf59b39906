"""Global numbering of rows without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead rows are split into ranges that are monotone in the sort
order, each range is numbered on its own, and a running sum of the range
sizes (one small row per range, broadcast) is added. Only these counts pass
through a single partition. The number of ranges follows the shuffle
partitions, so a range keeps its size when data and cluster grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.session import ensure_checkpoint_dir

_BUCKET = "_bucket"
_ROW = "_row_in_bucket"
_OFFSET = "_bucket_offset"


def default_buckets(df: DataFrame) -> int:
    """Twice the shuffle partition count, at least 8."""
    return max(8, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _asc(cols: Sequence) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def _offsets(df: DataFrame) -> DataFrame:
    """Per bucket, the number of rows in all buckets before it."""
    counts = df.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))


def _number_buckets(df: DataFrame, numbered: DataFrame, out: str, start: int) -> DataFrame:
    """Add the offsets of ``df``'s buckets to the row numbers in ``numbered``."""
    # One row per bucket: a size bound fixed by the bucket count.
    joined = numbered.join(F.broadcast(_offsets(df)), _BUCKET)
    return joined.withColumn(
        out, (F.col(_OFFSET) + F.col(_ROW) + F.lit(start - 1)).cast("bigint")
    ).drop(_BUCKET, _ROW, _OFFSET)


def _in_buckets(df: DataFrame, u: str, buckets: int) -> DataFrame:
    return df.withColumn(_BUCKET, F.least(F.floor(F.col(u) * buckets), F.lit(buckets - 1)).cast("int"))


def rank_by_uniform(
    df: DataFrame,
    u: str,
    tie_cols: Sequence[str],
    out: str = "position",
    start: int = 1,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows ``start..`` in order of the uniform column ``u``, then ``tie_cols``.

    ``u`` lies in [0, 1), so ``floor(u * B)`` is a bucket that is monotone in
    the order and spreads rows evenly.
    """
    bucketed = _in_buckets(df, u, buckets or default_buckets(df))
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*_asc([u, *tie_cols]))
    return _number_buckets(bucketed, bucketed.withColumn(_ROW, F.row_number().over(in_bucket)), out, start)


def assign_dense_keys(
    df: DataFrame, order_cols: Sequence[str], out: str, start: int = 1, ranges: int | None = None
) -> DataFrame:
    """Dense surrogate keys ``start..start+N-1`` in ``order_cols`` order.

    Rows are range-partitioned and sorted on the order columns and written
    once (a checkpoint in the shared folder), so their places stay the same
    when a lost task is recomputed. A row's key is its place in its range
    plus the rows of all ranges before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = _asc(order_cols)
    ranged = df.repartitionByRange(ranges or default_buckets(df), *order).sortWithinPartitions(*order)
    # The id holds the partition in its upper bits and the row's place in the lower 33.
    placed = ranged.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.select(
        *df.columns,
        F.shiftright("_place", 33).alias(_BUCKET),
        (F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias(_ROW),
    )
    return _number_buckets(placed, placed, out, start)


def assign_quota(
    df: DataFrame, k: int, u: str, tie_cols: Sequence[str], out: str = "selected"
) -> DataFrame:
    """Keep every row; flag exactly ``min(k, N)`` of them, those first in ``(u, tie_cols)`` order."""
    ranked = rank_by_uniform(df, u, tie_cols, out="_quota_rank")
    return ranked.withColumn(out, F.col("_quota_rank") <= F.lit(k)).drop("_quota_rank")


def sample_exact(
    df: DataFrame, n: int, u: str, tie_cols: Sequence[str], out: str = "position"
) -> DataFrame:
    """Exactly ``min(n, N)`` rows, first in ``(u, tie_cols)`` order, numbered 1..n.

    The bucket counts tell which buckets can hold one of them; the rows of all
    others are left behind before anything is shuffled or sorted.
    """
    bucketed = _in_buckets(df, u, default_buckets(df))
    needed = _offsets(bucketed).where(F.col(_OFFSET) < n)
    kept = bucketed.join(F.broadcast(needed), _BUCKET)  # one row per bucket
    place = F.col(_OFFSET) + F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*_asc([u, *tie_cols])))
    return kept.withColumn(out, place.cast("bigint")).where(F.col(out) <= n).drop(_BUCKET, _OFFSET)


def shuffle_rows(df: DataFrame, u: str, tie_cols: Sequence[str]) -> DataFrame:
    """Rows in a reproducible random order (a global sort by the draw)."""
    return df.orderBy(*_asc([u, *tie_cols]))
