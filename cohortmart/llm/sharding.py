"""Shuffling a corpus that fits no single machine and cutting it into equal shards.

Two passes: every record is scattered to one of many buckets by a seeded hash,
so that a bucket fits in a task's memory; then each bucket is put in a random
order of its own (a Fisher-Yates shuffle) and written. The buckets one after
the other are a uniformly random order of all records.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmart.session import new_run_dir

BUCKET_BYTES = 64 * 1024 * 1024


def _hash(df: DataFrame, seed: int) -> Column:
    """A seeded hash of the whole record; columns that Spark cannot hash are left out."""
    kinds = [c for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    return F.xxhash64(F.lit(seed), *[df[c] for c in kinds])


def _free_name(df: DataFrame, name: str) -> str:
    """``name``, longer by underscores if the table has such a column (Spark ignores case)."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def record_bytes(df: DataFrame) -> Column:
    """About the bytes of a record: whole strings, and 8 for every other column."""
    sizes = [F.coalesce(F.octet_length(df[c]), F.lit(0)) if kind in ("string", "binary") else F.lit(8) for c, kind in df.dtypes]
    return sum(sizes[1:], sizes[0]).cast("long")


def write_shuffled_shards(records: DataFrame, shards: int, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> str:
    """Write the records in random order as ``shards`` shards and return their folder.

    The folder holds one subfolder ``shard=k`` per shard that has rows. The
    column ``slot`` counts a shard's rows from 0 without gaps; the numbers of
    rows of any two shards differ by one at most. The same table, seed and
    bucket size give the same order. Nulls and equal rows are kept as they
    are; rows equal in every column share a bucket. Existing columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty folder.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    path = new_run_dir(spark, "shuffled-shards")
    total = records.agg(F.sum(record_bytes(records))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    bucket_of, order_of = (_free_name(records, name) for name in ("_bucket", "_order"))
    scattered = records.withColumns(
        {bucket_of: F.pmod(_hash(records, seed), F.lit(buckets)).cast("long"), order_of: _hash(records, seed + 1)}
    )
    # One count per bucket: a few MB for the largest corpora.
    counts = np.zeros(buckets, np.int64)
    for bucket, n in scattered.groupBy(bucket_of).count().toLocalIterator():
        counts[bucket] = n
    before = np.append(0, np.cumsum(counts))
    # The first row of each shard; sizes differ by one at most.
    first = np.array([k * int(before[-1]) // shards for k in range(shards + 1)])
    places = spark.sparkContext.broadcast((before, first))

    def shuffle(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        before, first = places.value
        bucket = key[0].as_py()
        order = np.argsort(rows.column(order_of).to_numpy(), kind="stable")  # whatever order the rows arrived in
        order = order[np.random.default_rng([seed, bucket]).permutation(len(order))]  # Fisher-Yates
        place = before[bucket] + np.arange(len(order))
        shard = np.searchsorted(first, place, side="right") - 1
        rows = rows.drop_columns([bucket_of, order_of]).take(pa.array(order))
        return rows.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(place - first[shard], pa.int64()))

    schema = T.StructType([*records.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    shuffled = scattered.groupBy(bucket_of).applyInArrow(shuffle, schema)
    (
        shuffled.sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").option("compression", "zstd").parquet(path)
    )
    return path
